"""Counts the word pieces of texts without building them.

The vocabulary becomes a trie. Each node knows how many pieces are finished when matching
cannot go on from it, and where to continue (its failure link), so a word is read once from
left to right. The count equals that of greedy longest-match splitting.

Words are split at white space and lower-cased. They are matched byte by byte, and the end of a
word is a letter of its own, which pieces that close a word carry. A word that the vocabulary
cannot cover counts as one piece.

Edge cases: null and empty texts have no words and no pieces; a very long word is read in one
pass; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rolespan.llm.common import CACHE_WORDS, CACHED_LENGTH, texts

# Follows the last byte of every word; pieces that close a word end with it.
END = chr(256)


def read_pieces(path: str, closing: str = "</w>") -> list[str]:
    """Pieces of a tokenizer file, one letter per byte; a piece that closes a word ends with END.

    The file writes bytes as printable characters: those that print stand for themselves, the
    others follow from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    letters = {b: chr(b) for b in plain} | {256 + i: chr(b) for i, b in enumerate(others)}
    return [
        written.removesuffix(closing).translate(letters) + (END if written.endswith(closing) else "")
        for written in vocabulary
    ]


def as_letters(word: str) -> str:
    """A word as the vocabulary sees it: lower case, composed, one letter per byte, closed."""
    return unicodedata.normalize("NFC", word).lower().encode().decode("latin-1") + END


class PieceCounter(dict):
    """Pieces per word, remembered for words already met."""

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        self.edges: list[dict[str, int]] = [{}]
        closes = [False]
        for piece in pieces:
            node = 0
            for letter in piece:
                following = self.edges[node].get(letter)
                if following is None:
                    following = self.edges[node][letter] = len(self.edges)
                    self.edges.append({})
                    closes.append(False)
                node = following
            closes[node] = node != 0
        # failure link (-1: no split covers the letters read so far) and pieces finished on taking it
        self.link, self.popped = [-1] * len(self.edges), [0] * len(self.edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for letter, node in self.edges[parent].items():
                queue.append(node)
                if closes[node]:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at >= 0 and letter not in self.edges[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.edges[at][letter], popped

    def count(self, word: str) -> int:
        """Pieces of ``word``, which holds its closing letter; 1 if no pieces cover it."""
        node = pieces = 0
        for letter in word:
            while letter not in self.edges[node]:
                if self.link[node] < 0:
                    return 1
                pieces += self.popped[node]
                node = self.link[node]
            node = self.edges[node][letter]
        while node:
            if self.link[node] < 0:
                return 1
            pieces += self.popped[node]
            node = self.link[node]
        return pieces

    def __missing__(self, word: bytes) -> int:
        pieces = self.count(as_letters(word.decode()))
        if len(word) <= CACHED_LENGTH:
            self[word] = pieces
        return pieces

    def total(self, words: list[bytes]) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        return sum(map(self.__getitem__, words))


def count_pieces(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_words, n_pieces)."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, n_pieces long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary.value)
        for keys, bodies in texts(batches):
            words = [t.encode().split() for t in bodies]
            yield pa.RecordBatch.from_pydict(
                {id_col: keys, "n_words": [len(w) for w in words], "n_pieces": [counter.total(w) for w in words]}
            )

    return docs.select(id_col, text_col).mapInArrow(count, schema)
