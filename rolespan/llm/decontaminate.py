"""Finds benchmark passages in documents, edited ones too, and removes the documents.

A document holds an item when some stretch of it is within ``max_share`` of the item's length
in word edits (insertions, deletions, replacements). Words are runs of letters and digits, in
lower case, so punctuation does not matter. Candidates come from locality-sensitive hashing:

* Walking through a word sequence, each step writes down the current word and then moves on or
  stays, as a random function of the step and the word says (the CGK embedding). A word is
  written twice at most. Sequences a few edits apart soon walk together again, so edits turn
  into few differing positions.
* Several hashes each sample some positions of the walk. They are taken for an item-sized
  window at every word of a document and at every word of an item, so each intact stretch of a
  passage gives several chances to meet.
* Items of fewer than ``SHORT_WORDS`` words get one more hash, of the first four steps. Four words
  in a row stay intact in nearly every copy within the limit, so hardly any is missed.
* Every candidate is verified by exact edit distance.

Items of fewer than ``MIN_WORDS`` words say too little once edited: they count where all their words
stand unchanged in a row.

Items are broadcast in passes of at most ``ITEMS_PER_PASS``.

Edge cases: null and empty texts hold no items; items without words are in no text; repeated items and rows that repeat an id are
reported once each; an empty table on either side gives no matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rolespan.llm.common import ALPHANUMERIC, SLICE_ROWS, hash_words

MAX_SHARE = 0.2
MIN_WORDS = 8
SHORT_WORDS = 30
STEPS = 16
ITEMS_PER_PASS = 20_000

# Bits of the table that sorts out most windows before the exact lookup of their hashes.
SIEVE_BITS = 23


def word_codes(bodies: list[str | None]) -> list[np.ndarray]:
    """Codes of the lower-case words of each text, without punctuation."""
    codes, _, counts = hash_words([(t or "").lower().encode() for t in bodies], ALPHANUMERIC)
    return np.split(codes, np.cumsum(counts)[:-1])


# Walk positions per hash, at least two apart, so that each stands for another word. The last is for
# short items and keeps to four words.
SAMPLES = [(0, 2, 4, 6, 8), (1, 3, 5, 7, 9), (0, 3, 6, 10, 13), (2, 5, 7, 11, 14), (4, 8, 10, 12, 15), (0, 1, 2, 3)]
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, (len(SAMPLES), STEPS), np.uint64) | np.uint64(1)


def window_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of the windows at every word: one row per hash. ``codes`` ends with a gap."""
    at = np.arange(len(codes) - STEPS)
    stayed = np.zeros(len(at), bool)
    hashes = np.zeros((len(SAMPLES), len(at)), np.uint64)
    for step in range(STEPS):
        word = codes[at]
        for i, sample in enumerate(SAMPLES):
            if step in sample:
                hashes[i] += word * FACTORS[i, step]
        stayed = ~stayed & ((word >> np.uint64(step + 8)) & np.uint64(1)).astype(bool)
        at += ~stayed
    return hashes ^ (hashes >> np.uint64(31))


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on. ``codes`` ends with a gap."""
    count = len(codes) - STEPS
    hashes = sum(codes[i : i + count] * FACTORS[0, i] for i in range(size))
    return hashes ^ (hashes >> np.uint64(31))


class Item:
    """One benchmark item, ready for Myers' bit-parallel edit distance over words."""

    def __init__(self, key, words: list[int], max_share: float):
        self.key, self.size = key, len(words)
        self.allowed = math.floor(max_share * len(words)) if len(words) >= MIN_WORDS else 0
        self.words = frozenset(words)
        self.places: dict[int, int] = {}
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def lacks_words(self, words: list[int]) -> bool:
        """Whether more of the item's words are missing than edits are allowed, so that no stretch can match."""
        return len(self.words.difference(words)) > self.allowed

    def edits(self, words: list[int]) -> int:
        """Least edits between the item and any stretch of ``words``."""
        full, last = (1 << self.size) - 1, 1 << (self.size - 1)
        plus, minus, score = full, 0, self.size
        least = score
        for word in words:
            equal = self.places.get(word, 0)
            down = equal | minus
            across = (((equal & plus) + plus) ^ plus) | equal
            up_plus, up_minus = minus | (full & ~(across | plus)), plus & across
            score += bool(up_plus & last) - bool(up_minus & last)
            up_plus, up_minus = (up_plus << 1) & full, (up_minus << 1) & full
            plus, minus = up_minus | (full & ~(down | up_plus)), up_plus & down
            least = min(least, score)
        return least


class Matcher:
    """Searches texts for a set of items (key, text)."""

    def __init__(self, items: list[tuple], max_share: float = MAX_SHARE):
        self.items, self.random = [], np.random.default_rng()
        # per hash: (hashes, owners, starts) of its items; whole short items by their number of words
        samples: list[list] = [[] for _ in SAMPLES]
        runs: dict[int, list] = {}
        for key, text in items:
            (words,) = word_codes([text])
            if not len(words):
                continue
            codes, number = np.append(words, self.gap()), len(self.items)
            self.items.append(Item(key, words.tolist(), max_share))
            if len(words) < MIN_WORDS:
                first = run_hashes(codes, len(words))[:1]
                runs.setdefault(len(words), []).append((first, np.array([number]), np.array([0])))
                continue
            owner, start = np.full(len(words), number), np.arange(len(words))
            for i, row in enumerate(window_hashes(codes)[: None if len(words) < SHORT_WORDS else -1]):
                samples[i].append((row, owner, start))
        self.samples = [self._table(parts) for parts in samples]
        self.runs = {size: self._table(parts) for size, parts in runs.items()}

    @staticmethod
    def _table(parts: list[tuple]) -> tuple | None:
        """(sieve, hashes in order, their owners, their starts)."""
        if not parts:
            return None
        hashes, owners, starts = map(np.concatenate, zip(*parts))
        order = np.argsort(hashes, kind="stable")
        sieve = np.zeros(1 << SIEVE_BITS, bool)
        sieve[hashes >> np.uint64(64 - SIEVE_BITS)] = True
        return sieve, hashes[order], owners[order], starts[order]

    def gap(self) -> np.ndarray:
        """Codes that stand after a text and equal no others, so that no walk beyond its end matches."""
        return self.random.integers(1, 1 << 63, STEPS, np.uint64)

    def find(self, bodies: list[str | None]) -> list[dict]:
        """Per text, its items with their least edits: {key: edits}."""
        out: list[dict] = [{} for _ in bodies]
        if not self.items:
            return out
        texts = word_codes(bodies)
        codes = np.concatenate([part for t in texts for part in (t, self.gap())])
        begins = np.cumsum([0, *(len(t) + STEPS for t in texts)])
        candidates = set()
        rows = [*zip(self.samples, window_hashes(codes))] if any(self.samples) else []
        rows += [(table, run_hashes(codes, size)) for size, table in self.runs.items()]
        for table, row in rows:
            if table is None:
                continue
            sieve, keys, owner, start = table
            maybe = np.flatnonzero(sieve[row >> np.uint64(64 - SIEVE_BITS)])
            low, high = np.searchsorted(keys, row[maybe]), np.searchsorted(keys, row[maybe], "right")
            met = high > low
            text = np.searchsorted(begins, maybe[met], "right") - 1
            within = maybe[met] - begins[text]
            for t, at, a, b in zip(text.tolist(), within.tolist(), low[met], high[met]):
                # a copy that lacks its first words would begin before its text
                candidates.update((t, max(0, at - int(s)), int(o)) for o, s in zip(owner[a:b], start[a:b]))
        checked = set()
        for text, at, number in sorted(candidates):
            item = self.items[number]
            # a stretch of the text around the window, so shifted candidates of one passage share a check
            block = at // item.size
            if (text, number, block) in checked:
                continue
            checked.add((text, number, block))
            first = block * item.size - item.allowed
            stretch = texts[text][max(0, first) : first + 2 * item.size + 2 * item.allowed].tolist()
            if item.lacks_words(stretch):
                continue
            edits = item.edits(stretch)
            if edits <= item.allowed:
                out[text][item.key] = min(edits, out[text].get(item.key, edits))
        return out


def _passes(items: DataFrame) -> Iterator[list[tuple]]:
    """The distinct items (key, text), at most about ITEMS_PER_PASS at a time."""
    items = items.where("text is not null").distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("key", "text"), F.lit(passes)) == i).toArrow()
        yield sorted(zip(part["key"].to_pylist(), part["text"].to_pylist()), key=repr)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    max_share: float = MAX_SHARE,
) -> DataFrame:
    """One row per document and item that it holds: (id, item, edits)."""
    id_type, item_type = (t.dataType.simpleString() for t in (docs.schema[id_col], items.schema[item_col]))
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, edits long"
    types = [to_arrow_type(docs.schema[id_col].dataType), to_arrow_type(items.schema[item_col].dataType), pa.int64()]
    found = None
    for part in _passes(items.select(F.col(item_col).alias("key"), F.col(item_text_col).alias("text"))):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value, max_share)
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE_ROWS):
                    rows = batch.slice(at, SLICE_ROWS)
                    held = matcher.find(rows.column(1).to_pylist())
                    hits = [(k, i, e) for k, h in zip(rows.column(0).to_pylist(), held) for i, e in h.items()]
                    if hits:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*hits), types)], [id_col, item_col, "edits"]
                        )

        one = docs.select(id_col, text_col).mapInArrow(search, schema)
        found = one if found is None else found.unionByName(one)
    return found.groupBy(id_col, item_col).agg(F.min("edits").alias("edits"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_text_col: str = "text",
    max_share: float = MAX_SHARE,
) -> DataFrame:
    """The documents that hold no item, all columns kept."""
    at = docs.columns.index(text_col)
    for part in _passes(items.select(F.lit(0).alias("key"), F.col(item_text_col).alias("text"))):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value, max_share)
            for batch in batches:
                for first in range(0, batch.num_rows, SLICE_ROWS):
                    rows = batch.slice(first, SLICE_ROWS)
                    clean = [not held for held in matcher.find(rows.column(at).to_pylist())]
                    yield rows.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
