"""Byte-level BPE with sentencepiece as the merging engine.

A tokenizer's rank file is turned directly into a sentencepiece BPE model: each byte of a
piece becomes one letter, the score of a piece is its negative rank, and text is not
normalised. Merging the best-scored pair first then equals merging the lowest rank first.
Texts are split by the tokenizer's pattern, each match is encoded alone, and ids are decoded
through the inverse mapping of the pieces.

Edge cases: null and empty texts have no ids and decode to no bytes. Very long texts and words
need no special care. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as sp_model

from rolespan.llm.common import CACHE_WORDS, CACHED_LENGTH, texts

# Split pattern that belongs to the rank files of the 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the letter FIRST_LETTER + b, a range without any special meaning.
FIRST_LETTER = 0x4E00
LETTERS = {b: FIRST_LETTER + b for b in range(256)}


def to_letters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(LETTERS)


def to_bytes(letters: str) -> bytes:
    return bytes(ord(c) - FIRST_LETTER for c in letters)


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a rank file (base64 piece and rank per line), in the order of their ranks."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0, 1, 2, ...")
    return [piece for _, piece in ranked]


def build_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    model = sp_model.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=to_letters(piece), score=-float(rank), type=sp_model.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=sp_model.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sp_model.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(pieces)
    for spec in (model.normalizer_spec, model.denormalizer_spec):
        spec.name = "identity"
        spec.add_dummy_prefix = False
        spec.remove_extra_whitespaces = False
        spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts into ids and decodes ids into bytes, from a model made by ``build_model``."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall
        size = self.processor.get_piece_size() - 1  # without <unk>
        self.pieces = [to_bytes(self.processor.id_to_piece(i)) for i in range(size)]
        self.known: dict[str, bytes] = {}

    def encode_all(self, batch: list[str]) -> list[np.ndarray]:
        """Ids of each text. Words already met are taken from a bounded memory."""
        words = [self.split(t) for t in batch]
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        new = list({w for ws in words for w in ws} - self.known.keys())
        ids = self.processor.encode([to_letters(w.encode()) for w in new], num_threads=1)
        self.known.update(zip(new, (array("I", i).tobytes() for i in ids), strict=True))
        encoded = [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.uint32) for ws in words]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.known[word]
        return encoded

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


def encode_documents(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """One row per document: (id, n_tokens, ids_sha256, decoded_sha256), and ``ids`` if asked for.

    The hashes are over the ids as little-endian unsigned 32-bit integers, and over the bytes
    that the ids decode to.
    """
    model = docs.sparkSession.sparkContext.broadcast(build_model(read_ranks(rank_file)))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>" if with_ids else ""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(model.value)
        for keys, bodies in texts(batches):
            ids = bpe.encode_all(bodies)
            columns = {
                id_col: keys,
                "n_tokens": [len(i) for i in ids],
                "ids_sha256": [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids],
            }
            if with_ids:
                columns["ids"] = pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(id_col, text_col).mapInArrow(encode, schema)
