"""Helpers shared by the corpus operators: words, stable codes, lookups, Arrow batches, hot groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolespan.sources.tables import read_table

# At most this many groups can each hold more than 1/HOT_GROUPS of all rows,
# so a table of them has a fixed size bound and may be broadcast.
HOT_GROUPS = 1000

# Rows of an Arrow batch that are turned into Python objects at a time.
SLICE_ROWS = 128

# Entries after which a word cache starts anew.
CACHE_WORDS = 400_000
# Longer words are not kept in a word cache, so its memory has a bound.
CACHED_LENGTH = 100


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of (id, text, ...) batches, a few rows at a time; a null text is empty.

    Ids stay an Arrow column, so they keep their type even where all of them are null.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            yield part.column(0), [t or "" for t in part.column(1).to_pylist()]


# Bytes that belong to words: all but ASCII white space; or letters and digits only, where
# every character outside ASCII counts as a letter.
NOT_BLANK = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() or b == ord("_") for b in range(256)])

# Bytes that are hashed at a time.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(42).integers(1, 1 << 64, 256, np.uint64)
_POWERS: list[np.ndarray] = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(size, PIECE + 2), base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS


def _pieces(raw: bytes) -> Iterator[tuple[int, bytes]]:
    """Parts of a text that starts and ends with a line break, cut at blanks, with their offsets."""
    at, last = 0, len(raw) - 1
    while at < last:
        cut = last
        if last - at > PIECE:
            cut = max(raw.rfind(b" ", at + 1, at + PIECE), raw.rfind(b"\n", at + 1, at + PIECE))
            if cut < 0:  # one long word
                cut = min(c for c in (raw.find(b" ", at + PIECE), raw.find(b"\n", at + PIECE)) if c > 0)
        yield at, raw[at : cut + 1]
        at = cut


def hash_words(bodies: list[bytes], letters: np.ndarray = NOT_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, lengths, words per text) of all words, in order.

    A code is a 64-bit hash of the word's bytes, the same in every process. ``letters`` tells
    which bytes belong to words.
    """
    raw = b"\n".join([b"", *bodies, b""])
    codes, begins, lengths = [], [], []
    for offset, piece in _pieces(raw):
        octets = np.frombuffer(piece, np.uint8)
        inside = letters[octets]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        first, end = edges[::2], edges[1::2]
        powers, inverse = _powers(len(piece))
        sums = np.cumsum(_BYTES[octets] * powers[: len(piece)], dtype=np.uint64)
        code = (sums[end - 1] - sums[first - 1]) * inverse[first]
        code ^= code >> np.uint64(32)
        code *= np.uint64(_BASE)
        codes.append(code ^ (code >> np.uint64(29)))
        begins.append(first + offset)
        lengths.append(end - first)
    text_begins = np.cumsum([0, *(len(b) + 1 for b in bodies)])
    counts = np.diff(np.searchsorted(np.concatenate(begins), text_begins)) if codes else np.zeros(len(bodies), np.int64)
    return np.concatenate([*codes, np.empty(0, np.uint64)]), np.concatenate([*lengths, np.empty(0, np.int64)]), counts


class Lookup:
    """A fixed set of 64-bit keys in an open-addressing table, searched for many keys at once."""

    MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.rows = np.full(1 << bits, -1, np.int32)
        rows = np.arange(len(keys), dtype=np.int32)
        slots = self._slots(keys)
        while len(rows):
            free = self.rows[slots] < 0
            self.rows[slots[free]] = rows[free]
            self.keys[slots[free]] = keys[rows[free]]
            left = self.rows[slots] != rows
            # the last writer of a slot owns both arrays, since both are written in the same order
            rows, slots = rows[left], (slots[left] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * self.MIX) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key in the set, or -1."""
        slots = self._slots(keys)
        found = self.rows[slots]
        open_ = np.flatnonzero((self.keys[slots] != keys) & (found >= 0))
        while len(open_):
            slots_left = (slots[open_] + 1) & self.mask
            slots[open_] = slots_left
            rows = self.rows[slots_left]
            found[open_] = rows
            open_ = open_[(self.keys[slots_left] != keys[open_]) & (rows >= 0)]
        return found


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of many ``rows`` to one row per ``key`` in ``groups``, whatever a group's size.

    ``size`` names the column of ``groups`` with the rows of each group. The few groups that
    hold more than 1/HOT_GROUPS of all rows are broadcast, so their rows stay where they are;
    all others meet in a shuffle join. Both inputs are read more than once: pass saved tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * HOT_GROUPS > F.lit(total)
    hot = F.broadcast(groups.where(is_hot))
    few = rows.join(F.broadcast(groups.where(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(few.join(groups.where(~is_hot), key))


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read back from there."""
    return df.checkpoint()
