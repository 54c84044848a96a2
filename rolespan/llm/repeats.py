"""Removes passages that already occurred in an earlier document, with partitioned suffix trees.

A repeat is a sequence of ``window`` words that starts in two or more documents. In a tree of
all suffixes of the corpus, these are the nodes at that depth with leaves from several
documents, and overlapping ones form the maximal repeats. The tree is never held as a whole:

* Suffixes are split by their first words. The prefix takes as many words as are needed for
  ``PREFIX_BYTES`` bytes, so common short words are followed further than rare long ones and
  no prefix becomes frequent, except where passages really repeat.
* Prefixes are dealt to groups of about ``GROUP_SUFFIXES`` suffixes, which fit in memory.
* In a group, the path from a prefix down to the full depth is a single edge, coded by a
  64-bit hash of the words. Sorting the codes brings the leaves of every deep node together.

Each batch of documents first resolves its own repeats, so a passage that very many documents
share leaves a batch once. Of every repeat, the document with the smallest id keeps it.

Edge cases: null and empty texts have no words; texts shorter than the window are never
changed; repeats within one document stay; rows that repeat an id are one document to the
search and are rebuilt alike; rows without an id are not searched; an empty table gives an
empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rolespan.llm.common import SLICE_ROWS, hash_words, texts

WINDOW = 13
PREFIX_BYTES = 12
GROUP_SUFFIXES = 2_000_000
# Suffixes that a task gathers before it resolves and passes on its own repeats.
BATCH_SUFFIXES = 2_000_000

BASE = 0x9E3779B97F4A7C15


def suffix_codes(codes: np.ndarray, window: int) -> np.ndarray:
    """One code per suffix of at least ``window`` words, for its first ``window`` words."""
    count = len(codes) - window + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(window):
        out *= np.uint64(BASE)
        out += codes[i : i + count]
    return out


def prefix_codes(codes: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """One code per suffix for its leading words, taken until they hold PREFIX_BYTES bytes."""
    count = max(0, len(codes) - window + 1)
    out, held = codes[:count].copy(), lengths[:count].copy()
    for i in range(1, window):
        short = np.flatnonzero(held < PREFIX_BYTES)
        if not len(short):
            break
        out[short] = out[short] * np.uint64(BASE) + codes[short + i]
        held[short] += lengths[short + i]
    return out ^ (out >> np.uint64(32))


def suffixes(bodies: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffix codes, prefix codes, suffixes per text) of texts, in order."""
    codes, lengths, counts = hash_words([t.encode() for t in bodies])
    text_of = np.repeat(np.arange(len(bodies)), counts)
    whole = text_of[: len(codes) - window + 1] == text_of[window - 1 :] if len(codes) >= window else slice(0)
    return (
        suffix_codes(codes, window)[whole],
        prefix_codes(codes, lengths, window)[whole],
        np.maximum(counts - window + 1, 0),
    )


def gather(ids: list, sizes: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
    """(sorted ids, owner of each leaf as a position in them, order of the leaves by owner)."""
    names = sorted(set(ids))
    rank = {name: i for i, name in enumerate(names)}
    owners = np.repeat(np.array([rank[i] for i in ids], np.int64), sizes)
    order = np.argsort(owners, kind="stable")
    return names, owners[order], order


def deep_nodes(owners: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first leaf of every node, and of all leaves of its later owners."""
    order = np.argsort(codes, kind="stable")
    path = codes[order]
    opens = np.ones(len(path), bool)
    opens[1:] = path[1:] != path[:-1]
    first = np.flatnonzero(opens)
    least = np.repeat(owners[order[first]], np.diff(np.append(first, len(path))))
    return np.sort(order[first]), np.sort(order[owners[order] != least])


def by_value(values: np.ndarray) -> list[np.ndarray]:
    """Positions of each distinct value, in their order."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order])) + 1
    return np.split(order, cuts) if len(order) else []


def repeated_suffixes(docs: DataFrame, window: int) -> DataFrame:
    """(id, codes): suffix codes of documents (id, body) that a document of smaller id also has."""
    id_type = docs.schema["id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    types = {"ids": pa.list_(to_arrow_type(docs.schema["id"].dataType))}
    groups = max(size // (6 * GROUP_SUFFIXES), docs.sparkSession.sparkContext.defaultParallelism)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves by group. Those of a node that the batch already gives to a smaller id are settled."""
        for batch_ids, sizes, codes, prefixes in in_batches(batches, window):
            names, owners, order = gather(batch_ids, sizes)
            codes, group = codes[order], (prefixes[order] % np.uint64(groups)).astype(np.int64)
            first, later = deep_nodes(owners, codes)
            packed = []
            for settled, leaves in [(False, first[at]) for at in by_value(group[first])] + [
                (True, later[at]) for at in by_value(group[later])
            ]:
                own, sizes = np.unique(owners[leaves], return_counts=True)
                packed.append((int(group[leaves[0]]), settled, [names[o] for o in own], sizes, codes[leaves].tobytes()))
            for at in range(0, len(packed), 64):
                columns = zip(("part", "settled", "ids", "sizes", "codes"), zip(*packed[at : at + 64]))
                yield pa.RecordBatch.from_pydict({c: pa.array(values, types.get(c)) for c, values in columns})

    def merge(leaves: pa.Table) -> pa.Table:
        """Settles the open leaves of one group; returns all settled ones, packed by shares of the documents."""
        found: dict = {}
        for settled in (False, True):
            part = leaves.filter(pc.equal(leaves["settled"], settled)).combine_chunks()
            if not part.num_rows:
                continue
            ids = pc.list_flatten(part["ids"]).to_pylist()
            names, owners, order = gather(ids, pc.list_flatten(part["sizes"]).to_numpy())
            codes = np.frombuffer(b"".join(part["codes"].to_pylist()), np.uint64)[order]
            later = np.arange(len(codes)) if settled else deep_nodes(owners, codes)[1]
            for at in by_value(owners[later]):
                found.setdefault(names[owners[later[at[0]]]], []).append(codes[later[at]].tobytes())
        shares: dict[int, list[tuple]] = {}
        for name, own in found.items():
            shares.setdefault(zlib.crc32(repr(name).encode()) % groups, []).append((name, b"".join(own)))
        rows = [(part, *map(list, zip(*own))) for part, own in shares.items()]
        of_id = leaves.schema.field("ids").type
        types = {"part": pa.int64(), "ids": of_id, "codes": pa.list_(pa.binary())}
        return pa.table({c: pa.array([r[i] for r in rows], t) for i, (c, t) in enumerate(types.items())})

    def collect(shares: pa.Table) -> pa.Table:
        """All codes of each document of one share of the documents."""
        found: dict = {}
        for ids, codes in zip(shares["ids"].to_pylist(), shares["codes"].to_pylist()):
            for name, own in zip(ids, codes):
                found.setdefault(name, []).append(own)
        ids = pa.array(list(found), shares.schema.field("ids").type.value_type)
        return pa.table({"id": ids, "codes": pa.array([b"".join(c) for c in found.values()], pa.binary())})

    # A document's repeats are found in many groups, so they travel in shares of many documents.
    return (
        docs.where("id is not null")
        .select("id", "body")
        .mapInArrow(deal, f"part long, settled boolean, ids array<{id_type}>, sizes array<long>, codes binary")
        .groupBy("part")
        .applyInArrow(merge, f"part long, ids array<{id_type}>, codes array<binary>")
        .groupBy("part")
        .applyInArrow(collect, f"id {id_type}, codes binary")
    )


def in_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """(ids, suffixes per text, suffix codes, prefix codes), gathered up to BATCH_SUFFIXES suffixes."""
    ids, parts, held = [], [], 0
    for keys, bodies in texts(batches):
        codes, prefixes, sizes = suffixes(bodies, window)
        ids += keys.to_pylist()
        parts.append((sizes, codes, prefixes))
        held += len(codes)
        if held >= BATCH_SUFFIXES:
            yield ids, *map(np.concatenate, zip(*parts))
            ids, parts, held = [], [], 0
    if held:
        yield ids, *map(np.concatenate, zip(*parts))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per document: (id, the words that stay joined by one space, n_words, n_removed)."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    found = repeated_suffixes(rows, window).withColumnRenamed("id", "found_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                out = []
                for body, repeated in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    words = body.encode().split()
                    gone = np.zeros(len(words) + 1, np.int64)
                    if repeated:
                        codes = np.frombuffer(repeated, np.uint64)
                        starts = np.flatnonzero(np.isin(suffixes([body], window)[0], codes))
                        gone[starts] += 1
                        np.subtract.at(gone, starts + window, 1)
                        words = list(compress(words, np.cumsum(gone)[:-1] == 0))
                    out.append((b" ".join(words).decode(), len(gone) - 1, len(gone) - 1 - len(words)))
                body, n_words, n_removed = map(list, zip(*out))
                yield pa.RecordBatch.from_pydict(
                    {id_col: part.column(0), text_col: body, "n_words": n_words, "n_removed": n_removed}
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        rows.join(found, F.col("id") == F.col("found_id"), "left")
        .select("id", "body", "codes")
        .mapInArrow(cut, f"`{id_col}` {id_type}, `{text_col}` string, n_words long, n_removed long")
    )
