"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A text's fingerprint has a 1 where more than half of its shingles' 64-bit hashes do. Texts are
linked when their fingerprints differ in at most ``max_bits`` bits, and linked texts form groups.

Equal fingerprints are merged first. The 64 bits are then cut into ``max_bits + 2`` blocks: two
fingerprints within the radius agree on at least two whole blocks. Each pair of blocks and its
value names a shard, and each shard becomes a BK-tree, whose children are keyed by their
distance to the parent. A search follows only edges within the radius of its own distance.
Shards are built where their members are shuffled to, because trees of the whole corpus grow
with it and have no size bound for a broadcast. Links are joined into groups on the cluster.

Edge cases: null and empty texts have fingerprint zero and are linked like any other; a text of
fewer words than a shingle is one shingle; rows that repeat an id are reported alike; a row
without an id is reported and linked, but never names a group unless the whole group has no id;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolespan.llm.common import attach_groups, saved, texts
from rolespan.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Shingles whose bits are counted at a time.
CHUNK = 1 << 14
# Pairs of a search and a node that may be compared at once.
PAIRS = 1 << 21


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bitwise majority over the hashes of all word shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    last = max(0, len(words) - shingle_words)
    hashes = np.fromiter(
        (digest(joined[s : e - 1], SEED) for s, e in zip(starts[: last + 1], ends[min(shingle_words, len(words)) - 1 :])),
        np.uint64,
        last + 1,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint), the fingerprint as a signed 64-bit number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bodies in texts(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in bodies], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({"id": keys, "fingerprint": prints})

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(compute, f"id {id_type}, fingerprint long")


class BkForest:
    """BK-trees of many shards, built and searched together; one tree per shard."""

    def __init__(self, prints: np.ndarray, shards: np.ndarray):
        self.prints = prints
        count = len(prints)
        self.root = np.empty(count, np.int64)  # root of each member's tree
        edges, children = [], []
        # members are grouped by the node they hang under and their distance to it
        members, group = np.arange(count), shards
        level = 0
        while len(members):
            _, first, group = np.unique(group, return_index=True, return_inverse=True)
            nodes = members[first]
            if level == 0:
                self.root[members] = nodes[group]
            else:
                edges.append(keys[first])
                children.append(nodes)
            below = np.ones(len(members), bool)
            below[first] = False
            members, above = members[below], nodes[group[below]]
            keys = above * 65 + np.bitwise_count(prints[members] ^ prints[above])
            group, level = keys, level + 1
        edges = np.concatenate([*edges, np.empty(0, np.int64)])
        order = np.argsort(edges, kind="stable")
        # an edge is its parent times 65 plus its distance, so a node's edges are adjacent
        self.edges = edges[order]
        self.children = np.concatenate([*children, np.empty(0, np.int64)])[order]

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) of the same tree within the radius, the query's own row left out."""
        found_q, found_m = [], []
        nodes = self.root[queries]
        while len(queries):
            distance = np.bitwise_count(self.prints[queries] ^ self.prints[nodes]).astype(np.int64)
            near = (distance <= radius) & (queries != nodes)
            found_q.append(queries[near])
            found_m.append(nodes[near])
            low = np.searchsorted(self.edges, nodes * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, nodes * 65 + np.minimum(distance + radius, 64), "right")
            width = high - low
            queries = np.repeat(queries, width)
            offsets = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            nodes = self.children[np.repeat(low, width) + offsets]
        return np.concatenate([*found_q, np.empty(0, np.int64)]), np.concatenate([*found_m, np.empty(0, np.int64)])


def link_shards(prints: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a shard within the radius: each to the least one it reaches."""
    forest, label = BkForest(prints, shards), np.arange(len(prints))
    together = max(16, PAIRS // int(np.bincount(shards).max(initial=1)))
    for at in range(0, len(prints), together):
        mine, other = forest.search(np.arange(at, min(at + together, len(prints))), radius)
        while True:  # merge the labels at both ends of every link found
            a, b = label[mine], label[other]
            if (a == b).all():
                break
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label != label[label]).any():
                label = label[label]
    linked = label != np.arange(len(prints))
    return prints[linked], prints[label[linked]]


def shard_columns(max_bits: int) -> list:
    """One shard number per pair of blocks, made of the pair and the bits of both blocks."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    shards = []
    for number, (one, two) in enumerate(combinations(masks, 2)):
        mask = one | two
        signed = mask - (1 << 64) if mask >> 63 else mask
        shards.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    return shards


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links between distinct fingerprints that connect all within ``max_bits`` bits."""
    shards = (
        prints.select("fingerprint", F.explode(F.array(*shard_columns(max_bits))).alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list("fingerprint").alias("prints"))  # distinct fingerprints, 8 bytes each
        .where(F.size("prints") > 1)
        .select("prints")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            sizes = np.diff(lists.offsets.to_numpy())
            members = lists.flatten().to_numpy().view(np.uint64)
            a, b = link_shards(members, np.repeat(np.arange(len(sizes)), sizes), max_bits)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return shards.mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: (id, fingerprint in hex, component_id: the smallest id of its group)."""
    every = saved(add_fingerprints(docs, id_col, text_col, shingle_words))
    prints = saved(
        every.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("uses"))
    )
    groups = connected_components(fingerprint_links(prints, max_bits))  # (node, component)
    placed = saved(
        prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "least", "uses", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    named = saved(placed.groupBy("component").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("prints")))
    placed = saved(attach_groups(placed, named, "component", "prints").select("fingerprint", "uses", "component_id"))
    return attach_groups(every, placed, "fingerprint", "uses").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without those that have a near duplicate of smaller id in their group."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("dropped"))
    return docs.join(dropped, docs[id_col] == dropped["dropped"], "left_anti")
