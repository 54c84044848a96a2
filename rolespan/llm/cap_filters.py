"""Near-duplicate vectors by spherical-cap filters.

Every filter is a direction. A vector passes the filters whose direction it is close to, that is,
it lies in the cap around them. Similar vectors tend to lie in the same caps, so only vectors that
meet in a filter are compared, and their cosine decides.

The directions form product codes: the space is turned at random and cut in two blocks, and a
direction takes one of some random words in each block. So a few hundred words give a hundred
thousand directions, and ``CapCode.decode`` lists all those near a vector without visiting the
others. Several such codes even out the directions that one leaves bare. The number of words follows from the number of vectors, which keeps the size of caps the same for
any table. Then the caps are made wide enough for pairs at the least cosine to meet with the
wanted probability; closer pairs meet more surely. The width is found by trial on random pairs.

Equal vectors are merged before all that. A pair that meets in several filters counts in the first
one only, and only sums and one link per vector leave a filter, never its pairs. A filter with
more than ``GROUP`` vectors is cut into slices that are compared in blocks, each a task of its own.

Edge cases: a vector that is null, zero or holds null or non-finite components is linked with
nothing; vectors of different sizes are not linked; a row without an id is linked like any other,
but names a component only if no other row can; rows that repeat an id count as vectors of their
own; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolespan.llm.common import attach_groups, saved
from rolespan.llm.components import connected_components

LEAST_COSINE = 0.9
# Share of the pairs at the least cosine that meet in some filter.
RECALL = 0.99
BLOCKS = 2
CODES = 16
# Filters that a vector passes, roughly.
FILTERS = 24
# Vectors that a filter holds on average, and at most in one task.
TYPICAL_GROUP = 256
GROUP = 1024
# Larger lists of crowded filters are joined by a shuffle and not broadcast; an entry takes 16 bytes.
MAX_BROADCAST = 500_000
# Vectors decoded at a time.
CHUNK = 256
SEED = 42


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, scaled to length one."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CapCode:
    """Random directions: in each of several codes, one per choice of a word for each block."""

    def __init__(self, size: int, words: int):
        random = np.random.default_rng(SEED)
        self.size, self.words = max(size, 16), words  # vectors of fewer components are filled up with zeros
        self.cuts = [round(self.size * b / BLOCKS) for b in range(BLOCKS + 1)]
        self.codes = []
        for _ in range(CODES):
            turn = np.linalg.qr(random.standard_normal((self.size, self.size)))[0]
            blocks = [random.standard_normal((b - a, words)) for a, b in zip(self.cuts, self.cuts[1:])]
            blocks = [word / np.linalg.norm(word, axis=0) / math.sqrt(BLOCKS) for word in blocks]
            self.codes.append([turn[:, a:b] @ word for a, b, word in zip(self.cuts, self.cuts[1:], blocks)])

    def decode(self, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, direction) of all directions whose product with a unit vector is ``least`` or more."""
        rows, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, len(vectors), CHUNK):
            part = vectors[at : at + CHUNK]
            for number, blocks in enumerate(self.codes):
                products = [part @ block[: part.shape[1]] for block in blocks]
                best = np.array([p.max(axis=1) for p in products])
                row, code, total = np.arange(len(part)), np.full(len(part), number), np.zeros(len(part))
                for b, product in enumerate(products):
                    # go on with words that leave the rest a chance to reach the bound
                    sums = total[:, None] + product[row]
                    which, word = np.nonzero(sums + best[b + 1 :].sum(axis=0)[row, None] >= least)
                    total = sums[which, word]
                    row, code = row[which], code[which] * self.words + word
                rows.append(row + at)
                found.append(code)
        return np.concatenate(rows), np.concatenate(found)


@lru_cache(maxsize=4)
def cap_code(size: int, words: int) -> CapCode:
    return CapCode(size, words)


def words_for(vectors: int) -> int:
    """Words per block with which a filter holds about TYPICAL_GROUP of so many vectors."""
    return max(8, math.ceil((vectors * FILTERS / TYPICAL_GROUP / CODES) ** (1 / BLOCKS)))


@lru_cache(maxsize=4)
def cap_bound(size: int, words: int, cosine: float, recall: float, pairs: int = 1000) -> float:
    """The greatest bound at which enough random pairs with this cosine share a direction."""
    code, random = cap_code(size, words), np.random.default_rng(SEED + 1)
    one = unit(random.standard_normal((pairs, code.size)))
    two = random.standard_normal((pairs, code.size))
    two = unit(two - (two * one).sum(axis=1, keepdims=True) * one)
    two = cosine * one + math.sqrt(1 - cosine**2) * two
    directions, bound = CODES * words**BLOCKS, 0.7
    while bound > 0:
        (a, x), (b, y) = code.decode(one, bound), code.decode(two, bound)
        met = np.intersect1d(a * directions + x, b * directions + y, assume_unique=True) // directions
        if len(np.unique(met)) >= recall * pairs:
            break
        bound -= 0.01
    return bound


def usable(vector: str) -> Column:
    """True for a vector that has a direction."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def shared_before(one: np.ndarray, two: np.ndarray, now: int, code: CapCode, bound: float) -> np.ndarray:
    """True for each pair of vectors that also meet in a filter with a smaller number than ``now``."""
    (row, filter_), (column, other) = code.decode(one, bound), code.decode(two, bound)
    both = np.intersect1d(filter_[filter_ < now], other)
    marks = []
    for vectors, at, values in ((one, row, filter_), (two, column, other)):
        met = np.isin(values, both)
        mark = np.zeros((len(vectors), len(both)), np.float32)
        mark[at[met], np.searchsorted(both, values[met])] = 1
        marks.append(mark)
    return marks[0] @ marks[1].T > 0


def least_reached(near: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the nodes on both sides of a table of links, the smallest node that each one reaches."""
    none = np.iinfo(np.int64).max
    while True:
        up = np.minimum(one, np.where(near, two, none).min(axis=1, initial=none))
        down = np.minimum(two, np.where(near, up[:, None], none).min(axis=0, initial=none))
        if (up == one).all() and (down == two).all():
            return one, two
        one, two = up, down


def link_group(
    members: pa.Table, now: int, sliced: tuple[int, int], cosine: float, code: CapCode, bound: float
) -> pa.Table:
    """(node, partners, root) of the vectors of a filter, or of two slices of it, that have a link."""
    a, b = sliced
    one = members.filter(pa.array(np.array(members["slice"]) == a)) if a != b else members
    two = members.filter(pa.array(np.array(members["slice"]) == b)) if a != b else members
    empty = pa.table({c: pa.array([], pa.int64()) for c in ("node", "partners", "root")})
    if not (one.num_rows and two.num_rows):
        return empty
    units = [unit(_matrix(t["vector"])) for t in (one, two)]
    near = units[0] @ units[1].T >= cosine
    if a == b:
        np.fill_diagonal(near, False)
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    if not len(rows):
        return empty
    one, two, near = one.take(rows), two.take(columns), near[np.ix_(rows, columns)]
    # filters are listed again for linked vectors only, which is cheaper than sending the lists along
    fresh = near & ~shared_before(units[0][rows], units[1][columns], now, code, bound)
    nodes = [np.array(t["node"]) for t in (one, two)]
    copies = [np.array(t["copies"]) for t in (one, two)]
    roots = least_reached(near, *nodes)
    sides = [(nodes[0], fresh @ copies[1], roots[0])]
    if a != b:
        sides.append((nodes[1], fresh.T @ copies[0], roots[1]))
    return pa.table(dict(zip(("node", "partners", "root"), map(np.concatenate, zip(*sides)))))


def passed_filters(vectors: DataFrame, size: int, words: int, bound: float) -> DataFrame:
    """The vectors (node, vector, copies) with the list of their filters."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = cap_code(size, words)
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            rows, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for length in np.unique(sizes):
                mine = np.flatnonzero(sizes == length)
                row, filters = code.decode(unit(_matrix(pa.chunked_array([lists.take(pa.array(mine))]))), bound)
                rows.append(mine[row])
                found.append(filters)
            rows, found = np.concatenate(rows), np.concatenate(found)
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(len(lists) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, found[order])], [*batch.schema.names, "filters"]
            )

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("node", "vector", "copies").mapInArrow(
        decode, f"node long, vector {kind}, copies long, filters array<long>"
    )


def vector_links(vectors: DataFrame, cosine: float, recall: float) -> DataFrame:
    """(node, partners, root) for distinct vectors (node, copies, vector).

    A node has a row per filter in which it meets a similar one. ``partners`` add up to its linked
    vectors, copies included. ``root`` is a smaller node that it is linked with, by others perhaps.
    """
    count, size = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    size, words = size or 1, words_for(count)
    bound = cap_bound(size, words, cosine, recall)
    listed = saved(passed_filters(vectors, size, words, bound))
    places = listed.select("node", "vector", "copies", F.explode("filters").alias("filter"))
    crowded = saved(
        places.groupBy(F.col("filter").alias("crowded"))
        .agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("slices"))
        .where("slices > 1")
    )
    crowded = F.broadcast(crowded) if crowded.count() <= MAX_BROADCAST else crowded
    slice_ = F.pmod(F.xxhash64("node"), F.col("slices"))
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("slices") - 1),
        lambda o: F.struct(F.least("slice", o).alias("a"), F.greatest("slice", o).alias("b")),
    )
    dealt = (
        places.join(crowded, F.col("filter") == F.col("crowded"), "left")
        .withColumn("slices", F.coalesce("slices", F.lit(1).cast("long")))
        .withColumn("slice", slice_)
        .select("node", "vector", "copies", "filter", "slice", F.explode(others).alias("pair"))
        .select("node", "vector", "copies", "slice", F.size("vector").alias("size"), "filter", "pair.a", "pair.b")
    )

    def link(key: tuple, members: pa.Table) -> pa.Table:
        _, now, a, b = (k.as_py() for k in key)
        return link_group(members, now, (a, b), cosine, cap_code(size, words), bound)

    return dealt.groupBy("size", "filter", "a", "b").applyInArrow(link, "node long, partners long, root long")


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = LEAST_COSINE,
    recall: float = RECALL,
) -> DataFrame:
    """One row per vector: (id, n_links, component_id, kept).

    ``n_links`` counts the other vectors with at least this cosine; ``component_id`` is the smallest
    id that links lead to, and the vector is kept if that is its own.
    """
    vector = F.col(vector_col)
    # 128 bits of hash stand for a vector, so equal ones are found without moving them all
    digest = F.concat(F.hex(F.xxhash64(vector)), F.lit("."), F.hex(F.xxhash64(F.lit(SEED), vector)))
    every = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"), F.when(usable(vector_col), digest).alias("digest"))
    distinct = saved(
        every.where("digest is not null")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"), F.any_value("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    found = saved(vector_links(distinct, cosine, recall))
    partners = found.groupBy(F.col("node").alias("linked")).agg(F.sum("partners").alias("partners"))
    groups = connected_components(found.select("node", "root"))  # (node, component)
    placed = saved(
        distinct.join(partners, F.col("node") == F.col("linked"), "left")
        .join(groups.withColumnRenamed("node", "placed"), F.col("node") == F.col("placed"), "left")
        .select(
            "digest",
            "copies",
            "least",
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    named = saved(placed.groupBy("component").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("nodes")))
    placed = saved(attach_groups(placed, named, "component", "nodes").select("digest", "copies", "n_links", "component_id"))
    ids = saved(every.select("id", "digest"))
    linked = attach_groups(ids.where("digest is not null"), placed, "digest", "copies").select("id", "n_links", "component_id")
    alone = ids.where("digest is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
