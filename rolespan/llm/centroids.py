"""k-means clustering of vectors in whole numbers, with bounds that save most distances.

Components are scaled and rounded down to integers first. All decisions then compare exact
integers, and a centroid is the exact floor of its vectors' mean. So the result does not depend
on how the rows are dealt out.

Each vector remembers its nearest and second-nearest centroid, an upper bound of its distance to
the one, and a lower bound of its distance to all others. Centroids move between rounds and the
bounds loosen by as much. Where they still do not touch, nothing is computed. Otherwise the search
starts from whichever of the two remembered centroids is closer now. It looks at that centroid's
neighbours, nearest first, as far as one of them could still come second. This ball shrinks
whenever a closer centroid is found.

A round is one pass over the vectors, which stay where they are. Only sums per centroid are
shuffled, and only the centroids pass through the driver. Lost vectors are computed anew.

Edge cases: vectors of another size, with null or non-finite components, or with values too large
for exact sums are left out; with fewer vectors than centroids there is one centroid per vector;
repeated rows count as often as they occur; a row without an id is clustered, but becomes a first
centroid only if there are too few others; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolespan.llm.common import saved

CENTROIDS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
# Larger components than this could take a squared distance beyond 64 bits.
LARGEST = 1 << 27
# Bounds are widened by this share, which is far above their rounding errors.
SLACK = 1e-9

_STATE = "nearest int, second int, upper double, lower double"


def whole_components(vector: Column | str, components: int, scale: int) -> Column:
    """The components times ``scale``, rounded down; null for a vector that cannot be clustered."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return F.when((F.size(vector) == components) & fits, whole)


class Centroids:
    """The centroids of one round, their neighbours by distance, and how far each has moved."""

    def __init__(self, places: np.ndarray, earlier: np.ndarray | None = None):
        self.places = places
        gaps = np.sqrt(((places[:, None] - places[None]) ** 2).sum(2).astype(np.float64))
        np.fill_diagonal(gaps, -1)
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")[:, 1:]  # itself comes first
        self.gaps = np.take_along_axis(gaps, self.neighbours, 1)
        moved = np.zeros(len(places)) if earlier is None else np.sqrt(((places - earlier) ** 2).sum(1).astype(np.float64))
        self.moved = moved
        # the farthest move among all other centroids
        self.others_moved = np.array([np.delete(moved, c).max(initial=0) for c in range(len(places))])

    def squares(self, points: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Exact squared distances between points and one centroid each."""
        apart = points - self.places[numbers]
        return np.einsum("ij,ij->i", apart, apart)

    def assign(self, points: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        """Updates the four columns of state to the nearest centroids; of equal ones, the smaller number."""
        upper += self.moved[nearest]
        lower -= self.others_moved[nearest]
        if self.gaps.shape[1]:  # within half the way to the next centroid, all others are farther than that
            half = self.gaps[nearest, 0] / 2
            np.maximum(lower, half, out=lower, where=upper * (1 + SLACK) < half)
        open_ = np.flatnonzero(upper * (1 + SLACK) >= lower)
        own = self.squares(points[open_], nearest[open_])
        upper[open_] = np.sqrt(own)
        left = upper[open_] * (1 + SLACK) >= lower[open_]
        open_, best = open_[left], own[left]
        mine, first, next_ = points[open_], nearest[open_], second[open_]
        runner = np.where(first == next_, np.iinfo(np.int64).max, self.squares(mine, next_))
        swap = (runner < best) | ((runner == best) & (next_ < first))
        first, next_ = np.where(swap, next_, first), np.where(swap, first, next_)
        best, runner = np.where(swap, runner, best), np.where(swap, best, runner)
        centre, radius = first.copy(), np.sqrt(best)
        rows = np.arange(len(open_))
        for step in range(self.gaps.shape[1]):
            reach = (radius[rows] + np.sqrt(runner[rows])) * (1 + SLACK)
            rows = rows[self.gaps[centre[rows], step] <= reach]
            if not len(rows):
                break
            other = self.neighbours[centre[rows], step]
            square = self.squares(mine[rows], other)
            wins = (square < best[rows]) | ((square == best[rows]) & (other < first[rows]))
            places = ~wins & (square < runner[rows]) & (other != first[rows])
            won, placed = rows[wins], rows[places]
            next_[won], runner[won] = first[won], best[won]
            first[won], best[won] = other[wins], square[wins]
            next_[placed], runner[placed] = other[places], square[places]
        nearest[open_], second[open_] = first, next_
        upper[open_], lower[open_] = np.sqrt(best), np.sqrt(runner)


def _points(column: pa.ListArray, components: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, components)


def _assigned(points: DataFrame, centroids: Centroids, components: int) -> DataFrame:
    """The points (id, point, state) with their state brought up to the given centroids."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = [np.array(batch.column(c)) for c in range(2, 6)]
            centroids.assign(_points(batch.column(1), components), *state)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, state)], batch.schema.names)

    return points.mapInArrow(update, points.schema)


def _means(points: DataFrame, places: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without vectors stays."""
    components = places.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(places), components + 1), np.int64)  # the last column counts
        for batch in batches:
            own = np.array(batch.column(1))
            np.add.at(sums[:, :-1], own, _points(batch.column(0), components))
            sums[:, -1] += np.bincount(own, minlength=len(places))
        used = np.flatnonzero(sums[:, -1])
        at = np.tile(np.arange(components + 1), len(used))
        yield pa.RecordBatch.from_pydict({"c": np.repeat(used, components + 1), "i": at, "s": sums[used].ravel()})

    parts = points.select("point", "nearest").mapInArrow(add, "c long, i long, s long")
    sums: dict[int, dict[int, int]] = {}
    for c, i, s in parts.groupBy("c", "i").agg(F.sum("s")).collect():  # centroids times components
        sums.setdefault(c, {})[i] = s
    means = places.copy()
    for c, own in sums.items():
        means[c] = [own[i] // own[components] for i in range(components)]
    return means


def cluster(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: int = SCALE,
    seed: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) per vector, the distance squared, and the final centroids.

    The first centroids are the vectors whose ids, after the seed and a colon, have the smallest
    sha256. Each round assigns all vectors and moves the centroids; then all are assigned once more.
    """
    points = vectors.select(
        F.col(id_col).alias("id"), whole_components(vector_col, components, scale).alias("point")
    ).where("point is not null")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "point").limit(centroids).select("point").collect()
    places = np.array([r["point"] for r in first], np.int64).reshape(-1, components)
    if not len(places):
        return points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).toDF(
            id_col, "cluster", "distance"
        ), places
    unknown = [F.lit(0), F.lit(min(1, len(places) - 1)), F.lit(float("inf")), F.lit(0.0)]
    state = points.select("id", "point", *[c.alias(n.split()[0]) for c, n in zip(unknown, _STATE.split(", "))])
    earlier, kept = None, []
    for _ in range(rounds):
        state = _assigned(state, Centroids(places, earlier), components).persist()
        earlier, places = places, _means(state, places)
        kept.append(state)
        if len(kept) > 1:
            kept.pop(0).unpersist()
    last = Centroids(places, earlier)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array(batch.column(2))
            squares = last.squares(_points(batch.column(1), components), own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own), pa.array(squares)], ["id", "cluster", "distance"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    done = saved(
        _assigned(state, last, components).mapInArrow(measure, f"id {id_type}, cluster int, distance long")
    )
    for df in kept:
        df.unpersist()
    return done.withColumnRenamed("id", id_col), places


def cluster_report(assigned: DataFrame, places: np.ndarray) -> DataFrame:
    """The rows of :func:`cluster` with the distances summed per cluster and over all, and the centroid's sha256."""
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    rows = [
        (c, total, sum(sums.values()), hashlib.sha256(",".join(map(str, places[c].tolist())).encode()).hexdigest())
        for c, total in sums.items()
    ]
    schema = "number int, cluster_inertia long, inertia long, centroid_sha256 string"
    about = F.broadcast(assigned.sparkSession.createDataFrame(rows, schema))
    return assigned.join(about, F.col("cluster") == F.col("number")).drop("number")
