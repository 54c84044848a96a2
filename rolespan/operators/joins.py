"""Join keys: counting them per side and reporting what breaks a one-to-one join.

A one-to-one join is valid when every key occurs exactly once on each side.
Both checks come from one table with each key's count per side. The rows of
both sides are counted together in one aggregate, so no join is needed: a
task holds hash tables of keys and their counts. With more rows there are more
tasks, not larger tables. A key shared by very many rows takes up one entry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of both sides that one task counts, on average.
TASK_ROWS = 500_000


def needs_more_tasks(df: DataFrame, rows: int | None) -> bool:
    """Whether ``rows`` are too many for the session's number of shuffle partitions."""
    return rows is not None and rows > TASK_ROWS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(df: DataFrame, key: str, rows: int | None) -> DataFrame:
    """``df``, dealt out by ``key`` in more tasks if ``rows`` are too many for the session's number.

    An aggregate on ``key`` then sorts about TASK_ROWS rows in a task, however many there are. Two
    sides with the same ``rows`` are dealt alike, so joining them on their keys needs no other shuffle.
    """
    return df.repartition(math.ceil(rows / TASK_ROWS), key) if needs_more_tasks(df, rows) else df


def frequent_keys(df: DataFrame, key: str, rows: int) -> list:
    """The keys with so many of the ``rows`` of ``df`` that each would fill a task of its own."""
    least = max(2, TASK_ROWS)
    # every key of this share is among the items found, but rarer ones can be too
    found = df.where(F.col(key).isNotNull()).freqItems([key], min(1.0, max(1e-4, least / rows / 2))).first()[0]
    counts = df.where(F.col(key).isin(found)).groupBy(key).count()
    return [r[0] for r in counts.where(F.col("count") >= least).collect()]


def keyed(df: DataFrame, key: Column | str, weight: Column | None = None, carried: Column | None = None) -> DataFrame:
    """``(key, weight, carried)``: one side of a join for :func:`paired_counts`.

    A row counts once, or ``weight`` times. ``carried`` is a number to keep with the key.
    """
    k = F.col(key) if isinstance(key, str) else key
    w = F.lit(1) if weight is None else weight
    c = F.lit(None) if carried is None else carried
    return df.select(k.alias("key"), w.cast("long").alias("weight"), c.cast("long").alias("carried"))


def paired_counts(left: DataFrame, right: DataFrame, rows: int | None = None) -> DataFrame:
    """``(key, left_count, right_count, carried)`` over the union of both key sets.

    Both sides come from :func:`keyed`. Counts are 0 where a key is missing on a side. A null key
    never matches the other side, so it shows up once per side as unmatched. ``carried`` is the
    greatest one of the key's rows. ``rows``, about how many rows both sides have together, sets the
    number of tasks; without it there are as many as in any other shuffle.
    """
    none = F.lit(0).cast("long")
    both = left.select("key", F.col("weight").alias("l"), none.alias("r"), "carried").unionByName(
        right.select("key", none.alias("l"), F.col("weight").alias("r"), "carried")
    )
    if rows is not None:
        both = both.repartition(max(1, math.ceil(rows / TASK_ROWS)), "key")
    # the second column is null for all keys but the null key, which it keeps apart per side
    return (
        both.groupBy("key", F.when(F.col("key").isNull(), F.col("l") > 0).alias("null_on_left"))
        .agg(F.sum("l").alias("left_count"), F.sum("r").alias("right_count"), F.max("carried").alias("carried"))
        .drop("null_on_left")
    )


def _sides(pairs: DataFrame, join_name: str) -> DataFrame:
    """One row per key and side it occurs on: (join_name, side, key, count, other)."""
    both = F.array(
        F.struct(F.lit("left").alias("side"), F.col("left_count").alias("count"), F.col("right_count").alias("other")),
        F.struct(F.lit("right").alias("side"), F.col("right_count").alias("count"), F.col("left_count").alias("other")),
    )
    return (
        pairs.select(F.col("key").cast("string").alias("key"), F.explode(both).alias("s"))
        .where(F.col("s.count") > 0)
        .select(
            F.lit(join_name).alias("join_name"),
            F.col("s.side").alias("side"),
            F.col("key"),
            F.col("s.count").alias("count"),
            F.col("s.other").alias("other"),
        )
    )


def repeated_keys(pairs: DataFrame, join_name: str) -> DataFrame:
    """Keys occurring more than once on a side: (join_name, side, key, count)."""
    return _sides(pairs, join_name).where(F.col("count") > 1).drop("other")


def unmatched_keys(pairs: DataFrame, join_name: str) -> DataFrame:
    """Keys present on one side and absent on the other: (join_name, side, key)."""
    return _sides(pairs, join_name).where(F.col("other") == 0).select("join_name", "side", "key")


def key_problems(pairs: DataFrame, join_name: str) -> DataFrame:
    """Every key breaking the one-to-one join, with its problem.

    (join_name, side, key, problem, count): 'repeated' when the key occurs
    more than once on that side, 'unmatched' when the other side lacks it; a
    key can have both problems.
    """
    sides = _sides(pairs, join_name)
    problems = F.filter(
        F.array(
            F.when(F.col("count") > 1, F.lit("repeated")),
            F.when(F.col("other") == 0, F.lit("unmatched")),
        ),
        lambda p: p.isNotNull(),
    )
    return sides.select(
        "join_name", "side", "key", F.explode(problems).alias("problem"), "count"
    )


def unique_on_both_sides(pairs: DataFrame) -> DataFrame:
    """The keys that a validated join keeps, those occurring exactly once on each side."""
    return pairs.where((F.col("left_count") == 1) & (F.col("right_count") == 1))
