"""Profiles of a table: frequency tables, numeric summaries, nulls, shape and repeats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency(df: DataFrame, key: Column | str, name: str | None = None) -> DataFrame:
    """``(key, count)`` per distinct value, null being one group, most frequent first.

    Ties are broken by the key ascending with nulls last, so the order is total.
    Values that never occur are absent.
    """
    k = F.col(key) if isinstance(key, str) else key
    alias = name or (key if isinstance(key, str) else "key")
    return (
        df.groupBy(k.alias(alias))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last(alias))
    )


def stacked_frequencies(df: DataFrame, dims: Mapping[str, Column]) -> DataFrame:
    """All frequency tables of ``dims`` in one pass: ``(dimension, value, count)``.

    Each row is expanded into one (dimension, value) pair per dimension and
    counted by a single aggregate, so many tables cost one shuffle.
    """
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), v.cast("string").alias("value")) for d, v in dims.items()]
    )
    return (
        df.select(F.inline(pairs))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def describe(values: Column, scale: float = 1.0) -> list[Column]:
    """Aggregates summarising a numeric column, for one ``agg``.

    count of non-null values, null_count, mean, std (sample, null below two
    values), min, q25, median, q75 and max. Quartiles are exact with linear
    interpolation at p*(count-1). ``scale`` divides every location statistic,
    so integer day counts can be summarised as years without losing
    exactness: Spark's exact percentile keeps one counter per distinct value,
    which stays small for day counts however many rows there are.
    """
    v = values

    def fin(c: Column) -> Column:
        return c / F.lit(scale) if scale != 1.0 else c.cast("double")

    q = F.percentile(v, [0.25, 0.5, 0.75])
    return [
        F.count(v).alias("count"),
        F.count_if(v.isNull()).alias("null_count"),
        fin(F.sum(v) / F.count(v)).alias("mean"),
        fin(F.stddev_samp(v)).alias("std"),
        fin(F.min(v)).alias("min"),
        fin(q[0]).alias("q25"),
        fin(q[1]).alias("median"),
        fin(q[2]).alias("q75"),
        fin(F.max(v)).alias("max"),
    ]


def describe_counted(value: str, times: str, scale: float = 1.0) -> list[Column]:
    """The aggregates of :func:`describe` over distinct whole numbers that each occur ``times`` times."""
    v, n = F.col(value), F.col(times)
    exact = v.cast("decimal(12,0)")
    count = F.coalesce(F.sum(F.when(v.isNotNull(), n)), F.lit(0))
    total = F.sum(v * n)
    mean = total / count
    # sums of whole numbers are exact, so nothing is lost in this difference
    squares = F.sum(exact * exact * n.cast("decimal(12,0)")) * count - total.cast("decimal(19,0)") * total
    std = F.when(count > 1, F.sqrt(squares.cast("double") / count / (count - 1)))
    q = F.percentile(v, [0.25, 0.5, 0.75], n)
    return [
        count.alias("count"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("null_count"),
        (F.when(count > 0, mean) / scale).alias("mean"),
        (std / scale).alias("std"),
        (F.min(v) / scale).alias("min"),
        (q[0] / scale).alias("q25"),
        (q[1] / scale).alias("median"),
        (q[2] / scale).alias("q75"),
        (F.max(v) / scale).alias("max"),
    ]


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, null_count)`` for every column, in one scan."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"))
            for c in df.columns
        ]
    )
    return df.agg(pairs.alias("p")).select(
        F.lit(table_name).alias("table_name"), F.inline("p")
    )


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, rows, columns)``."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("long").alias("columns"),
    )


def repeated_rows(df: DataFrame, row_key: Column) -> DataFrame:
    """Distinct rows occurring more than once: ``(row_key, copies)``.

    Rows compare on every column, two nulls counting as equal (grouping
    semantics), text by exact bytes. Partial aggregation collapses repeats
    before the shuffle.
    """
    cols = df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(row_key.alias("row_key"), "copies")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
