"""A written roster kept current by merging batches of new register captures.

Three tables lie below ``root``, each partitioned by a hash of the normalised name:

    captures   every capture merged so far; batches are only ever added
    latest     the register's current state, one row per raw name
    roster     the roster, and per partition one row that only tells its as-of date

A merge adds the batch to the captures and builds the partitions it touches anew, in place, with
Spark's dynamic partition overwrite. All other partitions keep their files. That is exact: who is in
the roster depends on the captures and spans of one normalised name, and on the life record of one
serial number, which belongs to one span.

After a stop, merge the same batch again. Captures that are added twice count once, and the touched
partitions are built from the captures whatever state they were left in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolespan.functions.names import reorder_name
from rolespan.plans.roster import integrate_latest, latest_register, parsed_people, roster_from_parsed
from rolespan.settings import DEFAULT_AS_OF

# Partitions of a table; must not change once it exists.
PARTS = 32


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part")


def _replace_parts(df: DataFrame, path: str) -> None:
    """Overwrite the partitions that ``df`` has rows of, and no others.

    Each task writes its own file per partition, so the rows are not shuffled once more to write them.
    """
    writer = df.write.mode("overwrite").partitionBy("part").option("compression", "zstd")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def _table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_roster(spark: SparkSession, root: str) -> DataFrame:
    """The roster as of the last merge."""
    return spark.read.parquet(f"{root}/roster").where("entity_id is not null").drop("part")


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The register's current state as of the last merge, in the columns of ``latest_register``."""
    return spark.read.parquet(f"{root}/latest").drop("part")


def _touched(spark: SparkSession, root: str, batch: DataFrame, as_of: dt.date, parts: int) -> list[int]:
    """Partitions with a name of the batch, and those not yet built as of this date; all in a new table."""
    roster = _table(spark, f"{root}/roster")
    if roster is None:
        return list(range(parts))
    current = roster.where(F.col("entity_id").isNull() & (F.col("closed") == F.lit(as_of))).select("part").distinct()
    stale = set(range(parts)) - {r[0] for r in current.collect()}
    return sorted(stale | {r[0] for r in batch.select("part").distinct().collect()})


def merge_register_batch(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    spans: DataFrame,
    records: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    parts: int = PARTS,
) -> DataFrame:
    """Merge a batch of register captures into the roster table below ``root``; return the new roster.

    The first merge creates the table. On another ``as_of`` than before, every open term closes
    anew, so all partitions are built again.
    """
    batch = batch.withColumn("part", _part(reorder_name("name"), parts))
    touched = _touched(spark, root, batch, as_of, parts)
    batch.write.mode("append").partitionBy("part").option("compression", "zstd").parquet(f"{root}/captures")
    if not touched:
        return read_roster(spark, root)

    captures = spark.read.parquet(f"{root}/captures").where(F.col("part").isin(touched))
    latest = latest_register(captures.drop("part"))
    _replace_parts(latest.withColumn("part", _part(reorder_name("name"), parts)), f"{root}/latest")

    latest = spark.read.parquet(f"{root}/latest")
    own_spans = spans.where(_part(F.col("name"), parts).isin(touched))
    integrated = integrate_latest(latest.where(F.col("part").isin(touched)), own_spans, records)
    roster = roster_from_parsed(parsed_people(integrated, as_of)).withColumn("part", _part(F.col("name"), parts))
    # a partition that loses its last person is overwritten too, since it keeps this row
    built = spark.createDataFrame([(p, as_of) for p in touched], "part int, closed date")
    _replace_parts(roster.unionByName(built, allowMissingColumns=True), f"{root}/roster")
    return read_roster(spark, root)
