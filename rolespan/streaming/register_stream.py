"""The register read as a stream of captures: current state, open seats and bad dates.

The current state is a streaming aggregate per name, kept in Spark's own state store. Each micro-batch
updates the names it holds. The store is the current-state table: ``current_register`` reads it below
the stream's checkpoint, one row per name. Hence

* arrival order, repeats and batch boundaries never change the result, since the aggregate is a
  greatest and a least capture, and one older than the latest changes nothing;
* Spark commits the state together with the files that were consumed, so a restart resumes after the
  last finished batch, and a batch that is run again starts from the state before it.

The number of state partitions is that of ``spark.sql.shuffle.partitions`` at the first start.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolespan.functions.dates import parse_dmy
from rolespan.operators.latest import state_to_latest, version_state
from rolespan.plans.register import register_bad_fields_stream
from rolespan.plans.roster import latest_register
from rolespan.sources.tables import REGISTER_DATE_COLUMNS, REGISTER_SCHEMA, REGISTER_VALUE_COLUMNS

KEY, VERSION = "name", "recorded_at"


def read_register_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Register captures arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(REGISTER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _started(writer, checkpoint_dir: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_register_state(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Maintain the register's current state from the captures in ``source_dir``.

    With ``available_now`` the query processes what has arrived and stops; otherwise it keeps
    running and the caller owns the returned query.
    """
    captures = read_register_stream(spark, source_dir, files_per_batch)
    state = version_state(captures, KEY, VERSION, REGISTER_VALUE_COLUMNS)
    return _started(state.writeStream.outputMode("update").format("noop"), checkpoint_dir, available_now)


def current_register(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The register's current state after the last finished batch, in the columns of ``latest_register``."""
    try:
        store = spark.read.format("statestore").load(checkpoint_dir)
    except PySparkException as missing:  # no batch is finished yet
        if not (missing.getCondition() or "").startswith("STDS_"):
            raise
        return latest_register(spark.createDataFrame([], REGISTER_SCHEMA))
    state = store.select(f"key.{KEY}", F.col("value.max").alias("hi"), F.col("value.min").alias("lo"))
    latest = state_to_latest(state, KEY, VERSION, REGISTER_VALUE_COLUMNS)
    return latest.select(KEY, *REGISTER_VALUE_COLUMNS, VERSION, "conflict")


def open_seats_by_party(current: DataFrame) -> DataFrame:
    """Seats held per party: latest captures without an end date; conflicting names are left out."""
    held = current.where(~F.col("conflict") & F.col("retired").isNull())
    return held.groupBy("party").agg(F.count(F.lit(1)).alias("open_seats"))


def run_bad_dates(
    spark: SparkSession,
    source_dir: str,
    quarantine_dir: str,
    clean_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Split arriving captures: failing date fields to quarantine, fully valid rows to clean.

    Both outputs are written per batch id, so a replayed batch replaces its
    own output and no row is lost or doubled.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            register_bad_fields_stream(batch).write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch_id={batch_id}"
            )
            ok = F.lit(True)
            for c in REGISTER_DATE_COLUMNS:
                ok = ok & (F.col(c).isNull() | parse_dmy(c).isNotNull())
            batch.where(ok).write.mode("overwrite").parquet(f"{clean_dir}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    captures = read_register_stream(spark, source_dir, files_per_batch)
    return _started(captures.writeStream.foreachBatch(split), checkpoint_dir, available_now)


QUARANTINE_SCHEMA = "name string, recorded_at timestamp_ntz, column_name string, value string"


def read_outputs(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """Rows written by a stream below ``folder``, without the batch id."""
    empty = spark.createDataFrame([], ddl)
    try:
        # Partition discovery would add batch_id; keep only the declared columns.
        return spark.read.schema(ddl).parquet(folder).select(*empty.columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return empty


__all__ = [
    "current_register",
    "open_seats_by_party",
    "read_outputs",
    "run_bad_dates",
    "run_register_state",
]
