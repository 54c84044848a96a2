"""Job-wide constants and the shared working folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Reference day that closes open terms. A fixed day keeps every result
# reproducible; the roster sources hold no end date later than 2026-11-30.
DEFAULT_AS_OF = dt.date(2026, 12, 31)

# Number of open terms the roster rules expect before closing them.
DEFAULT_EXPECTED_OPEN = 7


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, as named by spark.checkpoint.dir.

    Jobs keep their durable outputs and stream progress under it. It is read
    from the session and never invented, because a machine-local folder would
    not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/rolespan/{job}/{uuid.uuid4().hex}"
