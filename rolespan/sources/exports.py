"""The register from many export files whose columns come in different orders.

Spark reads all files of one call by one header. So the files' first lines are looked at first, and
the files are then read in groups of equal header, each by its own column names. There is one group
per layout, however many files there are.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rolespan.sources.tables import REGISTER_SCHEMA


class HeaderError(ValueError):
    """A file lacks an expected column."""


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(header, files): the distinct first lines below a folder, without byte-order mark, and their files."""
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    # Ids grow with the lines of a file's first block, which one task reads in order.
    first = lines.where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line")
    )
    return (
        first.groupBy("file")
        .agg(F.min_by("value", "line").alias("header"))
        .groupBy(F.ltrim("header", F.lit("﻿")).alias("header"))
        .agg(F.sort_array(F.collect_list("file")).alias("files"))
    )


def load_register_files(spark: SparkSession, folder: str, sep: str = ";") -> DataFrame:
    """All rows of the register's export files below a folder, found by column name.

    Files are UTF-8 text with a header, quoted with '"' where needed; a quoted field may hold line
    breaks and doubled quotes. Further columns are ignored, empty fields are null, and all other
    texts stay as they are. Fails with :class:`HeaderError` if a file lacks a column, before any row
    is read.
    """
    wanted, parts, lacking = REGISTER_SCHEMA.names, [], []
    for header, files in file_headers(spark, folder).collect():  # one row per layout
        names = next(csv.reader([header], delimiter=sep), [])
        missing = sorted(set(wanted) - set(names))
        if missing or len(set(names) & set(wanted)) < len([n for n in names if n in wanted]):
            lacking.append(f"{files[0]} and {len(files) - 1} more: {missing or 'repeated columns'}")
            continue
        # columns may repeat among those that are ignored, so these are named by position
        fields = [T.StructField(n if n in wanted else f"_{i}", T.StringType()) for i, n in enumerate(names)]
        rows = (
            spark.read.schema(T.StructType(fields))
            .option("header", True)
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("lineSep", "\n")
            .option("encoding", "UTF-8")
            .csv(files)
        )
        parts.append(rows.select(*wanted))
    if lacking:
        raise HeaderError("export files without all columns of the register: " + "; ".join(lacking))
    out = spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in wanted]))
    for part in parts:
        out = out.unionByName(part)
    return out.select(
        *[F.when(F.col(f.name) != "", F.col(f.name)).cast(f.dataType).alias(f.name) for f in REGISTER_SCHEMA]
    )
