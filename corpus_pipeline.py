"""Prepares the ``documents`` table for training: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes what a stage
returns as Parquet to the shared checkpoint folder and reads it back as the next stage's input.
All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rolespan.llm import byte_bpe, decontaminate, exact_dedup, quality, simhash
from rolespan.llm.common import documents
from rolespan.llm.jobs import RANK_FILE, train_quality_model
from rolespan.settings import run_dir
from rolespan.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.drop_rejected(docs, train_quality_model(spark, tables_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of all documents with the same text, white space aside."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with their count and hashes."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), with_ids=True)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the encoded corpus."""
    docs, folder = documents(spark, tables_dir), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
