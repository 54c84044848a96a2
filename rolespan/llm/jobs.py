"""The corpus operators applied to whole tables with production parameters.

Every job takes the session and the folder of the tables, and returns one DataFrame. The jobs
report digests (counts and hashes) next to ids; the operators themselves return texts, ids and
spans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolespan.llm import byte_bpe, cap_filters, centroids, decontaminate, exact_dedup, line_dedup, ppm, quality
from rolespan.llm import repeats, secrets, simhash, word_pieces
from rolespan.llm.common import documents, fold
from rolespan.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "word_bpe_49k.json"


def _digest(text: str):
    return F.sha2(F.col(text).cast("binary"), 256)


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, those removed as a later copy of a run, and the hash of the rest."""
    return line_dedup.remove_repeated_runs(documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_removed", _digest("text").alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log10 probability under models of the documents outside fold 1."""
    return ppm.score_documents(documents(spark, tables_dir), fold(F.col("doc_id")) == 1)


def train_quality_model(spark: SparkSession, tables_dir: str) -> quality.Model:
    """The quality model, learned from labelled documents outside fold 0."""
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id")) != 0)
    return quality.train(documents(spark, tables_dir), labels.select("doc_id", "quality"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the probability of good quality and the decision at the rejection threshold."""
    scores = quality.score_documents(documents(spark, tables_dir), train_quality_model(spark, tables_dir))
    return scores.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the secrets found by pattern and by randomness."""
    return secrets.find_secrets(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, those removed as repeats of earlier documents, and the hash of the rest."""
    return repeats.remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", _digest("text").alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(documents(spark, tables_dir))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, which copy of its text stays and how many there are."""
    return exact_dedup.duplicate_groups(documents(spark, tables_dir))


def word_piece_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its words and the word pieces they take."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return word_pieces.count_pieces(
        documents(spark, tables_dir), word_pieces.read_pieces(os.path.join(folder, PIECE_FILE))
    )


def byte_bpe_encoding(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its token count and the hashes of its ids and of the bytes they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_bpe.encode_documents(documents(spark, tables_dir), os.path.join(folder, RANK_FILE))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the least word edits between them."""
    return decontaminate.find_items(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector, its near duplicates and the group that they form."""
    return cap_filters.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector, its cluster and squared distance, with the sums per cluster and over all."""
    return centroids.cluster_report(*centroids.cluster(read_table(spark, tables_dir, "embeddings")))
