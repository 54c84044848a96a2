"""Every operator on a table without rows, and the pipeline on a small corpus."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from rolespan.llm import byte_bpe, decontaminate, exact_dedup, line_dedup, ppm, quality, repeats, secrets, simhash, word_pieces
from rolespan.llm.jobs import RANK_FILE
from tests.llm.made_up import rows, table


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, rows()).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    for result in (
        line_dedup.remove_repeated_runs(docs),
        ppm.score_documents(docs, F.lit(False)),
        quality.score_documents(docs, model),
        quality.drop_rejected(docs, model),
        secrets.find_secrets(docs),
        repeats.remove_repeats(docs),
        simhash.near_duplicate_groups(docs),
        exact_dedup.duplicate_groups(docs),
        word_pieces.count_pieces(docs, ["a"]),
        byte_bpe.encode_documents(docs, ranks),
        decontaminate.find_items(docs, items),
        decontaminate.drop_contaminated(docs, items),
    ):
        assert result.collect() == []


def test_pipeline_keeps_one_clean_copy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    encoded = corpus_pipeline.run(spark, sf001)
    kept = {r["doc_id"] for r in encoded.select("doc_id").collect()}
    assert 0.5 * docs.count() < len(kept) < docs.count()
    assert encoded.where("n_tokens != size(ids)").count() == 0
