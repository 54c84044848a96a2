"""Counting join keys on both sides, and reports that must not join the sources to get there."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rolespan.operators import joins as J
from rolespan.operators.joins import keyed, paired_counts
from rolespan.operators.latest import latest_versions
from tests.fixture_roster import RECORDS, SPANS, tables


def test_null_keys_stay_apart_per_side(spark):
    left = spark.createDataFrame([("a", 2), ("b", 1), (None, 1)], "k string, w int")
    right = spark.createDataFrame([("a", 7), ("c", 8), (None, 9), (None, 5)], "k string, n int")
    pairs = paired_counts(keyed(left, "k", F.col("w")), keyed(right, "k", carried=F.col("n")))
    assert sorted(map(tuple, pairs.collect()), key=str) == [
        ("a", 2, 1, 7), ("b", 1, 0, None), ("c", 0, 1, 8), (None, 0, 2, 9), (None, 1, 0, None),
    ]


def test_more_keys_are_counted_in_more_tasks(spark, monkeypatch):
    numbers = spark.range(1000).selectExpr("id % 900 as k")
    monkeypatch.setattr(J, "TASK_ROWS", 50)
    pairs = paired_counts(keyed(numbers, "k"), keyed(numbers.where("k > 0"), "k"), rows=2000)
    assert pairs.rdd.getNumPartitions() == 40
    assert pairs.count() == 900
    assert pairs.where("key = 0").select("left_count", "right_count").collect() == [(2, 0)]


@pytest.mark.parametrize("often", [1, 300])
def test_latest_versions_sort_more_rows_in_more_tasks(spark, monkeypatch, often):
    captures = spark.range(1000).selectExpr(
        f"if(id < {often}, 'often', nullif(concat('n', id % 900), 'n899')) as k", "id as v", "id % 7 as x"
    )
    want = sorted(latest_versions(captures, "k", "v", ["x"]).collect(), key=str)
    monkeypatch.setattr(J, "TASK_ROWS", 50)
    latest = latest_versions(captures, "k", "v", ["x"], rows=1000)
    assert sorted(latest.collect(), key=str) == want
    assert latest.rdd.getNumPartitions() >= 20


def test_frequent_keys_are_those_that_fill_a_task(spark, monkeypatch):
    monkeypatch.setattr(J, "TASK_ROWS", 50)
    rows = spark.range(1000).selectExpr("case when id < 50 then 'a' when id < 99 then 'b' when id > 500 then 'c' end as k")
    assert sorted(J.frequent_keys(rows, "k", 1000)) == ["a", "c"]
