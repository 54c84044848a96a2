"""The roster table merge: equal to a full rebuild, idempotent, local to its partitions, and safe to rerun."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rolespan.plans import refresh as RF
from rolespan.plans.roster import latest_register, prepare_roster
from rolespan.settings import DEFAULT_AS_OF
from rolespan.sources.tables import read_sources
from tests import fixture_roster as FX
from tests.conftest import data_root
from tests.helpers import spark_rows


def _sorted(df):
    return sorted(spark_rows(df), key=str)


def _files(root: str) -> dict[str, set[str]]:
    """Parquet files per partition folder of the built tables."""
    found = {}
    for table in ("latest", "roster"):
        for folder, _, names in os.walk(os.path.join(root, table)):
            if "part=" in folder:
                found[os.path.relpath(folder, root)] = {n for n in names if n.endswith(".parquet")}
    return found


def test_merge_equals_rebuild_and_is_idempotent(spark, scratch):
    t = read_sources(spark, os.path.join(data_root(), "odd"))
    cut = dt.datetime(2026, 7, 1)
    before = t.register.where(F.col("recorded_at") < F.lit(cut))
    after = t.register.where(F.col("recorded_at") >= F.lit(cut))
    root = os.path.join(scratch, "table")
    RF.merge_register_batch(spark, root, before, t.spans, t.records, DEFAULT_AS_OF)
    merged = _sorted(RF.merge_register_batch(spark, root, after, t.spans, t.records, DEFAULT_AS_OF))
    want = _sorted(prepare_roster(t, DEFAULT_AS_OF))
    assert merged == want
    again = _sorted(RF.merge_register_batch(spark, root, after, t.spans, t.records, DEFAULT_AS_OF))
    assert again == want
    assert _sorted(RF.read_latest(spark, root)) == _sorted(latest_register(t.register))


def test_a_batch_of_one_name_leaves_other_partitions_alone(spark, scratch):
    t = FX.tables(spark)
    RF.merge_register_batch(spark, scratch, t.register, t.spans, t.records, FX.AS_OF)
    before = _files(scratch)
    assert len(before) > 5
    later = [("Falk, Oren", "Green", "Nord (NO)", "31.02.2020", "31.12.2022", "M", "01.01.2021", FX.AT + dt.timedelta(1))]
    batch = spark.createDataFrame(later, t.register.schema)
    merged = RF.merge_register_batch(spark, scratch, batch, t.spans, t.records, FX.AS_OF)
    assert {r["entity_id"] for r in merged.collect()} == {1, 2, 3, 4, 6}  # the new election date is invalid
    after = _files(scratch)
    changed = {folder for folder in before if before[folder] != after[folder]}
    assert len({os.path.basename(folder) for folder in changed}) == 1
    assert {os.path.dirname(folder) for folder in changed} == {"latest", "roster"}


@pytest.mark.parametrize("stop_at", ["latest", "roster"])
def test_a_stopped_merge_is_completed_by_merging_again(spark, scratch, monkeypatch, stop_at):
    t = FX.tables(spark)
    RF.merge_register_batch(spark, scratch, spark.createDataFrame(FX.REGISTER[:4], t.register.schema), t.spans, t.records, FX.AS_OF)
    batch = spark.createDataFrame(FX.REGISTER[3:], t.register.schema)
    replace = RF._replace_parts

    def stops(df, path):
        if path.endswith(stop_at):
            raise KeyboardInterrupt
        replace(df, path)

    monkeypatch.setattr(RF, "_replace_parts", stops)
    with pytest.raises(KeyboardInterrupt):
        RF.merge_register_batch(spark, scratch, batch, t.spans, t.records, FX.AS_OF)
    monkeypatch.undo()
    assert RF.read_roster(spark, scratch).count() == 4
    assert _sorted(RF.merge_register_batch(spark, scratch, batch, t.spans, t.records, FX.AS_OF)) == _sorted(
        prepare_roster(t, FX.AS_OF)
    )


def test_partitions_are_written_by_the_tasks_that_hold_the_rows(spark, scratch):
    rows = spark.range(40, numPartitions=4).withColumn("part", F.lit(3))
    RF._replace_parts(rows, os.path.join(scratch, "latest"))
    assert len(_files(scratch)["latest/part=3"]) == 4  # a shuffle by partition would make it one file
    assert spark.read.parquet(os.path.join(scratch, "latest")).count() == 40
