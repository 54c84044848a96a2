"""Bad input in the raw sources: what is excluded, reported, refused or parsed as null.

The bad rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rolespan.functions.spans import span_bounds
from rolespan.jobs.source_jobs import quarantine_unknown_regions, write_deduplicated
from rolespan.plans import analyses as A
from rolespan.plans import refresh as RF
from rolespan.plans.roster import integrate_sources, prepare_roster
from tests import fixture_roster as FX


def _written(spark, folder: str, **changed) -> str:
    for name, df in FX.tables(spark, **changed).by_name().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _replaced(rows: list[tuple], at: int, column: int, value) -> list[tuple]:
    return [(*r[:column], value, *r[column + 1 :]) if i == at else r for i, r in enumerate(rows)]


def test_a_line_break_is_no_part_of_a_year(spark):
    df = spark.createDataFrame([("1990–1995\n",), ("1990–1995",)], "t string")
    assert [tuple(r) for r in df.select(*span_bounds("t", 2000)).collect()] == [(1990, None), (1990, 1995)]


def test_an_empty_roster_has_no_regions(spark):
    assert A.distinct_region_count(prepare_roster(FX.tables(spark), FX.AS_OF).limit(0)).first()[0] == 0


def _register_file(folder, columns: list[str]) -> str:
    lines = [";".join(columns), *(";".join(f"{i}.1.2000" if "e" in c[1:] else f"x{i}" for c in columns) for i in (1, 40))]
    folder.mkdir()
    (folder / "part.csv").write_text("\n".join(lines) + "\n", encoding="utf-8-sig")
    return str(folder)


def test_a_merge_on_a_later_day_closes_open_terms_anew(spark, scratch):
    t = FX.tables(spark)
    RF.merge_register_batch(spark, f"{scratch}/t", t.register, t.spans, t.records, FX.AS_OF)
    later = dt.date(2025, 6, 30)
    merged = RF.merge_register_batch(spark, f"{scratch}/t", t.register.limit(1), t.spans, t.records, later)
    assert sorted(merged.collect()) == sorted(prepare_roster(t, later).collect())


def test_quarantined_regions_and_tables_without_repeats_are_written(spark, scratch):
    register = _replaced(FX.REGISTER, 0, 2, "Elsewhere (XX)") + FX.REGISTER[1:3]
    tables = _written(spark, f"{scratch}/in", register=register)
    quarantine_unknown_regions(spark, tables, f"{scratch}/regions")
    assert [r["name"] for r in spark.read.parquet(f"{scratch}/regions/quarantine").collect()] == ["Aldér, Runo"]
    write_deduplicated(spark, tables, f"{scratch}/once")
    assert spark.read.parquet(f"{scratch}/once/office_register.parquet").count() == 6
