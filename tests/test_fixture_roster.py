"""End to end on the six-person roster, and every check made to fail by one change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rolespan.plans import analyses as A
from rolespan.plans import raw as W
from rolespan.plans.roster import integrate_sources, prepare_roster
from tests import fixture_roster as FX


@pytest.fixture(scope="module")
def roster(spark):
    return prepare_roster(FX.tables(spark), FX.AS_OF).cache()


def by_id(df, col):
    return {r["entity_id"]: r[col] for r in df.collect()}


def test_tenures(roster):
    assert by_id(A.tenure_days(roster), "days_in_office") == {1: 845, 2: 730, 3: 1000, 4: 180, 5: 729, 6: 350}
    assert by_id(A.tenure_since_election(roster), "days_since_election") == {
        1: 845, 2: 776, 3: 1000, 4: 205, 5: 752, 6: 375,
    }
    assert [r["entity_id"] for r in A.tenure_days(roster).collect()] == [3, 1, 2, 5, 6, 4]


def test_frequency_tables(roster):
    assert [tuple(r) for r in A.count_by(roster, "party").collect()] == [("Blue", 3), ("Green", 2), ("Red", 1)]
    assert [tuple(r) for r in A.count_by(roster, "sex").collect()] == [("M", 3), ("W", 3)]
    assert [tuple(r) for r in A.count_by(roster, "region").collect()] == [
        ("Nord (NO)", 3), ("Süd (SU)", 2), ("West (WE)", 1),
    ]
    assert [tuple(r) for r in A.count_by_month(roster, "elected").collect()] == [(12, 3), (11, 2), (4, 1)]
    assert [tuple(r) for r in A.count_by_month(roster, "born").collect()] == [(6, 2), (1, 1), (2, 1), (3, 1), (9, 1)]


def test_unrepresented_regions(spark, roster):
    assert [tuple(r) for r in A.unrepresented_regions(roster, FX.tables(spark).domain).collect()] == [
        ("OS", "Ost (OS)")
    ]


def test_election_days(roster):
    days = {str(r["elected"]): r["count"] for r in A.count_by_election_day(roster).collect()}
    assert days["1850-11-16"] == 2 and len(days) == 5
    per_year = {r["year"]: r["election_days"] for r in A.election_days_per_year(roster).collect()}
    assert per_year == {1853: 2, 1850: 1, 2020: 1, 2022: 1}


def test_headcount_and_ages(roster):
    counts = {r["year"]: r["count"] for r in A.active_per_year(roster).collect()}
    assert counts == {1850: 1, 1851: 2, 1852: 2, 1853: 2, 1854: 2, 1855: 1, 2021: 1, 2022: 1, 2023: 1}
    assert A.age_panel(roster).count() == 13
    prof = {r["year"]: r for r in A.age_profile_by_year(roster).collect()}
    assert len(prof) == 9
    assert (prof[1851]["mean_age"], prof[1851]["max_age"], prof[1851]["min_age"]) == pytest.approx((50.868493, 54.865753, 46.871233), abs=1e-6)
    assert A.age_profile_series(roster).count() == 27


def test_cohorts(roster):
    assert sorted(by_id(A.list_women(roster), "name")) == [2, 4, 6]
    assert sorted(by_id(A.still_alive(roster), "name")) == [5, 6]
    assert sorted(by_id(A.died_in_office(roster), "name")) == [1]


def test_hyphen_span_raises_in_strict_mode(spark):
    spans = [(1, "1850-1853", "Runo Aldér", "1796–1853")] + FX.SPANS[1:]
    t = FX.tables(spark, spans=spans)
    first = {r["number"]: r["first_year"] for r in W.parse_year_span(t.spans, FX.AS_OF).collect()}
    assert first[1] is None
    with pytest.raises(Exception, match="year span does not parse"):
        W.parse_year_span(t.spans, FX.AS_OF, strict=True).collect()


def test_future_open_span_gives_empty_years(spark):
    spans = FX.SPANS[:5] + [(6, "2024–", "Yara Gisel", "1971–")]
    t = FX.tables(spark, spans=spans)
    years = {r["number"]: r["active_years"] for r in W.parse_year_span(t.spans, FX.AS_OF).collect()}
    assert years[6] == []
    panel = A.age_panel(prepare_roster(t, FX.AS_OF))
    assert 6 not in {r["entity_id"] for r in panel.collect()}
    assert 6 in {r["entity_id"] for r in A.age_panel(prepare_roster(t, dt.date(2024, 12, 31))).collect()}


def test_results_stable_under_repartitioning(spark, roster):
    a = sorted(tuple(r) for r in A.active_per_year(roster).collect())
    b = sorted(tuple(r) for r in A.active_per_year(roster.repartition(7, "name")).collect())
    assert a == b


def _with_records_of(owners: dict[int, int]) -> list[tuple]:
    """The life records, some numbers holding the dates of another person."""
    rows = {r[0]: r for r in FX.RECORDS}
    return [(n, r[1], *rows[owners.get(n, n)][2:]) for n, r in rows.items()]
