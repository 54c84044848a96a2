"""Yearly counts and the roster's fields are worked out once, not once per person-year or per check."""

from __future__ import annotations

import datetime as dt

import pytest

from rolespan.plans import analyses as A
from rolespan.plans.roster import prepare_roster
from tests.fixture_roster import AS_OF, tables

PEOPLE = [("Blue", "Nord", [1850, 1851]), ("Blue", "Nord", [1850, 1851]), (None, "Nord", [1851]), ("Red", None, [])]


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    ("count", "wanted"),
    [
        (A.active_per_year_by_party, {(1850, "Blue", 2), (1851, "Blue", 2), (1851, None, 1)}),
        (A.seats_by_region_per_year, {(1850, "Nord", 2), (1851, "Nord", 3)}),
    ],
)
def test_equal_spans_are_counted_before_their_years_are_listed(spark, count, wanted):
    got = count(spark.createDataFrame(PEOPLE, "party string, region string, active_years array<bigint>"))
    assert {tuple(r) for r in got.collect()} == wanted
    assert "Aggregate" in plan(got).split("Generate", 1)[1]


def test_ages_are_counted_before_they_are_summarised(spark):
    people = [(1, dt.date(1800, 1, 1), [1850, 1851]), (2, dt.date(1800, 1, 1), [1850]), (3, None, [1850])]
    got = A.describe_age(spark.createDataFrame(people, "entity_id long, born date, active_years array<bigint>"))
    assert tuple(got.first())[:2] == (3, 1)
    assert plan(got).count("Aggregate") == 2


def test_each_date_is_parsed_once(spark):
    assert plan(prepare_roster(tables(spark), AS_OF)).count("d.M.yyyy") == 5
