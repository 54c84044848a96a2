"""Approximate summaries against exact values, and the source schema check."""

from __future__ import annotations

import bisect
import dataclasses

import pytest

from rolespan.jobs import roster_jobs as J
from rolespan.jobs import source_jobs as S
from tests.helpers import duck


def within_rank(values: list, v, p: float) -> bool:
    """``v`` occurs in ``values`` at a rank within 1% of ``p * n``."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
    return lo <= hi and lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n


def test_approx_age_quartiles(spark, sf001):
    ages = sorted(r["age"] for r in J.age_panel(spark, sf001).collect() if r["age"] is not None)
    got = J.approx_age_quartiles(spark, sf001).collect()[0]
    for name, p in [("q25", 0.25), ("median", 0.5), ("q75", 0.75)]:
        assert within_rank(ages, got[name], p), (name, got[name])
    assert got["min"] == ages[0] and got["max"] == ages[-1]


def test_approx_tenure_quantiles(spark, sf001):
    days = sorted(r["days_in_office"] for r in J.tenure_days(spark, sf001).collect())
    got = J.approx_tenure_quantiles(spark, sf001).orderBy("p").collect()
    assert [round(r["p"], 1) for r in got] == [i / 10 for i in range(1, 10)]
    for r in got:
        assert within_rank(days, r["days"], r["p"]), (r["p"], r["days"])
    assert all(a["days"] <= b["days"] for a, b in zip(got, got[1:]))


def test_approx_distinct_names(spark, sf001):
    exact = duck(sf001).execute(
        "SELECT count(DISTINCT array_to_string(list_reverse(string_split(name, ', ')), ' ')) FROM office_register"
    ).fetchone()[0]
    got = S.approx_distinct_names(spark, sf001).collect()[0]["names"]
    assert abs(got - exact) <= 0.05 * exact


def test_schema_check_passes_on_the_given_tables(spark, sf001):
    report = S.source_schema_check(spark, sf001, enforced=True)
    rows = report.collect()
    assert rows and all(r["passed"] for r in rows)
    assert {r["table_name"] for r in rows} == {"office_register", "office_spans", "life_records", "canton_domain"}
