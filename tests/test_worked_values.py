"""Joins, profiles and summaries of the six made-up people, with values worked out without the library."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from rolespan.jobs import roster_jobs as J
from rolespan.jobs import source_jobs as S
from rolespan.plans import analyses as A
from rolespan.plans import raw as W
from rolespan.plans.roster import prepare_roster
from tests import fixture_roster as FX


@pytest.fixture(scope="module")
def roster(spark):
    return prepare_roster(FX.tables(spark), FX.AS_OF).cache()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    for name, df in FX.tables(spark).by_name().items():
        df.write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_shapes_and_missing_values(spark):
    t = FX.tables(spark, register=[*FX.REGISTER, (None, None, None, "1.1.1900", None, None, "1.1.1900", FX.AT)])
    assert rows(W.table_shapes(t)) == [
        ("canton_domain", 4, 2), ("life_records", 6, 9), ("office_register", 7, 8), ("office_spans", 6, 4),
    ]
    missing = {r[:2]: r[2] for r in rows(W.null_counts_report(t)) if r[2]}
    assert missing == {
        ("office_register", "name"): 1, ("office_register", "party"): 1, ("office_register", "canton"): 1,
        ("office_register", "retired"): 2, ("office_register", "sex"): 1,
        ("life_records", "in_office_until"): 2, ("life_records", "died"): 2,
    }


def test_summaries_of_tenure_and_age(roster):
    days = [845, 730, 1000, 180, 729, 350]
    got = A.describe_tenure(roster).first()
    assert (got["count"], got["null_count"], got["min"], got["max"]) == (6, 0, 180, 1000)
    assert (got["mean"], got["median"], got["q25"], got["q75"]) == (639, 729.5, 444.75, 816.25)
    assert got["std"] == pytest.approx(statistics.stdev(days))
    born = {1: dt.date(1796, 3, 3), 2: dt.date(1804, 2, 29), 3: dt.date(1810, 9, 20), 4: dt.date(1815, 6, 12), 5: dt.date(1960, 1, 1), 6: dt.date(1971, 6, 30)}
    served = {1: range(1850, 1854), 2: range(1851, 1853), 3: range(1853, 1856), 4: [1854], 5: [2021, 2022], 6: [2023]}
    ages = [(dt.date(y, 1, 1) - born[i]).days / 365 for i, years in served.items() for y in years]
    got = A.describe_age(roster).first()
    low, middle, high = statistics.quantiles(ages, method="inclusive")
    wanted = (statistics.mean(ages), statistics.stdev(ages), min(ages), low, middle, high, max(ages))
    assert got["count"] == 13
    assert tuple(got)[2:] == pytest.approx(wanted)


def test_counts_per_year_day_and_group(roster):
    assert [tuple(r) for r in A.people_elected_per_year(roster).collect()] == [(1850, 2), (1853, 2), (2020, 1), (2022, 1)]
    assert A.distinct_region_count(roster).first()[0] == 3
    assert rows(A.holders_on_date(roster, dt.date(1852, 6, 30))) == [("Blue", 2)]
    assert rows(A.holders_on_date(roster, dt.date(1853, 3, 10))) == []  # the last day does not count
    assert rows(A.entries_and_exits_per_year(roster)) == [
        (1850, 1, 0), (1851, 1, 0), (1852, 0, 1), (1853, 1, 1), (1854, 1, 1), (1855, 0, 1), (2021, 1, 0), (2022, 0, 1), (2023, 1, 0),
    ]
    assert [tuple(r) for r in A.tenure_by_party(roster).collect()] == [
        ("Blue", 3, 768.0, 845, 729), ("Green", 2, 675.0, 1000, 350), ("Red", 1, 180.0, 180, 180),
    ]


def test_jobs_with_a_second_result(spark, folder):
    merged, keys = S.integrate_with_key_report(spark, folder)
    assert merged.count() == 6 and keys.count() == 0
    tenures, summary = J.tenure_days_with_summary(spark, folder, FX.AS_OF)
    assert [r["days_in_office"] for r in tenures.collect()] == [1000, 845, 730, 729, 350, 180]
    assert summary.first()["mean"] == 639
    days = {r["name"]: r["days_in_office"] for r in S.register_with_days(spark, folder).collect()}
    assert days["Corvin-Dahl, Teo"] == 1000 and days["Gisel, Yara"] is None


def test_linked_roster_keeps_lives_apart(spark, tmp_path):
    swap = {1: 3, 3: 1}  # two life records under each other's number
    records = [(swap.get(r[0], r[0]), *r[1:]) for r in FX.RECORDS]
    spans = [(*s[:2], s[2].replace("é", "e"), s[3]) for s in FX.SPANS]  # a lost accent
    spans[4] = (*spans[4][:3], "1961–")  # not the record's birth year
    register = [*FX.REGISTER, (*FX.REGISTER[3][:1], "Other", *FX.REGISTER[3][2:])]  # two captures at one time
    for name, df in FX.tables(spark, register=register, spans=spans, records=records).by_name().items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    out = S.linked_roster(spark, str(tmp_path), f"{tmp_path}/out", FX.AS_OF)
    assert {r["entity_id"]: (r["name"], str(r["born"]), r["linked"]) for r in out.collect()} == {
        1: ("Runo Aldér", "1796-03-03", True),
        2: ("Ilka M. von Berg", "1804-02-29", True),
        3: ("Teo Corvin-Dahl", "1810-09-20", True),
        5: ("Oren Falk", "1960-01-01", False),
        6: ("Yara Gisel", "1971-06-30", True),
    }
    assert rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [(4, "Mara Eskil", "differing_captures")]


def test_gaps_are_filled_from_the_most_frequent_party_of_a_code(spark, tmp_path):
    gone = {"von Berg, Ilka M.": (1,), "Eskil, Mara": (1, 2), "Gisel, Yara": (2,)}  # missing fields by position
    register = [tuple(None if i in gone.get(r[0], ()) else v for i, v in enumerate(r)) for r in FX.REGISTER]
    records = [(*r[:3], "B" if r[0] == 3 else r[3], *r[4:]) for r in FX.RECORDS]
    for name, df in FX.tables(spark, register=register, records=records).by_name().items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    filled = S.roster_gaps_filled(spark, str(tmp_path), f"{tmp_path}/out", FX.AS_OF)
    assert rows(filled) == [
        (1, "Blue", "Nord (NO)", False, False),
        (2, "Blue", "Süd (SU)", True, False),
        (3, "Green", "Nord (NO)", False, False),  # known, although most with this code are Blue
        (4, None, "West (WE)", False, True),  # nobody else has this code
        (5, "Blue", "Nord (NO)", False, False),
        (6, "Green", "Süd (SU)", False, True),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/party_codes")) == [("B", "Blue"), ("G", "Green")]
