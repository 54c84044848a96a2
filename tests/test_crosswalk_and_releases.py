"""People linked by name and dates, and two releases compared; all people are made up."""

from __future__ import annotations

import datetime as dt

from rolespan.functions.names import bare_letters
from rolespan.plans.releases import release, release_history, roster_changes
from rolespan.plans.roster import prepare_roster
from tests import fixture_roster as FX


def test_names_are_compared_by_their_letters(spark):
    names = ["Ilka M. von Bérg", "ILKA VON-BERG", "J.R. Ämter Jr.", "M.", None, "  ", "Ǆ K. Å."]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string").orderBy("i")
    assert [r[0] for r in df.select(bare_letters("n")).collect()] == [
        "ilkavonberg", "ilkavonberg", "jramterjr", "", None, "", "dz",
    ]


def test_changes_lead_from_one_release_to_the_next(spark):
    later = FX.AT + dt.timedelta(days=40)
    register = [
        *FX.REGISTER[:5],
        ("Gisel, Yara", "Green", "Süd (SU)", "07.12.2022", None, "W", "01.01.2023", later),  # new
        ("Falk, Oren", None, "Nord (NO)", "09.12.2020", "30.12.2022", "M", "01.01.2021", later),  # party and end differ
        ("Eskil, Mara", "Red", "West (WE)", "07.12.1853", "30.06.1852", "W", "01.01.1854", later),  # now invalid
        ("Aldér, Runo", "Blue", "Nord (NO)", "16.11.1850", "10.03.1853", "M", "16.11.1850", later),  # unchanged
    ]
    tables = FX.tables(spark, register=register)
    old, new = release(tables, later, FX.AS_OF), prepare_roster(tables, FX.AS_OF)
    changes = [tuple(r) for r in roster_changes(old, new).collect()]
    assert sorted(changes, key=str) == sorted(
        [
            (4, "removed", None, None, None),
            (5, "changed", "party", "Blue", None),
            (5, "changed", "ended", "2022-12-31", "2022-12-30"),
            (6, "added", None, None, None),
        ],
        key=str,
    )
    assert roster_changes(new, new).collect() == []


def test_the_history_follows_the_releases_one_by_one(spark):
    def at(month: int, day: int = 5) -> dt.datetime:
        return dt.datetime(2025, month, day, 12)

    def capture(person: int, when: dt.datetime, **changes) -> tuple:
        row = dict(zip(("name", "party", "canton", "elected", "retired", "sex", "first_day"), FX.REGISTER[person]))
        return (*(row | changes).values(), when)

    register = [
        *[capture(i, at(1)) for i in range(4)],
        capture(4, at(2)), capture(0, at(2), party="Red"), capture(0, at(2), party="Red"),
        capture(1, at(4), elected="31.02.1850"),  # leaves the roster
        capture(2, at(4)), capture(2, at(4), party="Other"),  # two captures at one time: ambiguous
        capture(1, at(6)), capture(2, at(6), retired=None), capture(0, at(6), name="Runo Aldér"),  # a second raw name
        capture(5, at(7)), capture(5, at(7, 9), sex=None), capture(0, at(8, 1), party="Late"), capture(4, at(9), sex="W"),
    ]
    tables = FX.tables(spark, register=register)
    wanted, before = [], prepare_roster(FX.tables(spark, register=[]), FX.AS_OF)
    for month in (1, 2, 4, 6, 7, 8, 9):
        now = release(tables, dt.datetime(2025, month + 1, 1), FX.AS_OF)
        changes = {(r["entity_id"], r["change"]) for r in roster_changes(before, now).collect()}
        counts = [sum(c == kind for _, c in changes) for kind in ("added", "removed", "changed")]
        wanted.append((dt.date(2025, month, 1), now.count(), now.where("ended is null").count(), *counts))
        before = now
    assert sorted(tuple(r) for r in release_history(tables, FX.AS_OF).collect()) == wanted
    assert len({r[1:] for r in wanted}) > 4
