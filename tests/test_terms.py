"""Colleagues, gaps, survival and party make-up on made-up terms, worked out by hand or day by day."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rolespan.plans import terms as D
from rolespan.plans.lineages import seat_lineages

AS_OF = dt.date(2000, 1, 31)
DDL = "entity_id long, party string, region string, started date, ended date, closed date"


def day(n: int) -> dt.date:
    return dt.date(2000, 1, 1) + dt.timedelta(days=n)


def roster(spark, terms):
    """Rows from (party, region, first day, end day or None) in days after 1 January 2000."""
    return spark.createDataFrame(
        [
            (i, party, region, None if a is None else day(a), None if b is None else day(b), AS_OF if b is None else day(b))
            for i, (party, region, a, b) in enumerate(terms)
        ],
        DDL,
    )


def test_colleagues_are_those_met_on_some_day(spark):
    rng = random.Random(4)
    terms = [("A", "N", 0, 10), ("A", "N", 10, 20), ("A", "N", 5, 5), ("A", "N", 9, 3), ("A", "N", None, 9), ("A", "N", 8, None)]
    terms += [("B", "S", a, a + rng.randint(-2, 6)) for a in rng.choices(range(25), k=60)]
    days = [set(range(a, 30 if b is None else b)) if a is not None else set() for _, _, a, b in terms]
    wanted = {i: sum(bool(mine & other) for j, other in enumerate(days) if j != i) for i, mine in enumerate(days)}
    found = dict(map(tuple, D.colleagues_in_office(roster(spark, terms)).collect()))
    assert found == wanted
    assert sum(found.values()) % 2 == 0
    first_two = roster(spark, terms[:2])  # one ends on the day the other starts
    assert [r["colleagues"] for r in D.colleagues_in_office(first_two).collect()] == [0, 0]


def test_gaps_lie_between_merged_terms(spark):
    terms = [
        ("A", "North", 5, 8), ("A", "North", 6, 7), ("A", "North", 8, 9), ("A", "North", 12, 12), ("A", "North", 20, None),
        ("A", "South", 0, 20), ("A", "South", 10, None), ("A", None, 0, 4), ("A", "Elsewhere", 0, 4),
    ]
    domain = spark.createDataFrame([("N", "North"), ("S", "South"), ("E", "East")], "code string, canton string")
    found = D.unrepresented_periods(roster(spark, terms), domain, AS_OF).orderBy("code", "from_date").collect()
    assert [tuple(r) for r in found] == [
        ("E", "East", day(0), AS_OF, 30),  # never represented
        ("N", "North", day(0), day(5), 5),
        ("N", "North", day(9), day(20), 11),
    ]
    assert D.unrepresented_periods(roster(spark, terms).where("false"), domain, AS_OF).collect() == []


def test_survival_counts_open_terms_until_now(spark):
    # served 2, 2, 4 and 8 days and left; 4 and 25 days and still there; one never valid
    terms = [("A", "N", 0, 2), ("A", "N", 1, 3), ("A", "N", 3, 7), ("A", "N", 1, 9), ("A", "N", 26, None), ("A", "N", 5, None)]
    people = roster(spark, [*terms, ("A", "N", 9, 3)])
    found = [tuple(r) for r in D.tenure_survival(people).orderBy("days").collect()]
    assert [r[:3] for r in found] == [(2, 6, 2), (4, 4, 1), (8, 2, 1)]
    assert [r[3] for r in found] == pytest.approx([4 / 6, 4 / 6 * 3 / 4, 4 / 6 * 3 / 4 / 2])
    everyone_left = roster(spark, terms[:4])
    assert D.tenure_survival(everyone_left).orderBy("days").collect()[-1]["share_remaining"] == 0.0


def test_outlook_divides_the_later_share_by_the_present_one(spark):
    # 500, 400 and 100 days served and left; 30 days and still there; nobody served 30 + 365 + 200
    terms = [("A", "N", -600, -100), ("A", "N", -600, -200), ("A", "N", -600, -500), ("A", "N", 0, None), ("A", "N", -200, None)]
    found = {r["entity_id"]: r["stay_share"] for r in D.stay_outlook(roster(spark, terms)).collect()}
    # after 100 days 3 of 4 remain (the one at 30 days is out of sight); nobody leaves between 100 and 395 days
    assert found == {3: pytest.approx(3 / 4), 4: None}


def test_periods_end_only_when_a_party_gains_or_loses(spark):
    terms = [("A", "N", 0, 4), ("A", "N", 4, 6), ("B", "N", 2, 6), (None, "N", 10, 12), ("B", "N", 11, 11)]
    found = D.party_composition_periods(roster(spark, terms)).orderBy("from_date", "party").collect()
    assert [tuple(r) for r in found] == [
        (day(0), day(2), "A", 1, 1.0),
        (day(2), day(6), "A", 1, 0.5),
        (day(2), day(6), "B", 1, 0.5),
        (day(10), day(12), None, 1, 1.0),
    ]


def test_seats_pass_to_whoever_starts_next(spark):
    rng = random.Random(6)
    terms = [("A", "N", a, a + rng.choice([-1, 0, 1, 2, 3, 5, 9])) for a in rng.choices(range(28), k=80)]
    wanted, free, holders = {}, [], []  # free seats as (day, last holder, seat)
    for a, i in sorted((a, i) for i, (_, _, a, b) in enumerate(terms) if b > a):
        for seat, line in enumerate(holders, 1):
            last = line[-1]
            if terms[last][3] <= a and (terms[last][3], last, seat) not in free:
                free.append((terms[last][3], last, seat))
        free.sort()
        if free:
            day_free, last, seat = free.pop(0)
            holders[seat - 1].append(i)
            wanted[i] = (seat, len(holders[seat - 1]), last, a - day_free)
        else:
            holders.append([i])
            wanted[i] = (len(holders), 1, None, None)
    found = {r["entity_id"]: tuple(r)[1:] for r in seat_lineages(roster(spark, terms)).collect()}
    assert found == wanted
    assert seat_lineages(roster(spark, terms).where("false")).collect() == []
