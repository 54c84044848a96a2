"""Every roster analysis against its reference SQL, on two table sets.

sf0.001 is the small regular set; ``odd`` carries nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from rolespan.jobs import roster_jobs as J
from rolespan.jobs import source_jobs as S
from rolespan.plans import roster_sql as Q
from rolespan.plans import terms_sql as TQ
from tests.conftest import data_root
from tests.helpers import assert_columns, assert_same_rows, duck

CASES = {
    "prepare_roster": (J.roster, Q.PREPARE_ROSTER_SQL),
    "tenure_days": (J.tenure_days, Q.TENURE_DAYS_SQL),
    "tenure_since_election": (J.tenure_since_election, Q.TENURE_SINCE_ELECTION_SQL),
    "count_by_party": (J.count_by_party, Q.COUNT_BY_PARTY_SQL),
    "count_by_sex": (J.count_by_sex, Q.COUNT_BY_SEX_SQL),
    "count_by_region": (J.count_by_region, Q.COUNT_BY_REGION_SQL),
    "unrepresented_regions": (J.unrepresented_regions, Q.UNREPRESENTED_REGIONS_SQL),
    "distinct_region_count": (J.distinct_region_count, Q.DISTINCT_REGION_COUNT_SQL),
    "count_by_election_month": (J.count_by_election_month, Q.COUNT_BY_ELECTION_MONTH_SQL),
    "count_by_birth_month": (J.count_by_birth_month, Q.COUNT_BY_BIRTH_MONTH_SQL),
    "count_by_election_day": (J.count_by_election_day, Q.COUNT_BY_ELECTION_DAY_SQL),
    "election_days_per_year": (J.election_days_per_year, Q.ELECTION_DAYS_PER_YEAR_SQL),
    "people_elected_per_year": (J.people_elected_per_year, Q.PEOPLE_ELECTED_PER_YEAR_SQL),
    "active_per_year": (J.active_per_year, Q.ACTIVE_PER_YEAR_SQL),
    "active_per_year_by_party": (J.active_per_year_by_party, Q.ACTIVE_PER_YEAR_BY_PARTY_SQL),
    "age_panel": (J.age_panel, Q.AGE_PANEL_SQL),
    "age_profile_by_year": (J.age_profile_by_year, Q.AGE_PROFILE_BY_YEAR_SQL),
    "age_profile_series": (J.age_profile_series, Q.AGE_PROFILE_SERIES_SQL),
    "describe_age": (J.describe_age, Q.DESCRIBE_AGE_SQL),
    "describe_tenure": (J.describe_tenure, Q.DESCRIBE_TENURE_SQL),
    "list_women": (J.list_women, Q.LIST_WOMEN_SQL),
    "still_alive": (J.still_alive, Q.STILL_ALIVE_SQL),
    "died_in_office": (J.died_in_office, Q.DIED_IN_OFFICE_SQL),
    "start_before_election": (J.start_before_election, Q.START_BEFORE_ELECTION_SQL),
    "span_date_disagreements": (J.span_date_disagreements, Q.SPAN_DATE_DISAGREEMENTS_SQL),
    "holders_on_date": (J.holders_on_date, Q.HOLDERS_ON_DATE_SQL),
    "entries_and_exits_per_year": (J.entries_and_exits_per_year, Q.ENTRIES_AND_EXITS_PER_YEAR_SQL),
    "tenure_by_party": (J.tenure_by_party, Q.TENURE_BY_PARTY_SQL),
    "tenure_by_region": (J.tenure_by_region, Q.TENURE_BY_REGION_SQL),
    "age_at_election_by_year": (J.age_at_election_by_year, Q.AGE_AT_ELECTION_BY_YEAR_SQL),
    "roster_frequency_profile": (J.roster_frequency_profile, Q.ROSTER_FREQUENCY_PROFILE_SQL),
    "seats_by_region_per_year": (J.seats_by_region_per_year, Q.SEATS_BY_REGION_PER_YEAR_SQL),
    "colleagues_in_office": (J.colleagues_in_office, TQ.COLLEAGUES_IN_OFFICE_SQL),
    "unrepresented_periods": (J.unrepresented_periods, TQ.UNREPRESENTED_PERIODS_SQL),
    "tenure_survival": (J.tenure_survival, TQ.TENURE_SURVIVAL_SQL),
    "stay_outlook": (J.stay_outlook, TQ.STAY_OUTLOOK_SQL),
    "party_composition_periods": (J.party_composition_periods, TQ.PARTY_COMPOSITION_PERIODS_SQL),
    "roster_exclusions": (S.roster_exclusions, Q.ROSTER_EXCLUSIONS_SQL),
}

ORDERED = {
    "tenure_days", "count_by_party", "count_by_sex", "count_by_region", "count_by_election_month",
    "count_by_birth_month", "count_by_election_day", "election_days_per_year", "people_elected_per_year",
    "active_per_year", "entries_and_exits_per_year", "tenure_by_party",
    "tenure_by_region", "age_at_election_by_year",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    d = os.path.join(data_root(), request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    d, con = tables
    job, sql = CASES[name]
    assert_same_rows(job(spark, d), con, sql, ordered=name in ORDERED)


def test_roster_columns(spark, sf001):
    assert_columns(
        J.roster(spark, sf001),
        "entity_id bigint, name string, party string, region string, sex string, elected date, "
        "started date, ended date, closed date, born date, died date, first_year bigint, "
        "last_year bigint, active_years array<bigint>, last_life_year bigint",
    )


def test_frequency_counts_sum_to_roster(spark, sf001):
    n = J.roster(spark, sf001).count()
    for job in (J.count_by_party, J.count_by_sex, J.count_by_region, J.count_by_election_month):
        assert sum(r["count"] for r in job(spark, sf001).collect()) == n


def test_panel_rows_equal_span_lengths(spark, sf001):
    from pyspark.sql import functions as F

    total = J.roster(spark, sf001).agg(F.sum(F.size("active_years"))).first()[0]
    assert J.age_panel(spark, sf001).count() == total
    assert sum(r["count"] for r in J.active_per_year(spark, sf001).collect()) == total
