"""Jobs over the prepared roster."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rolespan.plans import analyses as A
from rolespan.plans import lineages as L
from rolespan.plans import releases as E
from rolespan.plans import terms as D
from rolespan.plans.roster import prepare_roster as _prepare
from rolespan.settings import DEFAULT_AS_OF
from rolespan.sources.tables import read_sources

DEFAULT_ON_DATE = dt.date(1950, 6, 30)


def roster(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The validated roster, lazily; see :func:`rolespan.plans.roster.prepare_roster`."""
    return _prepare(read_sources(spark, tables_dir), as_of)


def tenure_days(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.tenure_days(roster(spark, tables_dir, as_of))


def tenure_days_with_summary(spark, tables_dir, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    r = roster(spark, tables_dir, as_of)
    return A.tenure_days(r), A.describe_tenure(r)


def describe_tenure(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.describe_tenure(roster(spark, tables_dir, as_of))


def tenure_since_election(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.tenure_since_election(roster(spark, tables_dir, as_of))


def count_by_party(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.count_by(roster(spark, tables_dir, as_of), "party")


def count_by_sex(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.count_by(roster(spark, tables_dir, as_of), "sex")


def count_by_region(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.count_by(roster(spark, tables_dir, as_of), "region")


def unrepresented_regions(spark, tables_dir, as_of=DEFAULT_AS_OF):
    tables = read_sources(spark, tables_dir)
    return A.unrepresented_regions(_prepare(tables, as_of), tables.domain)


def distinct_region_count(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.distinct_region_count(roster(spark, tables_dir, as_of))


def count_by_election_month(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.count_by_month(roster(spark, tables_dir, as_of), "elected")


def count_by_birth_month(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.count_by_month(roster(spark, tables_dir, as_of), "born")


def count_by_election_day(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.count_by_election_day(roster(spark, tables_dir, as_of))


def election_days_per_year(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.election_days_per_year(roster(spark, tables_dir, as_of))


def people_elected_per_year(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.people_elected_per_year(roster(spark, tables_dir, as_of))


def active_per_year(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.active_per_year(roster(spark, tables_dir, as_of))


def active_per_year_by_party(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.active_per_year_by_party(roster(spark, tables_dir, as_of))


def age_panel(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.age_panel(roster(spark, tables_dir, as_of))


def age_profile_by_year(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.age_profile_by_year(roster(spark, tables_dir, as_of))


def age_profile_series(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.age_profile_series(roster(spark, tables_dir, as_of))


def describe_age(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.describe_age(roster(spark, tables_dir, as_of))


def approx_age_quartiles(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.approx_age_quartiles(roster(spark, tables_dir, as_of))


def approx_tenure_quantiles(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.approx_tenure_quantiles(roster(spark, tables_dir, as_of))


def list_women(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.list_women(roster(spark, tables_dir, as_of))


def still_alive(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.still_alive(roster(spark, tables_dir, as_of))


def died_in_office(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.died_in_office(roster(spark, tables_dir, as_of))


def start_before_election(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.start_before_election(roster(spark, tables_dir, as_of))


def span_date_disagreements(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.span_date_disagreements(roster(spark, tables_dir, as_of))


def holders_on_date(spark, tables_dir, as_of=DEFAULT_AS_OF, on_date: dt.date = DEFAULT_ON_DATE):
    if on_date > as_of:
        raise ValueError("on_date must not be after as_of")
    return A.holders_on_date(roster(spark, tables_dir, as_of), on_date)


def entries_and_exits_per_year(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.entries_and_exits_per_year(roster(spark, tables_dir, as_of))


def tenure_by_party(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.tenure_by_party(roster(spark, tables_dir, as_of))


def tenure_by_region(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.tenure_by_region(roster(spark, tables_dir, as_of))


def age_at_election_by_year(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.age_at_election_by_year(roster(spark, tables_dir, as_of))


def roster_frequency_profile(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.roster_frequency_profile(roster(spark, tables_dir, as_of))


def seats_by_region_per_year(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return A.seats_by_region_per_year(roster(spark, tables_dir, as_of))


def colleagues_in_office(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return D.colleagues_in_office(roster(spark, tables_dir, as_of))


def unrepresented_periods(spark, tables_dir, as_of=DEFAULT_AS_OF):
    tables = read_sources(spark, tables_dir)
    return D.unrepresented_periods(_prepare(tables, as_of), tables.domain, as_of)


def tenure_survival(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return D.tenure_survival(roster(spark, tables_dir, as_of))


def stay_outlook(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return D.stay_outlook(roster(spark, tables_dir, as_of))


def party_composition_periods(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return D.party_composition_periods(roster(spark, tables_dir, as_of))


def seat_lineages(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return L.seat_lineages(roster(spark, tables_dir, as_of))


def release_history(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return E.release_history(read_sources(spark, tables_dir), as_of)
