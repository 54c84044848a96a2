"""Analyses of the prepared roster: tenures, frequency tables, headcounts, ages.

Each function takes the roster (see :mod:`rolespan.plans.roster`) and returns
a lazy DataFrame. Frequency tables are a grouped count followed by a global
sort, which Spark runs as partial aggregate, shuffle, final aggregate and a
range-partitioned sort; only groups that occur appear. Ages are whole days
since birth divided by 365, ignoring leap years on purpose, and every
statistic over them is computed on the integer days and scaled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolespan.functions.dates import january_first
from rolespan.operators.intervals import age_days_on_january_first, days_between, holds_on, yearly_panel
from rolespan.operators.profile import describe, describe_counted, frequency, stacked_frequencies

DAYS_PER_YEAR = 365.0


def tenure_days(roster: DataFrame) -> DataFrame:
    """Days from first day to closed end, longest first, ties by entity_id."""
    return roster.select(
        "entity_id", "name", "started", "closed", days_between("closed", "started").alias("days_in_office")
    ).orderBy(F.desc("days_in_office"), F.asc("entity_id"))


def describe_tenure(roster: DataFrame) -> DataFrame:
    """Summary statistics of days in office."""
    days = days_between("closed", "started")
    return roster.agg(*describe(days))


def tenure_since_election(roster: DataFrame) -> DataFrame:
    """Days from election to closed end, per person."""
    return roster.select("entity_id", days_between("closed", "elected").alias("days_since_election"))


def count_by(roster: DataFrame, column: str) -> DataFrame:
    return frequency(roster, column)


def count_by_month(roster: DataFrame, date_column: str) -> DataFrame:
    return frequency(roster, F.month(date_column), "month")


def count_by_election_day(roster: DataFrame) -> DataFrame:
    return roster.groupBy("elected").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc("count"), F.asc("elected")
    )


def election_days_per_year(roster: DataFrame) -> DataFrame:
    """Distinct election dates per year: a day electing seven people counts once."""
    days = roster.groupBy("elected").agg(F.count(F.lit(1)).alias("people"))
    return (
        days.groupBy(F.year("elected").cast("long").alias("year"))
        .agg(F.count(F.lit(1)).alias("election_days"))
        .orderBy(F.desc("election_days"), F.asc("year"))
    )


def people_elected_per_year(roster: DataFrame) -> DataFrame:
    return (
        roster.groupBy(F.year("elected").cast("long").alias("year"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("year"))
    )


def unrepresented_regions(roster: DataFrame, domain: DataFrame) -> DataFrame:
    """Domain rows whose label no roster person carries (exact bytes)."""
    present = roster.where(F.col("region").isNotNull()).select("region").distinct()
    return domain.join(present, domain["canton"] == present["region"], "left_anti").select("code", "canton")


def distinct_region_count(roster: DataFrame) -> DataFrame:
    """Distinct regions, a null region counting as one value."""
    return roster.agg(
        (F.count_distinct("region") + F.coalesce(F.max(F.col("region").isNull().cast("long")), F.lit(0))).alias("regions")
    )


def headcount_per_year(roster: DataFrame, *keys: str) -> DataFrame:
    """People per year served and value of ``keys``.

    People with equal years are counted first, so the years are listed once per distinct span
    and not once per person.
    """
    spans = roster.groupBy("active_years", *keys).agg(F.count(F.lit(1)).alias("people"))
    panel = yearly_panel(spans, "active_years", *keys, "people")
    return panel.groupBy("year", *keys).agg(F.sum("people").alias("count"))


def active_per_year(roster: DataFrame) -> DataFrame:
    return headcount_per_year(roster).orderBy(F.desc("count"), F.asc("year"))


def active_per_year_by_party(roster: DataFrame) -> DataFrame:
    return headcount_per_year(roster, "party")


def _age_days_panel(roster: DataFrame) -> DataFrame:
    panel = yearly_panel(roster, "active_years", "entity_id", "born")
    return panel.select("entity_id", "year", age_days_on_january_first("year", "born").alias("age_days"))


def age_panel(roster: DataFrame) -> DataFrame:
    """One row per person and active year, with age on 1 January as days / 365."""
    return _age_days_panel(roster).select(
        "entity_id",
        "year",
        january_first("year").alias("year_date"),
        (F.col("age_days") / DAYS_PER_YEAR).alias("age"),
    )


def age_profile_by_year(roster: DataFrame) -> DataFrame:
    """Mean, oldest and youngest age per year served; each person once per year."""
    return (
        _age_days_panel(roster)
        .groupBy("year")
        .agg(
            F.sum("age_days").alias("s"),
            F.count("age_days").alias("n"),
            F.max("age_days").alias("hi"),
            F.min("age_days").alias("lo"),
        )
        .select(
            "year",
            january_first("year").alias("year_date"),
            (F.col("s") / (F.col("n") * DAYS_PER_YEAR)).alias("mean_age"),
            (F.col("hi") / DAYS_PER_YEAR).alias("max_age"),
            (F.col("lo") / DAYS_PER_YEAR).alias("min_age"),
        )
    )


def age_profile_series(roster: DataFrame) -> DataFrame:
    """The yearly profile as long-form (year, series, value), ready to chart."""
    return (
        age_profile_by_year(roster)
        .select("year", F.col("max_age").alias("max"), F.col("mean_age").alias("mean"), F.col("min_age").alias("min"))
        .unpivot("year", ["max", "mean", "min"], "series", "value")
    )


def describe_age(roster: DataFrame) -> DataFrame:
    """Summary statistics of age over all person-years, taken from the number of them per age in days."""
    ages = _age_days_panel(roster).groupBy("age_days").agg(F.count(F.lit(1)).alias("person_years"))
    return ages.agg(*describe_counted("age_days", "person_years", scale=DAYS_PER_YEAR))


def approx_age_quartiles(roster: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of age (rank error about 1/accuracy of the rows); exact min and max.

    ``percentile_approx`` keeps a bounded sketch per partition and merges the
    sketches, so it suits panels of any size.
    """
    q = F.percentile_approx("age_days", [0.25, 0.5, 0.75], accuracy)
    return (
        _age_days_panel(roster)
        .agg(q.alias("q"), F.min("age_days").alias("lo"), F.max("age_days").alias("hi"))
        .select(
            *[(F.col("q")[i] / DAYS_PER_YEAR).alias(n) for i, n in enumerate(["q25", "median", "q75"])],
            (F.col("lo") / DAYS_PER_YEAR).alias("min"),
            (F.col("hi") / DAYS_PER_YEAR).alias("max"),
        )
    )


def approx_tenure_quantiles(roster: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of days in office: one row per p in 0.1 .. 0.9."""
    ps = [i / 10 for i in range(1, 10)]
    q = F.percentile_approx(days_between("closed", "started"), ps, accuracy)
    return roster.agg(q.alias("q")).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").cast("array<bigint>").alias("days")))
    )


def list_women(roster: DataFrame) -> DataFrame:
    return roster.where(F.col("sex") == F.lit("W")).select("entity_id", "name")


def still_alive(roster: DataFrame) -> DataFrame:
    return roster.where(F.col("died").isNull()).select("entity_id", "name", "born", "elected", "ended")


def died_in_office(roster: DataFrame) -> DataFrame:
    """People whose death date is exactly their closed end date; a null never matches."""
    return roster.where(F.col("died") == F.col("closed")).select("entity_id", "name")


def start_before_election(roster: DataFrame) -> DataFrame:
    return roster.where(F.col("started") < F.col("elected")).select(
        "entity_id", "name", "elected", "started", days_between("elected", "started").alias("days_early")
    )


def span_date_disagreements(roster: DataFrame) -> DataFrame:
    """People whose year span disagrees with their first day or end date."""
    start_year = F.year("started").cast("long")
    end_year = F.year("ended").cast("long")
    bad = (F.col("first_year") != start_year) | (F.col("ended").isNotNull() & (F.col("last_year") != end_year))
    return roster.where(bad).select(
        "entity_id", "first_year", start_year.alias("start_year"), "last_year", end_year.alias("end_year")
    )


def holders_on_date(roster: DataFrame, on_date: dt.date) -> DataFrame:
    """Seats held on ``on_date`` per party: started <= on_date < closed."""
    return (
        roster.where(holds_on("started", "closed", on_date))
        .groupBy("party")
        .agg(F.count(F.lit(1)).alias("holders"))
    )


def entries_and_exits_per_year(roster: DataFrame) -> DataFrame:
    """Per year, people who took up office and people who left; one shuffle."""
    events = F.array(
        F.struct(F.year("started").cast("long").alias("year"), F.lit(1).alias("entry"), F.lit(0).alias("exit")),
        F.when(
            F.col("ended").isNotNull(),
            F.struct(F.year("ended").cast("long").alias("year"), F.lit(0).alias("entry"), F.lit(1).alias("exit")),
        ),
    )
    return (
        roster.select(F.inline(F.filter(events, lambda e: e.isNotNull())))
        .groupBy("year")
        .agg(F.sum("entry").cast("long").alias("entries"), F.sum("exit").cast("long").alias("exits"))
        .orderBy("year")
    )


def tenure_by(roster: DataFrame, column: str) -> DataFrame:
    """People, mean, longest and shortest days in office per value of ``column``, largest groups first."""
    days = days_between("closed", "started")
    return (
        roster.groupBy(column)
        .agg(
            F.count(F.lit(1)).alias("people"),
            (F.avg(days)).alias("mean_days"),
            F.max(days).alias("max_days"),
            F.min(days).alias("min_days"),
        )
        .orderBy(F.desc("people"), F.asc_nulls_last(column))
    )


def tenure_by_party(roster: DataFrame) -> DataFrame:
    return tenure_by(roster, "party")


def tenure_by_region(roster: DataFrame) -> DataFrame:
    return tenure_by(roster, "region")


def age_at_election_by_year(roster: DataFrame) -> DataFrame:
    """People elected, and their mean, oldest and youngest age at election, per election year.

    Age is whole days from birth to election divided by 365, as in the age panel.
    """
    days = F.datediff("elected", "born")
    return (
        roster.groupBy(F.year("elected").cast("long").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.sum(days).alias("s"),
            F.count(days).alias("n"),
            F.max(days).alias("hi"),
            F.min(days).alias("lo"),
        )
        .select(
            "year",
            "people",
            (F.col("s") / (F.col("n") * DAYS_PER_YEAR)).alias("mean_age"),
            (F.col("hi") / DAYS_PER_YEAR).alias("max_age"),
            (F.col("lo") / DAYS_PER_YEAR).alias("min_age"),
        )
        .orderBy("year")
    )


def roster_frequency_profile(roster: DataFrame) -> DataFrame:
    """Every categorical frequency table of the roster, stacked, in one shuffle."""
    return stacked_frequencies(
        roster,
        {
            "party": F.col("party"),
            "sex": F.col("sex"),
            "region": F.col("region"),
            "election_month": F.month("elected"),
            "birth_month": F.month("born"),
        },
    )


def seats_by_region_per_year(roster: DataFrame) -> DataFrame:
    """Yearly headcount split by region (null as one group); summing over regions gives active_per_year."""
    return headcount_per_year(roster, "region")
