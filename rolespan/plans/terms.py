"""Terms as stretches of days: colleagues, gaps, survival and party make-up over time.

A person holds office on the days from ``started`` up to, but not including, ``closed``. Whoever has
``closed`` on or before ``started`` holds it on no day.

No person is ever compared with another one. Terms are first counted per calendar day, with partial
aggregation; what runs over all days then has at most one row per day (and party or region) however
many people there are. The sources write years with four digits, so that is under 3.7 million days,
and a table with one row per day may be broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolespan.operators.intervals import days_between

YEAR_DAYS = 365


def holding(roster: DataFrame) -> DataFrame:
    """The people who hold office on at least one day."""
    return roster.where(F.col("started") < F.col("closed"))


def starts_and_ends(roster: DataFrame, *keep: str) -> DataFrame:
    """(keep..., day, starts, ends): two rows per term, one for each of its dates."""
    events = F.array(
        F.struct(F.col("started").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("closed").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )
    return holding(roster).select(*keep, F.inline(events))


def colleagues_in_office(roster: DataFrame) -> DataFrame:
    """(entity_id, colleagues): how many others held office on some day on which the person did.

    These are all who started before the person's end, without those who had left by the start.
    """
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        starts_and_ends(roster)
        .groupBy("day")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .select(
            "day",
            F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("started_before"),
            F.sum("ends").over(until).alias("ended_until"),
        )
    )
    at_end = F.broadcast(days.select(F.col("day").alias("closed"), "started_before"))
    at_start = F.broadcast(days.select(F.col("day").alias("started"), "ended_until"))
    others = F.col("started_before") - F.col("ended_until") - 1
    return (
        roster.select("entity_id", "started", "closed")
        .join(at_end, "closed", "left")
        .join(at_start, "started", "left")
        .select(
            "entity_id",
            F.when(F.col("started") < F.col("closed"), others).otherwise(F.lit(0)).cast("long").alias("colleagues"),
        )
    )


def unrepresented_periods(roster: DataFrame, domain: DataFrame, as_of: dt.date) -> DataFrame:
    """(code, canton, from_date, until_date, days): longest stretches of days without anyone from a region.

    They lie between the first day that anyone started and ``as_of``; ``until_date`` is the first day
    after the stretch. Terms of one region that start on the same day are merged before the window.
    """
    opening = roster.agg(F.min("started")).scalar()
    terms = holding(roster).groupBy("region", "started").agg(F.max("closed").alias("closed"))
    region = ["code", "canton"]
    own = domain.join(terms, domain["canton"] == terms["region"]).select(*region, "started", "closed")
    end = domain.select(*region, F.lit(as_of).alias("started"), F.lit(as_of).alias("closed"))
    earlier = Window.partitionBy(*region).orderBy("started", "closed").rowsBetween(Window.unboundedPreceding, -1)
    return (
        own.unionByName(end)
        .select(
            *region,
            F.coalesce(F.max("closed").over(earlier), opening).alias("from_date"),
            F.least("started", F.lit(as_of)).alias("until_date"),
        )
        .where("from_date < until_date")
        .withColumn("days", days_between("until_date", "from_date"))
    )


def _survival(roster: DataFrame) -> DataFrame:
    """(days, leavers, serving, at_risk, share_remaining) for every length of service on the roster."""
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    lengths = (
        roster.select(days_between("closed", "started").alias("days"), F.col("ended").isNotNull().alias("left"))
        .where("days >= 0")
        .groupBy("days")
        .agg(F.count_if("left").alias("leavers"), F.count_if(~F.col("left")).alias("serving"))
        .withColumn("at_risk", F.sum(F.col("leavers") + F.col("serving")).over(longer))
    )
    return lengths.withColumn("share_remaining", F.product(1 - F.col("leavers") / F.col("at_risk")).over(shorter))


def tenure_survival(roster: DataFrame) -> DataFrame:
    """(days, at_risk, leavers, share_remaining) per length of service after which someone left.

    The product-limit estimate: people still in office count among those at risk up to the days they
    have served, and never as leavers.
    """
    return _survival(roster).where("leavers > 0").select("days", "at_risk", "leavers", "share_remaining")


def stay_outlook(roster: DataFrame) -> DataFrame:
    """(entity_id, days_in_office, stay_share): for people in office, the chance to be there in a year.

    It is the share that remains after a year more, divided by the share that remains now. Null where
    nobody on the roster has served that long.
    """
    known = _survival(roster).select("days", "serving", "share_remaining")
    longest = roster.agg(F.max(days_between("closed", "started"))).scalar()
    asked = known.where("serving > 0").select(
        F.col("days").alias("days_in_office"),
        (F.col("days") + YEAR_DAYS).alias("days"),
        F.col("share_remaining").alias("now"),
        F.lit(None).cast("double").alias("share_remaining"),
    )
    table = known.select(
        F.lit(None).cast("long").alias("days_in_office"), "days", F.lit(None).cast("double").alias("now"), "share_remaining"
    )
    so_far = Window.orderBy("days", F.asc_nulls_first("days_in_office")).rowsBetween(Window.unboundedPreceding, 0)
    outlook = (
        table.unionByName(asked)
        .withColumn("later", F.last("share_remaining", ignorenulls=True).over(so_far))
        .where("days_in_office is not null")
        .select("days_in_office", F.when(F.col("days") <= longest, F.col("later") / F.col("now")).alias("stay_share"))
    )
    return (
        roster.where("ended is null")
        .select("entity_id", days_between("closed", "started").alias("days_in_office"))
        .join(F.broadcast(outlook), "days_in_office")
        .select("entity_id", "days_in_office", "stay_share")
    )


def party_composition_periods(roster: DataFrame) -> DataFrame:
    """(from_date, until_date, party, seats, share) per period of unchanged party strengths and party.

    Only days on which some party gains or loses on balance separate periods. Days on which nobody
    holds office belong to none. A null party is one group.
    """
    changes = (
        starts_and_ends(roster, "party")
        .groupBy("party", "day")
        .agg(F.sum(F.col("starts") - F.col("ends")).alias("change"))
        .where("change != 0")
    )
    in_order = Window.orderBy("day")
    periods = changes.select("day").distinct().select(
        F.col("day").alias("from_date"),
        F.lead("day").over(in_order).alias("until_date"),
        F.row_number().over(in_order).alias("period"),
    )
    own = Window.partitionBy("party").orderBy("period")
    held = (
        changes.join(F.broadcast(periods), F.col("day") == F.col("from_date"))
        .select(
            "party",
            "period",
            F.sum("change").over(own.rowsBetween(Window.unboundedPreceding, 0)).alias("seats"),
            F.lead("period").over(own).alias("next"),
        )
        .where("seats > 0")
        .select("party", "seats", F.explode(F.sequence("period", F.col("next") - 1)).alias("period"))
    )
    share: Column = F.col("seats") / F.sum("seats").over(Window.partitionBy("period"))
    return held.join(F.broadcast(periods), "period").select("from_date", "until_date", "party", "seats", share.alias("share"))
