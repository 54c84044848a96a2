"""Seats rebuilt from terms: who took over from whom, and how long each seat stood empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolespan.operators.intervals import days_between
from rolespan.plans.terms import holding, starts_and_ends
from rolespan.sinks.text_tables import number_rows


def successions(roster: DataFrame) -> DataFrame:
    """(entity_id, new_seat, predecessor_id, vacant_days): what each person takes on their first day.

    Everyone on ``roster`` must hold office on some day. It is read several times: pass a checkpoint.

    Free seats form a queue: whoever starts takes the one that has been free longest. So the n-th
    person to take over follows the n-th person to leave, and it is enough to number both. A seat is
    added when the queue is empty. How many there are by a given day follows from the numbers of
    people who had started and left by each day, of which there is one row per calendar day.
    """
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        starts_and_ends(roster)
        .groupBy("day")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .select("day", F.sum("starts").over(until).alias("started"), F.sum("ends").over(until).alias("left"))
        .select("day", "left", F.greatest(F.lit(0), F.max(F.col("started") - F.col("left")).over(before)).alias("seats"))
    )
    people = roster.select("entity_id", "started", "closed")
    starters = number_rows(people.orderBy("started", "entity_id"), "place")
    leavers = number_rows(people.orderBy("closed", "entity_id"), "turn")
    taken = starters.join(F.broadcast(days), F.col("started") == F.col("day")).select(
        "entity_id",
        "started",
        F.when(F.col("place") - F.col("left") > F.col("seats"), F.col("place") - F.col("left")).alias("new_seat"),
        (F.col("place") - F.col("seats")).alias("taken_turn"),
    )
    leavers = leavers.select("turn", F.col("entity_id").alias("predecessor_id"), F.col("closed").alias("free_from"))
    follows = F.col("new_seat").isNull() & (F.col("taken_turn") == F.col("turn"))
    return taken.join(leavers, follows, "left").select(
        "entity_id", "new_seat", "predecessor_id", days_between("started", "free_from").alias("vacant_days")
    )


def seat_lineages(roster: DataFrame) -> DataFrame:
    """(entity_id, seat, position, predecessor_id, vacant_days) for everyone who held office on some day.

    Seats are numbered in the order they were added, holders of a seat from 1. The first holder is
    found by doubling: everyone knows someone 1, 2, 4, ... places ahead, so few joins reach the start
    of the longest line.
    """
    taken = successions(holding(roster).select("entity_id", "started", "closed").checkpoint()).checkpoint()
    lines = taken.select(
        "entity_id",
        F.coalesce("predecessor_id", "entity_id").alias("ahead"),
        F.col("predecessor_id").isNotNull().cast("long").alias("places"),
    )
    while True:
        further = lines.select(F.col("entity_id").alias("ahead"), F.col("ahead").alias("first"), F.col("places").alias("more"))
        stepped = lines.join(further, "ahead").select(
            "entity_id", F.col("first").alias("ahead"), (F.col("places") + F.col("more")).alias("places"), "more"
        ).checkpoint()
        lines = stepped.drop("more")
        if stepped.where("more > 0").isEmpty():
            break
    seats = taken.where("new_seat is not null").select(F.col("entity_id").alias("ahead"), F.col("new_seat").alias("seat"))
    return (
        lines.join(seats, "ahead")
        .select("entity_id", "seat", (F.col("places") + 1).alias("position"))
        .join(taken.select("entity_id", "predecessor_id", "vacant_days"), "entity_id")
    )
