"""Comparing releases of the roster: who came, who went, and which fields changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolespan.functions.names import reorder_name
from rolespan.operators.latest import state_to_latest, version_state
from rolespan.plans.roster import once_with_row, parsed_people, prepare_roster
from rolespan.sources.tables import REGISTER_DATE_COLUMNS, REGISTER_VALUE_COLUMNS, SourceTables

COMPARED = ["party", "region", "sex", "elected", "started", "ended"]


def release(tables: SourceTables, before: dt.datetime, as_of: dt.date) -> DataFrame:
    """The roster as it stood when only captures recorded before a time were known."""
    known = tables.register.where(F.col("recorded_at") < F.lit(before))
    return prepare_roster(SourceTables(known, tables.spans, tables.records, tables.domain), as_of)


def differing(old: str, new: str, columns: list[str]) -> Column:
    """An array of (column_name, old_value, new_value) for the fields of two structs that differ.

    Null equals null and differs from any value.
    """
    fields = [
        F.when(
            ~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{old}.{c}").cast("string").alias("old_value"),
                F.col(f"{new}.{c}").cast("string").alias("new_value"),
            ),
        )
        for c in columns
    ]
    return F.filter(F.array(*fields), lambda f: f.isNotNull())


def roster_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(entity_id, change, column_name, old_value, new_value) between two releases.

    A person of one release only has one row, 'added' or 'removed'. A person of both has a row
    'changed' per field that differs, with both values as text. Both releases come out of a join on
    the person's number, so comparing them needs no further shuffle.
    """

    def side(roster: DataFrame, name: str) -> DataFrame:
        return roster.select("entity_id", F.struct(*COMPARED).alias(name))

    whole = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("column_name", "old_value", "new_value")]))
    both = side(old, "old").join(side(new, "new"), "entity_id", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select("entity_id", change.alias("change"), differing("old", "new", COMPARED).alias("fields")).select(
        "entity_id", "change", F.inline(F.when(F.col("change") == "changed", F.col("fields")).otherwise(whole))
    )


def _monthly_states(register: DataFrame) -> DataFrame:
    """(name, month, values..., conflict): each raw name's latest capture after every month with one of it.

    States of single months are merged along a name's months, so all releases come from one pass.
    """
    month = F.trunc("recorded_at", "month")
    keyed = register.withColumn("person", F.struct("name", month.alias("month")))
    so_far = Window.partitionBy("name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    states = (
        version_state(keyed, "person", "recorded_at", REGISTER_VALUE_COLUMNS)
        .select("person.*", "hi", "lo")
        .select("name", "month", F.max("hi").over(so_far).alias("hi"), F.min("lo").over(so_far).alias("lo"))
        .select(F.struct("name", "month").alias("person"), "hi", "lo")
    )
    latest = state_to_latest(states, "person", "recorded_at", REGISTER_VALUE_COLUMNS)
    return latest.select("person.*", *REGISTER_VALUE_COLUMNS, "conflict")


def person_versions(tables: SourceTables, as_of: dt.date) -> DataFrame:
    """(entity_id, month, valid, fields): everyone's state from each month in which a capture may change it.

    ``valid`` tells whether the person is on the roster from then on.
    """
    own = Window.partitionBy("name").orderBy("month")
    states = _monthly_states(tables.register).select(
        "*", reorder_name("name").alias("key"), F.lead("month").over(own).alias("next_month")
    )
    # several raw names may stand for one name: each counts in all months in which one of them changes
    months = states.select(F.col("key").alias("at_key"), F.col("month").alias("at_month")).distinct()
    held = (F.col("month") <= F.col("at_month")) & (F.col("next_month").isNull() | (F.col("at_month") < F.col("next_month")))
    weight = F.when(F.col("conflict"), 2).otherwise(1)
    people = (
        states.join(months, (F.col("key") == F.col("at_key")) & held)
        .groupBy("key", "at_month")
        .agg(F.sum(weight).alias("uses"), F.max(F.struct(*REGISTER_VALUE_COLUMNS)).alias("row"))
        .select(
            F.col("key").alias("name"), F.col("at_month").alias("month"), "uses",
            *[F.col(f"row.{c}").alias(f"{c}_text" if c in REGISTER_DATE_COLUMNS else c) for c in REGISTER_VALUE_COLUMNS],
        )
    )
    spans = once_with_row(tables.spans, "name", ["number", "years", "life"]).withColumnRenamed("key", "name")
    records = once_with_row(tables.records, "number", ["born", "died"]).toDF("number", "born_text", "died_text")
    parsed = parsed_people(people.join(spans, "name").join(records, "number"), as_of)
    return parsed.withColumnRenamed("canton", "region").select(
        F.col("number").alias("entity_id"),
        "month",
        ((F.size("reasons") == 0) & (F.col("uses") == 1)).alias("valid"),
        F.struct(*COMPARED).alias("fields"),
    )


def release_history(tables: SourceTables, as_of: dt.date) -> DataFrame:
    """(month, people, serving, added, removed, changed): one row per month in which captures were recorded.

    Each is the roster as known by the end of that month, compared with the one before. Only people
    with new captures are looked at again; the rest is a running total over the months.
    """
    by_person = Window.partitionBy("entity_id").orderBy("month")
    was = F.coalesce(F.lag("valid").over(by_person), F.lit(False))
    moves = person_versions(tables, as_of).select(
        "month", "valid", "fields", was.alias("was"), F.lag("fields").over(by_person).alias("before")
    )
    serves = (F.col("valid") & F.col("fields.ended").isNull()).cast("long")
    served = (F.col("was") & F.col("before.ended").isNull()).cast("long")
    counts = moves.groupBy("month").agg(
        F.count_if(F.col("valid") & ~F.col("was")).alias("added"),
        F.count_if(~F.col("valid") & F.col("was")).alias("removed"),
        F.count_if(F.col("valid") & F.col("was") & (F.size(differing("before", "fields", COMPARED)) > 0)).alias("changed"),
        F.sum(serves - served).alias("more_serving"),
    )
    months = tables.register.select(F.trunc("recorded_at", "month").alias("month")).distinct()
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.join(counts, "month", "left")
        .fillna(0)
        .select(
            "month",
            F.sum(F.col("added") - F.col("removed")).over(so_far).alias("people"),
            F.sum("more_serving").over(so_far).alias("serving"),
            "added",
            "removed",
            "changed",
        )
    )
