"""From three raw sources to one validated roster row per office holder.

Plan shape (all lazy, one Spark plan):

1. Reduce the register to its latest capture per raw name (partial
   aggregation on the name).
2. Normalise names and count keys on both sides of the name join; each side
   is one aggregate that also carries the row, so a key seen once needs no
   second lookup. The two aggregates are hash-partitioned on the key, so the
   join between them adds no shuffle.
3. Count serial numbers on both sides of the number join the same way and
   join again.
4. Parse dates and spans, close open terms, and keep only people whose
   fields all parse and whose dates are in order.

No side is broadcast: all three sources grow with the roster. With very many
rows, both sides of a join are dealt out in more tasks than the session sets, so
that no task sorts more of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolespan.functions.dates import parse_dmy
from rolespan.functions.names import reorder_name
from rolespan.functions.spans import int_range, span_bounds
from rolespan.operators.joins import dealt, frequent_keys, keyed, needs_more_tasks, paired_counts
from rolespan.operators.latest import latest_versions
from rolespan.sources.tables import REGISTER_VALUE_COLUMNS, SourceTables

ROSTER_COLUMNS = [
    "entity_id",
    "name",
    "party",
    "region",
    "sex",
    "elected",
    "started",
    "ended",
    "closed",
    "born",
    "died",
    "first_year",
    "last_year",
    "active_years",
    "last_life_year",
]

INTEGRATED_COLUMNS = [
    "number",
    "name",
    "party",
    "canton",
    "sex",
    "elected_text",
    "retired_text",
    "first_day_text",
    "years",
    "life",
    "born_text",
    "died_text",
]

_REGISTER_FIELDS = ["party", "canton", "sex", "elected", "retired", "first_day"]


def latest_register(register: DataFrame, rows: int | None = None) -> DataFrame:
    """The register's current state: one row per raw name, its latest capture.

    Columns of the register plus ``conflict``, true when two different rows
    share the latest ``recorded_at`` (their values are then null). ``rows``, about
    how many captures there are, lets the number of tasks grow with them.
    """
    latest = latest_versions(register, "name", "recorded_at", REGISTER_VALUE_COLUMNS, rows)
    return latest.select("name", *REGISTER_VALUE_COLUMNS, "recorded_at", "conflict")


def register_name_side(latest: DataFrame) -> DataFrame:
    """Latest register rows keyed by normalised name, weighted for the key count.

    A conflicting name stands for two different people, so it weighs 2.
    """
    return latest.select(
        reorder_name("name").alias("key"),
        F.when(F.col("conflict"), F.lit(2)).otherwise(F.lit(1)).alias("weight"),
        *_REGISTER_FIELDS,
    )


def name_join_pairs(tables: SourceTables) -> DataFrame:
    """Per-key counts of the name join, latest register names against span names; carries the span's number."""
    captures = tables.register.count()
    side = register_name_side(latest_register(tables.register, captures))
    spans = keyed(tables.spans, "name", carried=F.col("number"))
    return paired_counts(keyed(side, "key", F.col("weight")), spans, captures + tables.spans.count())


def number_join_pairs(tables: SourceTables, spans_numbers: DataFrame) -> DataFrame:
    """Per-key counts of the number join: the given ones of the span numbers against life records."""
    rows = tables.spans.count() + tables.records.count()
    return paired_counts(keyed(spans_numbers, "number"), keyed(tables.records, "number"), rows)


def once_with_row(df: DataFrame, key: str, fields: list[str], weight=None) -> DataFrame:
    """Keys whose (weighted) count is exactly one, with that key's single row."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    agg = df.groupBy(F.col(key).alias("key")).agg(
        w.alias("n"), F.max(F.struct(*[F.col(c) for c in fields])).alias("row")
    )
    return agg.where(F.col("n") == 1).select("key", *[F.col(f"row.{c}").alias(c) for c in fields])


def _dealt_source(source: DataFrame, key: str, rows: int | None) -> DataFrame:
    """A source dealt out for :func:`once_with_row`, without the keys that would fill a task: they repeat."""
    if needs_more_tasks(source, rows):
        frequent = frequent_keys(source, key, rows)
        source = source.where(~F.col(key).isin(frequent)) if frequent else source
    return dealt(source, key, rows)


def name_joined(latest: DataFrame, spans: DataFrame, rows: int | None = None) -> DataFrame:
    """Latest register rows and spans joined on the normalised name, unique keys only."""
    side = dealt(register_name_side(latest), "key", rows)
    left = once_with_row(side, "key", _REGISTER_FIELDS, F.col("weight"))
    right = once_with_row(_dealt_source(spans, "name", rows), "name", ["number", "years", "life"])
    return left.join(right, "key", "inner").withColumnRenamed("key", "name")


def integrate_latest(
    latest: DataFrame,
    spans: DataFrame,
    records: DataFrame,
    record_fields: tuple[str, ...] = (),
    rows: int | None = None,
) -> DataFrame:
    """Merge the register's current state with spans and life records (see :func:`integrate_sources`).

    ``record_fields`` names further life-record columns to carry along, as ``records_<column>``.
    ``rows``, about how many rows two sources have together, lets the number of tasks grow with them.
    """
    named = dealt(name_joined(latest, spans, rows), "number", rows)
    left = once_with_row(
        named, "number", ["name", "party", "canton", "sex", "elected", "retired", "first_day", "years", "life"]
    )
    carried = {f"records_{c}": F.col(c) for c in record_fields}
    right = once_with_row(
        _dealt_source(records, "number", rows).select(
            "number", "born", "died", *[c.alias(n) for n, c in carried.items()]
        ),
        "number",
        ["born", "died", *carried],
    )
    joined = left.join(right, "key", "inner")
    return joined.select(
        F.col("key").alias("number"),
        "name",
        "party",
        "canton",
        "sex",
        F.col("elected").alias("elected_text"),
        F.col("retired").alias("retired_text"),
        F.col("first_day").alias("first_day_text"),
        "years",
        "life",
        F.col("born").alias("born_text"),
        F.col("died").alias("died_text"),
        *carried,
    )


def integrate_sources(tables: SourceTables, record_fields: tuple[str, ...] = ()) -> DataFrame:
    """Merge register, spans and life records through two validated 1:1 joins.

    Only keys occurring exactly once on each side take part, so no row ever
    multiplies. Texts are carried unchanged; no date is parsed here. For ``record_fields`` see
    :func:`integrate_latest`.
    """
    captures, spans, records = (t.count() for t in (tables.register, tables.spans, tables.records))
    latest = latest_register(tables.register, captures)
    return integrate_latest(latest, tables.spans, tables.records, record_fields, spans + max(captures, records))


def parsed_people(integrated: DataFrame, as_of: dt.date) -> DataFrame:
    """Integrated rows with every field parsed and the reasons, if any, to exclude them.

    Adds the roster columns and ``reasons``, an array naming each failed rule:
    ``invalid_date:<column>``, ``invalid_span:<column>``, ``span_after_as_of``,
    ``missing_date:<column>``, ``born_after_elected`` and ``ended_before_elected``.
    """
    as_of_year = as_of.year
    texts = {
        "elected": "elected_text",
        "ended": "retired_text",
        "started": "first_day_text",
        "born": "born_text",
        "died": "died_text",
    }
    first_year, last_year = span_bounds("years", as_of_year)
    birth_year, last_life_year = span_bounds("life", as_of_year)
    # Unpacked from a list of one, the fields are parsed once per person. As plain columns they would
    # be parsed anew in each check below, since Spark moves a filter on the checks before the parsing.
    fields = F.struct(
        *[parse_dmy(t).alias(c) for c, t in texts.items()],
        first_year.alias("first_year"),
        last_year.alias("last_year"),
        birth_year.alias("birth_year"),
        last_life_year.alias("last_life_year"),
    )
    df = integrated.select("*", F.inline(F.array(fields)))
    closed = F.coalesce(F.col("ended"), F.lit(as_of))
    year_cols = ["first_year", "last_year", "birth_year", "last_life_year"]
    checks = [
        F.when(F.col(t).isNotNull() & F.col(c).isNull(), F.lit(f"invalid_date:{t.removesuffix('_text')}"))
        for c, t in texts.items()
    ] + [
        F.when(F.col("first_year").isNull() | F.col("last_year").isNull(), F.lit("invalid_span:years")),
        F.when(F.col("birth_year").isNull() | F.col("last_life_year").isNull(), F.lit("invalid_span:life")),
        F.when(F.greatest(*[F.col(c) for c in year_cols]) > as_of_year, F.lit("span_after_as_of")),
        F.when(F.col("born_text").isNull(), F.lit("missing_date:born")),
        F.when(F.col("elected_text").isNull(), F.lit("missing_date:elected")),
        F.when(F.col("born") > F.col("elected"), F.lit("born_after_elected")),
        F.when(F.col("elected") > closed, F.lit("ended_before_elected")),
    ]
    return df.select(
        "*",
        closed.alias("closed"),
        F.filter(F.array(*checks), lambda r: r.isNotNull()).alias("reasons"),
    )


def roster_from_parsed(parsed: DataFrame) -> DataFrame:
    """The valid people of :func:`parsed_people`, in the roster's columns.

    The years in office are listed here, after the filter: an excluded span may be endless.
    """
    return parsed.where(F.size("reasons") == 0).select(
        F.col("number").alias("entity_id"),
        "name",
        "party",
        F.col("canton").alias("region"),
        "sex",
        "elected",
        "started",
        "ended",
        "closed",
        "born",
        "died",
        "first_year",
        "last_year",
        int_range("first_year", "last_year").alias("active_years"),
        "last_life_year",
    )


def excluded_people(parsed: DataFrame) -> DataFrame:
    """Merged people left out of the roster: one row per person and reason."""
    return parsed.where(F.size("reasons") > 0).select(
        "number", "name", F.explode("reasons").alias("reason")
    )


def prepare_roster(tables: SourceTables, as_of: dt.date) -> DataFrame:
    """The validated roster: one row per office holder, open terms closed at ``as_of``."""
    return roster_from_parsed(parsed_people(integrate_sources(tables), as_of))
