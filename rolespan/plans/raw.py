"""Plans over the raw sources as they stand: field quarantine, repeats, nulls, shapes, schemas, spans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rolespan.functions.dates import parse_dmy
from rolespan.functions.spans import int_range, span_bounds, span_is_wellformed
from rolespan.operators.profile import null_counts, repeated_rows, shape, union_all
from rolespan.operators.quality import QualityError
from rolespan.plans.register import register_row_key
from rolespan.sources.tables import RAW_SCHEMAS, RECORDS_DATE_COLUMNS, REGISTER_DATE_COLUMNS, SourceTables


def _bad_fields(df: DataFrame, source: str, row_key: F.Column, checks: dict[str, F.Column]) -> DataFrame:
    """One row per failing field: (source, row_key, column_name, value)."""
    fields = F.array(
        *[
            F.when(~ok, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, ok in checks.items()
        ]
    )
    return df.select(
        F.lit(source).alias("source"),
        row_key.alias("row_key"),
        F.inline(F.filter(fields, lambda f: f.isNotNull())),
    )


def _date_ok(c: str) -> F.Column:
    return F.col(c).isNull() | parse_dmy(c).isNotNull()


def register_bad_fields(register: DataFrame) -> DataFrame:
    return _bad_fields(
        register, "office_register", register_row_key(register), {c: _date_ok(c) for c in REGISTER_DATE_COLUMNS}
    )


def quarantine_bad_fields(tables: SourceTables) -> DataFrame:
    """Every raw field that does not parse, one row per occurrence; repeats stay repeated."""
    key = F.col("number").cast("string")
    return union_all(
        [
            register_bad_fields(tables.register),
            _bad_fields(tables.spans, "office_spans", key, {c: span_is_wellformed(c) for c in ["years", "life"]}),
            _bad_fields(tables.records, "life_records", key, {c: _date_ok(c) for c in RECORDS_DATE_COLUMNS}),
        ]
    )


def row_keys(tables: SourceTables) -> dict[str, tuple[DataFrame, F.Column]]:
    number = F.col("number").cast("string")
    return {
        "office_register": (tables.register, register_row_key(tables.register)),
        "office_spans": (tables.spans, number),
        "life_records": (tables.records, number),
        "canton_domain": (tables.domain, F.col("code")),
    }


def repeated_rows_report(tables: SourceTables) -> DataFrame:
    """Whole-row repeats in each source: (table_name, row_key, copies)."""
    return union_all(
        [
            repeated_rows(df, key).select(F.lit(name).alias("table_name"), "row_key", "copies")
            for name, (df, key) in row_keys(tables).items()
        ]
    )


def null_counts_report(tables: SourceTables) -> DataFrame:
    t = tables.by_name()
    return union_all([null_counts(t[n], n) for n in ["office_register", "office_spans", "life_records"]])


def table_shapes(tables: SourceTables) -> DataFrame:
    return union_all([shape(df, name) for name, df in tables.by_name().items()])


def schema_check(spark: SparkSession, tables: SourceTables) -> DataFrame:
    """Expected against actual columns and types of each source; reads no rows.

    Only the schemas (Parquet footers) are consulted, so the check is cheap
    and can run before any job touches the data.
    """
    rows = []
    for name, df in tables.by_name().items():
        expected = {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS[name].fields}
        actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for col in list(expected) + [c for c in actual if c not in expected]:
            e, a = expected.get(col), actual.get(col)
            rows.append((name, col, e, a, e is not None and e == a))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("expected_type", T.StringType()),
            T.StructField("actual_type", T.StringType()),
            T.StructField("passed", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def enforce_schema(report: DataFrame) -> DataFrame:
    """Raise before any row is read when a column is missing, extra or mistyped."""
    failed = [r for r in report.collect() if not r["passed"]]
    if failed:
        raise QualityError(f"source schemas differ: {[r.asDict() for r in failed]}")
    return report


def _strict(value: F.Column, bad: F.Column, what: str, text: str) -> F.Column:
    msg = F.concat(F.lit(f"{what} does not parse: '"), F.coalesce(F.col(text), F.lit("null")), F.lit("'"))
    return F.when(bad, F.raise_error(msg)).otherwise(value)


def parse_year_span(spans: DataFrame, as_of: dt.date, strict: bool = False) -> DataFrame:
    """(number, first_year, last_year, active_years) from the years-in-office text.

    ``active_years`` is null for a span of more than ``LONGEST_RANGE`` years, such as '1850–9999999999'.
    """
    first, last = span_bounds("years", as_of.year)
    if strict:
        bad = first.isNull() | last.isNull()
        first = _strict(first, bad, "year span", "years")
    return spans.select(
        "number",
        first.alias("first_year"),
        last.alias("last_year"),
    ).select("number", "first_year", "last_year", int_range("first_year", "last_year").alias("active_years"))


def parse_life_span(spans: DataFrame, as_of: dt.date) -> DataFrame:
    """(number, birth_year, last_life_year), the current year for the living."""
    born, last = span_bounds("life", as_of.year)
    return spans.select("number", born.alias("birth_year"), last.alias("last_life_year"))
