"""The four roster tables, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

REGISTER_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in ["name", "party", "canton", "elected", "retired", "sex", "first_day"]]
    + [T.StructField("recorded_at", T.TimestampNTZType())]
)
SPANS_SCHEMA = T.StructType(
    [T.StructField("number", T.LongType())] + [T.StructField(c, S) for c in ["years", "name", "life"]]
)
RECORDS_SCHEMA = T.StructType(
    [T.StructField("number", T.LongType())]
    + [
        T.StructField(c, S)
        for c in ["name", "born", "party_code", "canton_code", "origin", "elected", "in_office_until", "died"]
    ]
)
DOMAIN_SCHEMA = T.StructType([T.StructField("code", S), T.StructField("canton", S)])

# Expected layout of each raw source, by table name.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "office_register": REGISTER_SCHEMA,
    "office_spans": SPANS_SCHEMA,
    "life_records": RECORDS_SCHEMA,
    "canton_domain": DOMAIN_SCHEMA,
}

# Register columns that a newer capture of a name may change.
REGISTER_VALUE_COLUMNS = ["party", "canton", "elected", "retired", "sex", "first_day"]
# Register columns holding day.month.year text.
REGISTER_DATE_COLUMNS = ["elected", "retired", "first_day"]
# Life-record columns holding day.month.year text.
RECORDS_DATE_COLUMNS = ["born", "elected", "in_office_until", "died"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class SourceTables:
    """The raw sources of one roster. Lazy: nothing is read until an action."""

    register: DataFrame
    spans: DataFrame
    records: DataFrame
    domain: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "office_register": self.register,
            "office_spans": self.spans,
            "life_records": self.records,
            "canton_domain": self.domain,
        }


def read_sources(spark: SparkSession, root: str) -> SourceTables:
    """Open the four roster tables stored as ``<root>/<table>.parquet``."""
    return SourceTables(
        register=read_table(spark, root, "office_register"),
        spans=read_table(spark, root, "office_spans"),
        records=read_table(spark, root, "life_records"),
        domain=read_table(spark, root, "canton_domain"),
    )
