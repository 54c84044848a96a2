"""Jobs that render results as text: Markdown and Typst tables of the party counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rolespan.jobs.roster_jobs import count_by_party
from rolespan.settings import DEFAULT_AS_OF, run_dir
from rolespan.sinks.text_tables import markdown_lines, typst_lines, write_lines


def markdown_sink(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the party counts as Markdown lines and return (line_no, line)."""
    lines = markdown_lines(count_by_party(spark, tables_dir, as_of)).checkpoint(eager=True)
    write_lines(lines, out_dir or run_dir(spark, "markdown"))
    return lines


def typst_sink(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the party counts as Typst table markup and return (line_no, line)."""
    lines = typst_lines(count_by_party(spark, tables_dir, as_of)).checkpoint(eager=True)
    write_lines(lines, out_dir or run_dir(spark, "typst"))
    return lines
