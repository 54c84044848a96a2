"""Dates written as day.month.year text, the sources' only date format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolespan.functions._util import as_col

# Day and month with one or two digits, a four-digit year.
DMY_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"
DMY_FORMAT = "d.M.yyyy"


def parse_dmy(text: Column | str) -> Column:
    """Calendar date of a day.month.year text; null for null or invalid text.

    The shape is checked first, so five-digit years or three-digit days never
    reach the parser, and the parser rejects days that do not exist, such as
    31 February. Behaves the same with ANSI mode on or off.
    """
    c = as_col(text)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, DMY_FORMAT))


def parse_dmy_strict(text: Column | str, what: str = "date") -> Column:
    """Like :func:`parse_dmy`, but a non-null text that does not parse fails the query."""
    c = as_col(text)
    parsed = parse_dmy(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'"))),
    ).otherwise(parsed)


def epoch_days(date: Column | str) -> Column:
    """Signed number of days since 1970-01-01, as a 32-bit integer."""
    return F.unix_date(as_col(date))


def january_first(year: Column | str) -> Column:
    """1 January of a year held as an integer column."""
    return F.make_date(as_col(year).cast("int"), F.lit(1), F.lit(1))
