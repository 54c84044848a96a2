"""Intervals held by entities: tenure, yearly panels, headcounts and ages.

A panel has one row per entity and year it was active; it multiplies rows
by the span length, so it is always aggregated straight away, with map-side
partial aggregation on the few year keys keeping the shuffle small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolespan.functions.dates import january_first


def close_open(ended: Column | str, as_of: dt.date) -> Column:
    """The end date, or ``as_of`` for an open interval. Later dates are not clipped."""
    e = F.col(ended) if isinstance(ended, str) else ended
    return F.coalesce(e, F.lit(as_of))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from start to end, as a 64-bit integer; the end day adds nothing."""
    return F.datediff(F.col(end) if isinstance(end, str) else end, F.col(start) if isinstance(start, str) else start).cast("long")


def yearly_panel(df: DataFrame, years: str, *keep: str) -> DataFrame:
    """One row per entity and element of the ``years`` array, as column ``year``.

    ``explode`` drops entities with an empty or null list, so no null year
    appears.
    """
    return df.select(*keep, F.explode(years).alias("year"))


def age_days_on_january_first(year: Column | str, born: Column | str) -> Column:
    """Whole days from birth to 1 January of the year."""
    return F.datediff(january_first(year), F.col(born) if isinstance(born, str) else born)


def holds_on(started: Column | str, closed: Column | str, on_date: dt.date) -> Column:
    """True when started <= on_date < closed: the end day itself does not count."""
    s = F.col(started) if isinstance(started, str) else started
    c = F.col(closed) if isinstance(closed, str) else closed
    d = F.lit(on_date)
    return (s <= d) & (d < c)
