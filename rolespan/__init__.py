"""Spark library for entities that hold a role over a date interval.

Office holders, employees, subscribers or contracts: every job here merges
delimited or Parquet sources through validated one-to-one joins, parses
day.month.year dates and open-ended year spans, checks data-quality rules,
and derives tenures, frequency tables, yearly headcounts and age profiles.
All work is expressed with DataFrame built-ins so that Catalyst plans it and
the cluster runs it; nothing is collected to the driver except bounded
reports.
"""

from rolespan.settings import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
