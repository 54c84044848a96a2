"""Inclusive year spans written as text, such as '1990–1995' or '1990–' while open."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolespan.functions._util import as_col, literal_pattern

EN_DASH = "–"
INTEGER_PATTERN = r"^[0-9]+\z"
# Years that a span may list; enough for any two years of up to five digits.
LONGEST_RANGE = 100_000


def _plain_integer(piece: Column) -> Column:
    return F.when(piece.rlike(INTEGER_PATTERN), piece.try_cast("long"))


def span_bounds(text: Column | str, open_year: Column | int, sep: str = EN_DASH) -> tuple[Column, Column]:
    """First and last year of a span.

    The text is split at ``sep``; the first piece is the first year and the
    last piece the last year, or ``open_year`` when that piece is empty. A
    piece that is not a plain decimal integer gives null, so a hyphen instead
    of the dash leaves one unparseable piece and a null first year.
    """
    pieces = F.split(as_col(text), literal_pattern(sep), -1)
    first = F.element_at(pieces, 1)
    last = F.element_at(pieces, -1)
    open_col = open_year if isinstance(open_year, Column) else F.lit(open_year)
    first_year = _plain_integer(first)
    last_year = F.when(last == "", open_col.cast("long")).otherwise(_plain_integer(last))
    return first_year, last_year


def span_is_wellformed(text: Column | str, sep: str = EN_DASH) -> Column:
    """True when the text is digits, the separator, then digits or nothing. Null passes."""
    c = as_col(text)
    pattern = "^[0-9]+" + literal_pattern(sep) + r"[0-9]*\z"
    return c.isNull() | c.rlike(pattern)


def int_range(first: Column | str, last: Column | str) -> Column:
    """Every integer from first to last inclusive, ascending.

    Empty when last < first, null when either bound is null or the range is longer than
    ``LONGEST_RANGE``. Spark's ``sequence`` would count down or fail there, so it is guarded.
    """
    a, b = as_col(first).cast("long"), as_col(last).cast("long")
    return (
        F.when(a.isNull() | b.isNull() | (b - a >= LONGEST_RANGE), F.lit(None).cast("array<bigint>"))
        .when(b < a, F.array().cast("array<bigint>"))
        .otherwise(F.sequence(a, b))
    )
