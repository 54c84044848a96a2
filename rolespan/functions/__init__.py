"""Column functions: each takes and returns a ``Column`` built from Spark built-ins."""

from rolespan.functions.dates import epoch_days, january_first, parse_dmy, parse_dmy_strict
from rolespan.functions.names import normal_form, reorder_name
from rolespan.functions.spans import int_range, span_bounds, span_is_wellformed

__all__ = [
    "epoch_days",
    "int_range",
    "january_first",
    "normal_form",
    "parse_dmy",
    "parse_dmy_strict",
    "reorder_name",
    "span_bounds",
    "span_is_wellformed",
]
