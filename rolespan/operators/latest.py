"""Current state of a captured table: the latest version of each key.

The reduction is a pair of algebraic aggregates per key, so it is computed
with map-side partial aggregation (a key holding a third of all rows is
collapsed before the shuffle) and two partial states merge exactly. That
makes the same code serve batch reduction, upserts of newer captures and
streaming micro-batches.

With very many rows, the keys are dealt out in more tasks than the session
sets, so that no task sorts more of them. Only the keys with very many rows are
then collapsed before the shuffle.

Per key the state holds:

* ``hi``: the greatest ``(version, values...)`` tuple, i.e. the latest
  version and, among its rows, the greatest values;
* ``lo``: the least ``(-version, values...)`` tuple, i.e. the latest version
  and, among its rows, the least values.

Both agree on the values exactly when every row carrying the latest version
is identical; otherwise the latest state is a conflict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rolespan.operators.joins import dealt, frequent_keys, needs_more_tasks

_MICROS_PER_DAY = 86_400_000_000


def _ntz_micros(c: Column) -> Column:
    # Field arithmetic on the wall-clock value, so that no session time zone
    # (and no daylight-saving gap) can make two different values collide.
    seconds = F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(_MICROS_PER_DAY)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + seconds.cast("long")
    )


def _version_number(df: DataFrame, version: str) -> Column:
    """A signed number that orders like the version column."""
    dtype = df.schema[version].dataType
    c = F.col(version)
    if isinstance(dtype, T.TimestampNTZType):
        return _ntz_micros(c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    return c.cast("long")


def version_state(df: DataFrame, key: str, version: str, values: list[str], rows: int | None = None) -> DataFrame:
    """Per key, the mergeable state ``(key, hi, lo)`` of its captured rows.

    ``rows``, about how many there are, lets the number of tasks grow with them.
    """
    if needs_more_tasks(df, rows):
        frequent = frequent_keys(df, key, rows)
        if frequent:
            is_frequent = F.coalesce(F.col(key).isin(frequent), F.lit(False))
            rare = version_state(dealt(df.where(~is_frequent), key, rows), key, version, values)
            return rare.unionByName(version_state(df.where(is_frequent), key, version, values))
        df = dealt(df, key, rows)
    vnum = _version_number(df, version)
    hi = F.struct(F.col(version).alias("v"), *[F.col(c) for c in values])
    lo = F.struct((-vnum).alias("v"), *[F.col(c) for c in values])
    return df.groupBy(key).agg(F.max(hi).alias("hi"), F.min(lo).alias("lo"))


def merge_version_states(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Merge two states of the same layout; order and repeats do not matter."""
    return a.unionByName(b).groupBy(key).agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))


def state_to_latest(state: DataFrame, key: str, version: str, values: list[str]) -> DataFrame:
    """Latest row per key, with ``conflict`` and values nulled when it is one."""
    same = reduce(
        lambda acc, c: acc & F.col(f"hi.{c}").eqNullSafe(F.col(f"lo.{c}")),
        values[1:],
        F.col(f"hi.{values[0]}").eqNullSafe(F.col(f"lo.{values[0]}")),
    )
    conflict = ~same
    return state.select(
        F.col(key),
        *[F.when(~conflict, F.col(f"hi.{c}")).alias(c) for c in values],
        F.col("hi.v").alias(version),
        conflict.alias("conflict"),
    )


def latest_versions(df: DataFrame, key: str, version: str, values: list[str], rows: int | None = None) -> DataFrame:
    """One row per distinct ``key``: its row with the greatest ``version``.

    Exact repeats count once. When different rows share the greatest version,
    ``conflict`` is true and every value column is null. Arrival order never
    matters, and reducing an already reduced table again changes nothing. For ``rows`` see
    :func:`version_state`.
    """
    return state_to_latest(version_state(df, key, version, values, rows), key, version, values)
