"""Previous-row lookups over a per-entity sequence that survive hot entities.

A plain ``lag`` over ``Window.partitionBy(entity)`` sends every row of an
entity to one task, so one video polled all day would be sorted by a single
task.  ``lag_within_days`` splits the sequence by day instead:

1. within each (entity, day) rows are ordered and lagged by a window;
2. the last row of each (entity, day) is taken from that already-partitioned
   output (no extra shuffle);
3. a window over the small per-day table finds each day's previous day;
4. the first row of every day takes the previous day's last row.

The big table is shuffled once, on (entity, day); steps 2-4 touch one row per
entity and day.  Rows with a NULL day form the last day of their entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Day key of a NULL date: larger than any date's day number, so NULL sorts last.
_NULL_DAY = 2147483647


def _null_last_key(cols: list[str]) -> Column:
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def lag_within_days(
    df: DataFrame,
    entity: str,
    day: str,
    order_cols: list[str],
    lagged: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``lagged``: its value on the previous row.

    Rows of an entity are ordered by ``day`` then ``order_cols``, ascending with
    NULLs last.  Exact ties on every ordering column are interchangeable because
    ``lagged`` must be among the ordering columns.
    """
    for c in lagged:
        if c not in order_cols:
            raise ValueError(f"lagged column {c!r} must be an ordering column")
    day_key = "_day_key"
    keyed = df.withColumn(day_key, F.coalesce(F.unix_date(F.col(day)), F.lit(_NULL_DAY)))
    w_in_day = Window.partitionBy(entity, day_key).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    in_day = keyed.select(
        "*",
        *[F.lag(c).over(w_in_day).alias("_in_" + c) for c in lagged],
        (F.row_number().over(w_in_day) == 1).alias("_first_in_day"),
    )
    day_last = in_day.groupBy(entity, day_key).agg(
        F.max_by(F.struct(*[F.col(c) for c in lagged]), _null_last_key(order_cols)).alias("_last")
    )
    w_days = Window.partitionBy(entity).orderBy(day_key)
    prev_day = day_last.select(
        entity, day_key, F.lag("_last").over(w_days).alias("_prev_day")
    )
    joined = in_day.join(prev_day, [entity, day_key], "inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col("_first_in_day"), F.col("_prev_day")[c])
            .otherwise(F.col("_in_" + c))
            .alias(prefix + c)
            for c in lagged
        ],
    )
    return out


def last_row_per_group(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Per group, ``value_cols`` of the last row in ascending, NULLs-last order.

    ``max_by`` is partially aggregated on the map side, so hot groups are fine.
    """
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), _null_last_key(order_cols)).alias("_last")
    ).select(*keys, "_last.*")
