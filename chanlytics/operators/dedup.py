"""Keep-first deduplication that survives hot keys.

"First" is defined by an explicit position column, never by row order.  The
winner of each key is chosen with ``min_by`` inside a grouped aggregate, which
Spark evaluates partially on the map side: a key holding a third of all rows
is reduced to one candidate per input partition before the shuffle, so no task
ever receives the whole group.  Rows without a key are grouped by their own
position, so one pass over the input serves both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], position: Column) -> DataFrame:
    """One row per non-NULL key: the row with the smallest ``position``.

    Rows whose key has a NULL part all pass unchanged.  The result does not
    depend on partitioning or input order as long as positions are unique.
    """
    cols = df.columns
    has_key = None
    for k in keys:
        c = F.col(k).isNotNull()
        has_key = c if has_key is None else (has_key & c)
    # a row without a key forms a group of its own
    alone = F.when(~has_key, position).alias("_alone")
    winners = df.groupBy(*keys, alone).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), position).alias("_row"))
    return winners.select("_row.*")
