"""Engagement reports frozen at month close, and what late snapshots change in them.

A month closes with the scheduled run on the first day of the next month.  Its
report then holds what was known by that time and is never written again, so
figures already reported can be found later, beside those of today.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlytics.operators.windows import last_row_per_group
from chanlytics.plans.reports import daily_engagement
from chanlytics.plans.snapshots import SEQUENCE_ORDER, STAT_COLUMNS, video_daily_deltas
from chanlytics.sinks.store import TableStore

CLOSED_TABLE = "closed_engagement"
KEYS = ["log_date", "channel_key", "editor_name"]
FIGURES = {"views": "total_views", "engagement": "total_engagement", "new_videos": "new_videos"}
CLOSING_TIME = time(8)


def _next_month(month: date) -> date:
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


def _closing(month: Column, closing_time: time) -> Column:
    """When a month closes, from its first day."""
    at = F.concat_ws(" ", F.add_months(month, 1).cast("string"), F.lit(str(closing_time)))
    return at.cast("timestamp_ntz")


def engagement_at_close(stats: DataFrame, months: list[date], closing_time: time = CLOSING_TIME) -> DataFrame:
    """Daily engagement of the given months, each from the snapshots that had landed when it closed.

    ``stats`` are typed snapshots with ``scraped_at``.  A month needs its own rows
    and, for each video, the last row before it.  These are reduced to one per
    video and first month that may use them, before they are handed to every
    month that follows.
    """
    wanted = F.array(*[F.lit(month) for month in sorted(months)])
    own = F.trunc("log_date", "month")
    dated = stats.filter(F.col("log_date").isNotNull())
    within = dated.filter(own.isin(months) & (F.col("scraped_at") < _closing(own, closing_time))).withColumn("_month", own)
    usable = F.filter(wanted, lambda month: (month > F.col("log_date")) & (_closing(month, closing_time) > F.col("scraped_at")))
    columns = [c for c in STAT_COLUMNS if c != "video_id"]
    earlier = dated.withColumn("_first", F.get(usable, F.lit(0))).filter(F.col("_first").isNotNull())
    earlier = last_row_per_group(earlier, ["video_id", "_first"], SEQUENCE_ORDER, columns)
    earlier = earlier.withColumn("_month", F.explode(F.filter(wanted, lambda month: month >= F.col("_first"))))
    earlier = last_row_per_group(earlier, ["video_id", "_month"], SEQUENCE_ORDER, columns)
    rows = within.select("_month", *STAT_COLUMNS).unionByName(earlier.select("_month", *STAT_COLUMNS))
    # a month's view of a video is a sequence of its own
    rows = rows.withColumn("video_id", F.concat_ws("|", F.col("_month").cast("string"), "video_id"))
    deltas = video_daily_deltas(rows).filter(F.substring("video_id", 1, 10) == own.cast("string"))
    return daily_engagement(deltas)


def close_months(store: TableStore, stats: DataFrame, run_ts: datetime, closing_time: time = CLOSING_TIME) -> list[date]:
    """Freeze the report of every month that is over at ``run_ts`` and not yet frozen; returns these months."""
    release = store.begin()
    closed = set(release.notes.get("closed_months", []))
    found = stats.select(F.trunc("log_date", "month").alias("month")).dropna().distinct().collect()
    due = sorted(m for (m,) in found if str(m) not in closed and datetime.combine(_next_month(m), closing_time) <= run_ts)
    if due or not release.exists(CLOSED_TABLE):
        report = engagement_at_close(stats, due, closing_time) if due else engagement_at_close(stats.limit(0), [run_ts.date()])
        release.write_parts(CLOSED_TABLE, report, "trunc(log_date, 'month')", replaced={str(m) for m in due})
        release.notes["closed_months"] = sorted(closed | {str(m) for m in due})
        release.publish()
    return due


def month_close_revisions(store: TableStore, stats: DataFrame) -> DataFrame:
    """Rows of closed months that later snapshots have added or revised since."""
    months = [date.fromisoformat(month) for month in store.latest().notes.get("closed_months", [])]
    current = daily_engagement(video_daily_deltas(stats)).filter(F.trunc("log_date", "month").isin(months))

    def side(report: DataFrame, name: str) -> DataFrame:
        other = "current" if name == "closed" else "closed"
        return report.select(
            *KEYS, F.lit(name == "closed").alias("_closed"),
            *[F.col(column).alias(f"{name}_{figure}") for figure, column in FIGURES.items()],
            *[F.lit(None).cast("bigint").alias(f"{other}_{figure}") for figure in FIGURES],
        )

    figures = [f"{name}_{figure}" for figure in FIGURES for name in ("closed", "current")]
    both = side(store.read(CLOSED_TABLE), "closed").unionByName(side(current, "current"))
    both = both.groupBy(*KEYS).agg(F.max("_closed").alias("_closed"), *[F.max(c).alias(c) for c in figures])
    changed = ~F.col("_closed")
    for figure in FIGURES:
        changed = changed | ~F.col(f"closed_{figure}").eqNullSafe(F.col(f"current_{figure}"))
    change = F.when(F.col("_closed"), F.lit("revised")).otherwise(F.lit("added"))
    return both.filter(changed).select(*KEYS, change.alias("change"), *figures)
