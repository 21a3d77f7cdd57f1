"""A typed snapshot table with one row per video and day, kept by merging.

The table is partitioned by ``log_date``; a merge rewrites only the dates a
batch touches, keeping for each (video, date) the latest scrape (ties go to
the row last in the delta order).  Replaying a batch leaves the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chanlytics.plans.snapshots import latest_per_video_day
from chanlytics.sinks.tables import Warehouse, merge_latest

TABLE = "daily_snapshots"
SCHEMA = (
    "video_id STRING, channel_key STRING, editor_name STRING, total_views BIGINT, total_likes BIGINT, "
    "total_comments BIGINT, total_shares BIGINT, total_saves BIGINT, follower_count BIGINT, "
    "published_date DATE, scraped_at TIMESTAMP_NTZ, log_date DATE"
)


def snapshot_table(wh: Warehouse, name: str = TABLE) -> None:
    wh.create(name, SCHEMA, partition_by=["log_date"])


def merge_snapshots(wh: Warehouse, batch: DataFrame, name: str = TABLE) -> None:
    """Merge typed snapshots (with ``scraped_at``) into the table by video and date."""
    dated = batch.filter(batch["log_date"].isNotNull())
    merge_latest(wh, name, dated, ["video_id", "log_date"], "log_date", latest_per_video_day)
