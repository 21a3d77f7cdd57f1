"""Streams over scraped snapshots: the typed snapshot table and the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlytics.plans import reports as R
from chanlytics.plans import snapshots as S
from chanlytics.sinks.tables import Warehouse, overwrite_partitions
from chanlytics.sources.tables import SNAPSHOT_SCHEMA, stream_landed


def snapshot_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The landed snapshot files as a stream, in landing order of the files; see ``stream_landed``."""
    return stream_landed(spark, data_dir, "video_snapshots", SNAPSHOT_SCHEMA, max_files_per_trigger)


def stage_snapshots_stream(snapshots: DataFrame, target_path: str, checkpoint: str):
    """Append typed snapshots (plus ``scraped_at``) to a Parquet table, exactly once.

    The file sink records committed batches in its own log, so a restarted
    query skips batches already written.  A malformed counter or date fails
    the batch.  Runs until the input available now is consumed.
    """
    typed = S.stage_video_stats(snapshots, keep_scraped_at=True)
    return (
        typed.writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .outputMode("append")
        .start()
    )


def affected_span(landed: DataFrame, batch: DataFrame):
    """First and last report day a batch of typed snapshots can change.

    New rows change their own day and, through the previous-row lookup, the
    next snapshot day of their video; nothing later.  Returns (None, None)
    when the batch has no dated row.
    """
    dated = batch.filter(F.col("log_date").isNotNull())
    last_new = dated.groupBy("video_id").agg(F.max("log_date").alias("_last_new"))
    following = (
        landed.join(last_new, "video_id")
        .filter(F.col("log_date") > F.col("_last_new"))
        .groupBy("video_id")
        .agg(F.min("log_date").alias("_next"))
    )
    span = dated.agg(F.min("log_date").alias("start"), F.max("log_date").alias("end")).first()
    if span["start"] is None:
        return None, None
    next_day = following.agg(F.max("_next").alias("n")).first()["n"]
    end = span["end"] if next_day is None or next_day < span["end"] else next_day
    return span["start"], end


def undated_report(landed: DataFrame, sales: DataFrame) -> DataFrame:
    """Report rows of snapshots without a date, from the videos that have such rows."""
    videos = landed.filter(F.col("log_date").isNull()).select("video_id").distinct()
    deltas = S.video_daily_deltas(landed.join(videos, "video_id", "left_semi"))
    return R.daily_performance(deltas.filter(F.col("log_date").isNull()), sales)


def daily_report_stream(snapshots: DataFrame, sales: DataFrame, wh: Warehouse, checkpoint: str,
                        report: str = "daily_performance", landed: str = "landed_snapshots"):
    """Keep the daily report equal to a full build as snapshots land.

    Each micro-batch lands its typed rows under its batch id (a replayed batch
    overwrites its own folder).  It then rebuilds only the report days the
    batch can change (its days up to each touched video's next snapshot day),
    from those days' snapshots plus one earlier snapshot per video, and
    overwrites exactly those date partitions.  Late rows therefore revise
    earlier days; the cost follows the span of days touched, not the table.
    """
    landed_path = wh.path(landed)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        S.stage_video_stats(batch).write.mode("overwrite").parquet(f"{landed_path}/batch_id={batch_id}")
        stats = spark.read.parquet(landed_path)
        new = stats.filter(F.col("batch_id") == batch_id).drop("batch_id")
        stats = stats.drop("batch_id")
        if not wh.exists(report):
            wh.create(report, _REPORT_DDL, partition_by=["log_date"])
        start, end = affected_span(stats, new)
        if start is not None:
            rows = R.daily_performance_for_range(stats, sales, start, end)
            overwrite_partitions(wh, report, rows, "log_date")
        # a video's undated rows follow its dated ones, so new rows of either kind revise them
        undated = stats.filter(F.col("log_date").isNull()).join(new.select("video_id").distinct(), "video_id", "left_semi")
        if not undated.isEmpty():
            overwrite_partitions(wh, report, undated_report(stats, sales), "log_date")

    return (
        snapshots.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


_REPORT_DDL = (
    "channel_key STRING, editor_name STRING, total_views BIGINT, total_engagement BIGINT, total_likes BIGINT, "
    "total_comments BIGINT, total_shares BIGINT, total_saves BIGINT, viral_score BIGINT, new_videos BIGINT, "
    "revenue DOUBLE, leads BIGINT, log_date DATE"
)
