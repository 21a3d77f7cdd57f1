"""Declared schemas of the input tables and Parquet readers for them.

Inputs are read with their declared schema (no inference), so a column that
changes type upstream fails at the scan instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYLOAD_SCHEMA = (
    "payload_no BIGINT, feed STRING, page_no INT, status INT, body STRING, fetched_at TIMESTAMP_NTZ"
)

SNAPSHOT_SCHEMA = (
    "video_id STRING, channel_name STRING, editor_name STRING, view_count STRING, "
    "like_count STRING, comment_count STRING, share_count STRING, save_count STRING, "
    "follower_count STRING, log_date STRING, published_date STRING, scraped_at TIMESTAMP_NTZ"
)

LEGACY_ORDER_SCHEMA = (
    "channel_name STRING, log_date DATE, revenue DOUBLE, created_at TIMESTAMP_NTZ"
)

ORDER_SCHEMA = (
    "product_type STRING, lark_record_id STRING, channel_raw STRING, channel_name STRING, "
    "platform STRING, week_label STRING, month_label STRING, log_date DATE, revenue DOUBLE, "
    "device_count INT, order_count INT, created_at TIMESTAMP_NTZ"
)

ORDER_COLUMNS = [c.strip().split(" ")[0] for c in ORDER_SCHEMA.split(",")]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landed_files(data_dir: str, name: str) -> str:
    """Glob of every Parquet file landed for a table (``name*.parquet``), for streams."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def stream_landed(spark: SparkSession, data_dir: str, name: str, schema: str, max_files_per_trigger: int | None) -> DataFrame:
    """Every file landed for a table as a stream, so many files to a batch.

    Each batch has a cost of its own and may rewrite much of the tables it keeps.
    With None, a run takes all that has landed since the last one as one batch, so
    its work grows with the data and not with the number of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed_files(data_dir, name))


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "feed_payloads", PAYLOAD_SCHEMA)


def read_target_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "target_payloads", PAYLOAD_SCHEMA)


def read_video_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "video_snapshots", SNAPSHOT_SCHEMA)


def read_legacy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "legacy_tiktok_orders", LEGACY_ORDER_SCHEMA)
