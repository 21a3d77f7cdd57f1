"""The scheduled loads: sales orders, targets, and the report refresh.

``ingest_orders`` reloads both platform order tables from the landed feed
responses; ``ingest_targets`` replaces the target table; ``refresh_reports``
runs both and rebuilds the channel dimension and every report.  Each job writes
its tables into one release of a lasting table store, which shows them all at
once when the job is done.  A failure anywhere leaves every table as it was.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chanlytics import config
from chanlytics.operators.checks import check_keys
from chanlytics.plans import orders as O
from chanlytics.plans import reports as R
from chanlytics.plans import snapshots as S
from chanlytics.plans import targets as T
from chanlytics.sinks.store import Release, TableStore
from chanlytics.sinks.tables import Warehouse, add_missing_columns, create_table_like
from chanlytics.session import fresh_dir
from chanlytics.sources.payloads import records_from_payloads
from chanlytics.sources.tables import ORDER_SCHEMA

log = logging.getLogger(__name__)

TIKTOK_TABLE = "business_performance"
INSTAGRAM_TABLE = "instagram_performance"
TARGET_TABLE = "monthly_targets"
DAILY_REPORT = "daily_performance"


class FailedPayloads(RuntimeError):
    """Some landed responses failed and partial loads are not allowed."""


@dataclass
class SalesLoad:
    """The frames of one sales load, from records to deduplicated orders."""

    payloads: DataFrame
    records: DataFrame
    fields: DataFrame
    orders: DataFrame

    @property
    def known(self) -> DataFrame:
        return O.known_orders(self.orders)

    @property
    def tiktok(self) -> DataFrame:
        return self.orders.filter(F.col("platform") == "tiktok")

    @property
    def instagram(self) -> DataFrame:
        return self.orders.filter(F.col("platform") == "instagram")


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it back.

    The JSON decoding and deduplication behind a load are read several times
    (header discovery, input checks, one branch per platform); writing them
    once computes them once, cuts the lineage and survives lost executors.
    Unlike ``DataFrame.checkpoint`` this is a single pass over the input.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def feed_records(payloads: DataFrame, feed_order=config.FEED_ORDER) -> DataFrame:
    """Usable records of all feeds, deduplicated within each feed."""
    return O.dedup_feed_records(records_from_payloads(payloads), feed_order)


def sales_load(payloads: DataFrame, settings: config.LoadSettings = config.DEFAULT_SETTINGS,
               check: bool = True) -> SalesLoad:
    """Decode the landed responses and build the frames of a sales load."""
    records = records_from_payloads(payloads)
    return load_from_records(records, payloads, settings, check)


def load_from_records(records: DataFrame, payloads: DataFrame,
                      settings: config.LoadSettings = config.DEFAULT_SETTINGS, check: bool = True) -> SalesLoad:
    """Build the frames of a sales load from decoded records and check them.

    ``records`` are all decoded records (before deduplication); ``payloads``
    is only used for response statuses.  Deduplicated records and orders are
    written once to the shared folder.  The input check (records present,
    channel field not wholly missing) and the platform split check are
    observed while the orders are written, so they cost no extra pass; a
    failed check raises before anything is published.
    """
    records = materialize(O.dedup_feed_records(records, settings.feed_order), "records")
    fields = O.extract_order_fields(records, feed_order=settings.feed_order)
    input_stats = Observation("sales_input")
    observed = fields.observe(
        input_stats,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("channel").isNull()).alias("null_channels"),
        F.count_if(F.col("channel") == "").alias("empty_channels"),
    )
    split = Observation("platform_split")
    orders_plan = O.dedup_orders(O.typed_orders(observed, settings.run_ts, settings.feed_order)).observe(
        split,
        F.count_if(F.col("platform") == "tiktok").alias("tiktok"),
        F.count_if(F.col("platform") == "instagram").alias("instagram"),
        F.count_if(F.col("platform").isin(*O.KNOWN_PLATFORMS)).alias("known"),
    )
    orders = materialize(orders_plan, "orders")
    if check:
        O.check_usable(input_stats.get)
        O.check_split(split.get)
    return SalesLoad(payloads, records, fields, orders)


def ensure_order_tables(wh: Warehouse) -> None:
    """Create or evolve both order tables to the twelve order columns (idempotent)."""
    defaults = dict(config.ORDER_COLUMN_DEFAULTS)
    wh.create(TIKTOK_TABLE, ORDER_SCHEMA)
    add_missing_columns(wh, TIKTOK_TABLE, ORDER_SCHEMA, defaults)
    create_table_like(wh, INSTAGRAM_TABLE, TIKTOK_TABLE)
    add_missing_columns(wh, INSTAGRAM_TABLE, ORDER_SCHEMA, defaults)


def with_missing_order_columns(orders: DataFrame) -> DataFrame:
    """An older order table with all twelve order columns; those it lacks hold their defaults."""
    defaults = dict(config.ORDER_COLUMN_DEFAULTS)
    types = dict(column.strip().split(" ") for column in ORDER_SCHEMA.split(","))
    return orders.select(
        *[
            F.col(c) if c in orders.columns else F.lit(defaults.get(c)).cast(types[c]).alias(c)
            for c in O.ORDER_COLUMNS
        ]
    )


def checked_load(payloads: DataFrame, settings: config.LoadSettings = config.DEFAULT_SETTINGS) -> SalesLoad:
    """A sales load that may be published.

    Fails on failed responses unless partial loads are allowed, on unusable
    input, or when the platform split does not add up.
    """
    if not settings.allow_partial and not payloads.filter(F.col("status") != 200).isEmpty():
        raise FailedPayloads("some feed responses failed and partial loads are not allowed")
    return sales_load(payloads, settings)


def load_orders(payloads: DataFrame, release: Release, settings: config.LoadSettings = config.DEFAULT_SETTINGS) -> None:
    """Put both order tables and ``load_audit`` into a release, from the landed feed responses.

    A platform without rows keeps its table's previous rows.
    """
    load = checked_load(payloads, settings)
    for name, orders in ((TIKTOK_TABLE, load.tiktok), (INSTAGRAM_TABLE, load.instagram)):
        replaced = release.write_rows(name, orders.select(*O.ORDER_COLUMNS))
        if not replaced and set(O.ORDER_COLUMNS) - set(release.read(name).columns):
            release.write(name, with_missing_order_columns(release.read(name)))
    release.write("load_audit", O.load_audit(load.records, load.orders, O.coerce_order_numbers(load.fields), payloads))


def ingest_orders(payloads: DataFrame, store: TableStore,
                  settings: config.LoadSettings = config.DEFAULT_SETTINGS) -> DataFrame:
    """Reload both order tables from the landed feed responses; returns the rows now published."""
    release = store.begin()
    load_orders(payloads, release, settings)
    release.publish()
    return published_orders(store)


def published_orders(store: TableStore) -> DataFrame:
    cols = O.ORDER_COLUMNS
    return store.read(TIKTOK_TABLE).select(*cols).unionByName(store.read(INSTAGRAM_TABLE).select(*cols))


def load_targets(target_payloads: DataFrame, release: Release, table: str = TARGET_TABLE) -> None:
    """Put the distinct target records into a release (data and schema), and log
    the first three records in input order for a quick look."""
    records = records_from_payloads(target_payloads)
    release.write(table, T.ingest_targets(records))
    for row in T.preview_targets(records).orderBy("rank").collect():
        log.info("target %s: %s", row["rank"], row.asDict())


def ingest_targets(target_payloads: DataFrame, store: TableStore, table: str = TARGET_TABLE) -> DataFrame:
    """Replace the target table with the distinct target records."""
    release = store.begin()
    load_targets(target_payloads, release, table)
    release.publish()
    return store.read(table)


def backfill_daily_report(store: TableStore, stats: DataFrame, sales: DataFrame, start: date, end: date) -> DataFrame:
    """Rebuild the published daily report for [start, end] only.

    The report has one part for each date; only the range's parts are replaced,
    with values equal to a full build, and a date that has lost its snapshots
    loses its rows.  Returns the range's rows.
    """
    release = store.begin()
    days = {str(start + timedelta(n)) for n in range((end - start).days + 1)}
    rows = R.daily_performance_for_range(stats, sales, start, end).select(*R.DAILY_COLUMNS)
    release.write_parts(DAILY_REPORT, rows, "log_date", replaced=days)
    release.publish()
    return release.read(DAILY_REPORT, parts=days)


def refresh_reports(feed_payloads: DataFrame, target_payloads: DataFrame, snapshots: DataFrame,
                    store: TableStore, settings: config.LoadSettings = config.DEFAULT_SETTINGS) -> DataFrame:
    """Reload orders and targets, then rebuild the dimension and every report.

    All tables are published together at the end, so readers never see new
    orders beside old reports, and a rerun or a restart after a stop publishes
    the same contents.  Returns the daily performance report.
    """
    release = store.begin()
    load_orders(feed_payloads, release, settings)
    load_targets(target_payloads, release)
    tiktok, instagram, targets = (release.read(name) for name in (TIKTOK_TABLE, INSTAGRAM_TABLE, TARGET_TABLE))
    dim = release.write("channel_dimension", R.channel_dimension(tiktok))
    sales = R.stage_sales(tiktok, instagram)
    stats = release.write("video_stats", S.stage_video_stats(snapshots))
    deltas = release.write("video_daily_deltas", S.video_daily_deltas(stats))
    release.write_parts(DAILY_REPORT, R.daily_performance(deltas, sales), "log_date")
    release.write("kpi_progress", R.kpi_progress(stats))
    release.write("monthly_performance", R.monthly_performance(tiktok, dim, targets))
    release.write("instagram_order_report", R.instagram_order_report(instagram))
    release.write("sales", sales)
    release.publish()
    return store.read(DAILY_REPORT)


#: Published tables by the name that their checks report, and the columns of their keys.
TABLE_KEYS = {
    "channel_dimension": ("channel_dimension", ["channel_key"]),
    "ingest_targets": (TARGET_TABLE, ["month_label", "channel_name"]),
    "stage_video_stats": ("video_stats", ["video_id", "log_date"]),
    "daily_performance": (DAILY_REPORT, ["log_date", "channel_key", "editor_name"]),
    "kpi_progress": ("kpi_progress", ["channel_key", "editor_name", "period_type", "period_start"]),
    "monthly_performance": ("monthly_performance", ["month_label", "sales_display_name"]),
    "business_performance": (TIKTOK_TABLE, ["lark_record_id"]),
    "instagram_performance": (INSTAGRAM_TABLE, ["lark_record_id"]),
}


def check_report_tables(store: TableStore, keys: dict[str, tuple[str, list[str]]] = TABLE_KEYS) -> DataFrame:
    """Missing and repeated keys in every table that a refresh publishes; rules that hold have rows, too."""
    checks = [check_keys(store.read(table), name, columns) for name, (table, columns) in keys.items()]
    found = checks[0]
    for check in checks[1:]:
        found = found.unionByName(check)
    return found


def order_load_changes(before: DataFrame, after: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Days and channels whose orders or revenue differ between two versions of an order table.

    Names compare without the spaces around them; a missing date or name is a
    value like any other.
    """

    def side(orders: DataFrame, old: int) -> DataFrame:
        amount = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
        return orders.groupBy("log_date", F.trim("channel_name").alias("channel_name")).agg(
            (F.count(F.lit(1)) * old).alias("old_orders"), (F.count(F.lit(1)) * (1 - old)).alias("new_orders"),
            (F.sum(amount) * old).alias("old_revenue"), (F.sum(amount) * (1 - old)).alias("new_revenue"),
        )

    sums = ["old_orders", "new_orders", "old_revenue", "new_revenue"]
    both = side(before, 1).unionByName(side(after, 0)).groupBy("log_date", "channel_name").agg(*[F.sum(c).alias(c) for c in sums])
    change = F.col("new_revenue") - F.col("old_revenue")
    return both.withColumn("revenue_change", change).filter(
        (F.col("old_orders") != F.col("new_orders")) | (F.abs("revenue_change") > tolerance)
    )
