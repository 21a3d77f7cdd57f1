"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet table per input (``feed_payloads``,
``target_payloads``, ``video_snapshots``, ``legacy_tiktok_orders``).  Every
job returns a DataFrame.  Scheduled loads publish lasting tables: ``tables`` is the
folder that keeps them from run to run, and ``settings`` holds the run time and
other parameters.  Without ``tables``, and in all other jobs that write, the tables
go to a fresh place under the cluster's shared folder.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chanlytics import config
from chanlytics.operators.headers import widen_records as _widen
from chanlytics.plans import diagnostics as D
from chanlytics.plans import month_close as M
from chanlytics.plans import orders as O
from chanlytics.plans import pipeline as P
from chanlytics.plans import reports as R
from chanlytics.plans import snapshots as S
from chanlytics.plans import targets as T
from chanlytics.session import fresh_dir, prepare_session
from chanlytics.plans.snapshot_table import merge_snapshots, snapshot_table
from chanlytics.plans.suggestions import suggest_channel_names as suggest_names
from chanlytics.sinks.store import TableStore
from chanlytics.sinks.tables import Warehouse, replace_rows, replace_table
from chanlytics.streaming.orders import ingest_orders_stream, payload_stream
from chanlytics.streaming.snapshots import daily_report_stream, snapshot_stream, stage_snapshots_stream
from chanlytics.sources import payloads as src
from chanlytics.sources.tables import (
    read_feed_payloads,
    read_legacy_orders,
    read_target_payloads,
    read_video_snapshots,
)

SETTINGS = config.DEFAULT_SETTINGS


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh database for one run's tables, under the shared folder."""
    database = f"{label}_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, database, fresh_dir(spark, label))


def table_store(spark: SparkSession, label: str, tables: str | None = None) -> TableStore:
    """The lasting tables in the folder ``tables``, or a fresh store under the shared folder."""
    prepare_session(spark)
    return TableStore(spark, tables or fresh_dir(spark, label))


# ----------------------------------------------------------- shared inputs


def _payloads(spark, data_dir):
    prepare_session(spark)
    return read_feed_payloads(spark, data_dir)


def _records(spark, data_dir):
    return src.records_from_payloads(_payloads(spark, data_dir))


def _feed_records(spark, data_dir):
    return P.feed_records(_payloads(spark, data_dir), SETTINGS.feed_order)


def _fields(spark, data_dir):
    return O.extract_order_fields(_feed_records(spark, data_dir), feed_order=SETTINGS.feed_order)


def _load(spark, data_dir) -> P.SalesLoad:
    return P.sales_load(_payloads(spark, data_dir), SETTINGS)


def _stats(spark, data_dir, keep_scraped_at: bool = False):
    prepare_session(spark)
    return S.stage_video_stats(read_video_snapshots(spark, data_dir), keep_scraped_at)


def _deltas(spark, data_dir):
    return S.video_daily_deltas(_stats(spark, data_dir))


def _sales(spark, data_dir):
    load = _load(spark, data_dir)
    return R.stage_sales(load.tiktok, load.instagram)


def _targets(spark, data_dir):
    prepare_session(spark)
    return T.ingest_targets(src.records_from_payloads(read_target_payloads(spark, data_dir)))


# --------------------------------------------------------- landed payloads


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed responses that answered 200."""
    return src.scan_payloads(_payloads(spark, data_dir))


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object item of every usable response, with region and place."""
    return src.flatten_envelope(scan_payloads(spark, data_dir))


def unwrap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record id and field map of every item."""
    return _records(spark, data_dir)


def dedup_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copy of each record id within each feed; id-less records all pass."""
    return _feed_records(spark, data_dir)


def widen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated records as one wide frame, one column per header."""
    return _widen(_feed_records(spark, data_dir), SETTINGS.feed_order)


def extract_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text of the eight order fields per record, picked by header keyword."""
    return _fields(spark, data_dir)


def label_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform and clean name of each distinct raw channel label."""
    return O.label_channels(_fields(spark, data_dir))


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business date of each record's sale date."""
    return O.parse_sale_dates(_fields(spark, data_dir))


def coerce_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and device count of each record; unreadable values are zero."""
    return O.coerce_order_numbers(_fields(spark, data_dir))


def check_usable_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a load may proceed, with the counts behind the decision."""
    return O.usable_input_stats(_fields(spark, data_dir), _payloads(spark, data_dir))


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated orders of all platforms, unknown included."""
    return _load(spark, data_dir).orders


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts, duplicates, unknowns, zeroed amounts and platform totals of a load."""
    load = _load(spark, data_dir)
    return O.load_audit(load.records, load.orders, O.coerce_order_numbers(load.fields), load.payloads)


def repeated_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.repeated_record_ids(_records(spark, data_dir))


def repeated_order_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.repeated_order_codes(_fields(spark, data_dir))


def unparsed_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.unparsed_sale_dates(_fields(spark, data_dir))


def faulty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales records to correct at the source, each with all its faults."""
    fields = P.materialize(_fields(spark, data_dir), "order-fields")
    return D.faulty_orders(fields)


def failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of the sales and target feeds that failed at least once."""
    payloads = _payloads(spark, data_dir).unionByName(read_target_payloads(spark, data_dir))
    return D.failed_pages(payloads)


def channel_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.channel_label_counts(_load(spark, data_dir).orders)


def unknown_channel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown-platform orders set aside in a quarantine table, summarised per label."""
    load = _load(spark, data_dir)
    wh = new_warehouse(spark, "quarantine")
    replace_table(wh, "unknown_orders", D.unknown_orders(load.orders).select(*O.ORDER_COLUMNS))
    return D.unknown_channel_quarantine(wh.read("unknown_orders"))


def suggest_channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A platform and channel for every sales label whose platform could not be told."""
    load = _load(spark, data_dir)
    return suggest_names(D.unknown_channel_quarantine(load.orders), load.known)


# ------------------------------------------------------------ order loads


def ingest_orders(spark: SparkSession, data_dir: str, tables: str | None = None,
                  settings: config.LoadSettings = SETTINGS) -> DataFrame:
    """Reload both order tables from the landed feeds; returns the published rows."""
    return P.ingest_orders(_payloads(spark, data_dir), table_store(spark, "orders", tables), settings)


def evolve_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the legacy TikTok order table up to the twelve order columns."""
    prepare_session(spark)
    wh = new_warehouse(spark, "evolve")
    wh.create_from(P.TIKTOK_TABLE, read_legacy_orders(spark, data_dir))
    P.ensure_order_tables(wh)
    P.ensure_order_tables(wh)
    return wh.read(P.TIKTOK_TABLE).select(*O.ORDER_COLUMNS)


def reload_tiktok_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the legacy TikTok table's rows with this load's TikTok orders."""
    prepare_session(spark)
    wh = new_warehouse(spark, "reload")
    wh.create_from(P.TIKTOK_TABLE, read_legacy_orders(spark, data_dir))
    P.ensure_order_tables(wh)
    load = _load(spark, data_dir)
    replace_rows(wh, P.TIKTOK_TABLE, load.tiktok.select(*O.ORDER_COLUMNS))
    return wh.read(P.TIKTOK_TABLE).select(*O.ORDER_COLUMNS)


def order_load_changes(spark: SparkSession, data_dir: str, tables: str | None = None, table: str = P.TIKTOK_TABLE,
                       settings: config.LoadSettings = SETTINGS) -> DataFrame:
    """Load orders and show which days and channels that changed in the lasting TikTok table.

    The first load into a store compares with the order table that came before it.
    """
    store = table_store(spark, "order-changes", tables)
    before = store.read(table) if store.exists(table) else read_legacy_orders(spark, data_dir)
    release = store.begin()
    if not store.exists(table):
        release.write(table, P.with_missing_order_columns(before))
    load = P.checked_load(_payloads(spark, data_dir), settings)
    release.write_rows(table, load.tiktok.select(*O.ORDER_COLUMNS))
    release.publish()
    return P.order_load_changes(before, release.read(table))


# ---------------------------------------------------------------- targets


def ingest_targets(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Replace the target table with the distinct landed target records."""
    store = table_store(spark, "targets", tables)
    return P.ingest_targets(read_target_payloads(spark, data_dir), store)


def preview_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return T.preview_targets(src.records_from_payloads(read_target_payloads(spark, data_dir)))


def duplicate_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.duplicate_target_keys(_targets(spark, data_dir))


# ------------------------------------------------------------- snapshots


def stage_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir)


def video_daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deltas(spark, data_dir)


def late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return S.late_snapshots(read_video_snapshots(spark, data_dir))


def handle_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return S.handle_variants(read_video_snapshots(spark, data_dir))


def videos_with_editor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.videos_with_editor_changes(_stats(spark, data_dir))


def snapshot_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return S.snapshot_null_checks(read_video_snapshots(spark, data_dir))


def conflicting_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.conflicting_snapshots(_stats(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.snapshot_gaps(_stats(spark, data_dir))


def video_counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.video_counter_drops(_deltas(spark, data_dir))


def video_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.video_lifetime_totals(_stats(spark, data_dir))


def daily_follower_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_follower_change(_stats(spark, data_dir))


def channel_snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return S.channel_snapshot_freshness(read_video_snapshots(spark, data_dir))


def approx_monthly_active_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_monthly_active_videos(_stats(spark, data_dir))


def approx_view_gain_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_view_gain_percentiles(_deltas(spark, data_dir))


def views_by_video_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views that videos reach 1, 7 and 28 days after publishing, by channel and month."""
    return S.views_by_video_age(_stats(spark, data_dir, keep_scraped_at=True))


def forecast_video_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views that new videos will have after 28 days, told from their first week."""
    return S.forecast_video_views(_stats(spark, data_dir, keep_scraped_at=True), config.FORECAST_LEARN_UNTIL)


def complete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of every video, with missing days and counters filled in."""
    return S.complete_snapshots(_stats(spark, data_dir, keep_scraped_at=True))


def upsert_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed snapshots into a one-row-per-video-and-day table."""
    wh = new_warehouse(spark, "snapshots")
    snapshot_table(wh)
    merge_snapshots(wh, _stats(spark, data_dir, keep_scraped_at=True))
    return wh.read("daily_snapshots").select(*S.MERGED_COLUMNS)


# ---------------------------------------------------------------- reports


def channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel dimension of the TikTok sales names, written as a table."""
    wh = new_warehouse(spark, "dimension")
    replace_table(wh, "channel_dimension", R.channel_dimension(_load(spark, data_dir).tiktok))
    return wh.read("channel_dimension")


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir)


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_performance(_deltas(spark, data_dir), _sales(spark, data_dir))


def daily_performance_for_range(spark: SparkSession, data_dir: str, tables: str | None = None,
                                settings: config.LoadSettings = SETTINGS) -> DataFrame:
    """Backfill of the published daily report for the configured date range."""
    store = table_store(spark, "backfill", tables)
    return P.backfill_daily_report(
        store, _stats(spark, data_dir), _sales(spark, data_dir), settings.report_start, settings.report_end
    )


def kpi_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_progress(_stats(spark, data_dir))


def editor_weekly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.editor_weekly_output(_stats(spark, data_dir))


def kpi_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_pass_rates(R.kpi_progress(_stats(spark, data_dir)))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly TikTok revenue against targets, written as a table."""
    load = _load(spark, data_dir)
    report = R.monthly_performance(load.tiktok, R.channel_dimension(load.tiktok), _targets(spark, data_dir))
    wh = new_warehouse(spark, "monthly")
    replace_table(wh, "monthly_performance", report)
    return wh.read("monthly_performance")


def unmatched_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir)
    return R.unmatched_targets(load.tiktok, R.channel_dimension(load.tiktok), _targets(spark, data_dir))


def channel_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.channel_rule_conflicts(R.channel_dimension(_load(spark, data_dir).tiktok))


def instagram_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.instagram_order_report(_load(spark, data_dir).instagram)


def instagram_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.instagram_monthly_sales(R.instagram_order_report(_load(spark, data_dir).instagram))


def daily_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_channel_sales(_sales(spark, data_dir))


def revenue_alerts(spark: SparkSession, data_dir: str, settings: config.LoadSettings = SETTINGS) -> DataFrame:
    """Episodes of collapsed or jumping weekly revenue, up to the last full day before the run."""
    return R.revenue_alerts(daily_channel_sales(spark, data_dir), settings.run_ts.date() - timedelta(days=1))


def unmatched_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unmatched_sales_days(_sales(spark, data_dir), _deltas(spark, data_dir))


def monthly_revenue_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_revenue_by_platform(_load(spark, data_dir).known)


def month_label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.month_label_mismatches(_load(spark, data_dir).known)


def top_channels_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_channels_monthly(_sales(spark, data_dir))


def month_over_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.month_over_month_revenue(_sales(spark, data_dir))


def weekly_channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_channel_engagement(_deltas(spark, data_dir))


def monthly_channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_channel_scorecard(_deltas(spark, data_dir), _sales(spark, data_dir))


def top_videos_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_videos_monthly(_deltas(spark, data_dir))


def editor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.editor_leaderboard(daily_performance(spark, data_dir))


def editor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue credited to editors by the views that their videos gained."""
    return R.editor_revenue(daily_performance(spark, data_dir))


def target_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly revenue target, followed day by day."""
    return R.target_pacing(_load(spark, data_dir).tiktok, _targets(spark, data_dir))


def month_close_revisions(spark: SparkSession, data_dir: str, tables: str | None = None,
                          settings: config.LoadSettings = SETTINGS) -> DataFrame:
    """Close the months that are over at the run time, and show what later snapshots changed in closed ones."""
    store = table_store(spark, "month-close", tables)
    # read by both reports, each in several steps
    stats = P.materialize(_stats(spark, data_dir, keep_scraped_at=True), "typed-snapshots")
    M.close_months(store, stats, settings.run_ts)
    return M.month_close_revisions(store, stats)


def check_report_tables(spark: SparkSession, data_dir: str, tables: str | None = None,
                        settings: config.LoadSettings = SETTINGS) -> DataFrame:
    """Refresh all reports and test the keys of every table published."""
    store = table_store(spark, "table-checks", tables)
    refresh_reports(spark, data_dir, store.location, settings)
    return P.check_report_tables(store)


def refresh_reports(spark: SparkSession, data_dir: str, tables: str | None = None,
                    settings: config.LoadSettings = SETTINGS) -> DataFrame:
    """Scheduled refresh: reload orders and targets, rebuild the dimension and all reports."""
    store = table_store(spark, "refresh", tables)
    return P.refresh_reports(
        read_feed_payloads(spark, data_dir),
        read_target_payloads(spark, data_dir),
        read_video_snapshots(spark, data_dir),
        store,
        settings,
    )


# -------------------------------------------------------------- streaming


def stream_stage_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land snapshots through a stream into the typed table; returns the table."""
    prepare_session(spark)
    base = fresh_dir(spark, "snapshot-stream")
    query = stage_snapshots_stream(snapshot_stream(spark, data_dir, max_files_per_trigger=None), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table")


def stream_ingest_orders(spark: SparkSession, data_dir: str, tables: str | None = None,
                         settings: config.LoadSettings = SETTINGS) -> DataFrame:
    """Ingest the feed responses that have landed since the last run; returns both order tables."""
    store = table_store(spark, "order-stream", tables)
    query = ingest_orders_stream(payload_stream(spark, data_dir, max_files_per_trigger=None), store, f"{store.location}/_checkpoint", settings)
    query.awaitTermination()
    return P.published_orders(store)


def stream_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily report current from a snapshot stream; returns the report."""
    sales = _sales(spark, data_dir)
    wh = new_warehouse(spark, "daily_stream")
    query = daily_report_stream(snapshot_stream(spark, data_dir, max_files_per_trigger=None), sales, wh, f"{wh.location}/_checkpoint")
    query.awaitTermination()
    return wh.read("daily_performance").select(*R.DAILY_COLUMNS)


def channel_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and day: engagement gains beside revenue and orders, additive."""
    return R.channel_daily_funnel(_deltas(spark, data_dir), _sales(spark, data_dir))
