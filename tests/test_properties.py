"""Laws the jobs promise, checked on the whole odd and sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from chanlytics import jobs
from chanlytics.plans import orders as O
from chanlytics.sources import payloads as src
from chanlytics.sources.tables import read_feed_payloads

DATASETS = ["sf0.01", "odd"]


def as_rows(df):
    cols = [c for c in df.columns if c != "fields"]
    return sorted((tuple(r[c] for c in cols), tuple(sorted((r["fields"] or {}).items())) if "fields" in df.columns else ())
                  for r in df.collect())


@pytest.mark.parametrize("dataset", DATASETS)
def test_dedup_idempotent_and_partition_free(spark, data_root, dataset):
    records = src.records_from_payloads(read_feed_payloads(spark, os.path.join(data_root, dataset)))
    once = O.dedup_feed_records(records)
    twice = O.dedup_feed_records(once)
    shuffled = O.dedup_feed_records(records.repartition(7, "item_index").sortWithinPartitions(F.rand(3)))
    assert as_rows(once) == as_rows(twice) == as_rows(shuffled)


@pytest.mark.parametrize("dataset", DATASETS)
def test_weekly_and_monthly_totals_agree(spark, data_root, dataset):
    kpi = jobs.kpi_progress(spark, os.path.join(data_root, dataset))
    totals = kpi.groupBy("channel_key", "editor_name").pivot("period_type", ["WEEKLY", "MONTHLY"]).agg(
        F.sum("actual_videos"))
    assert totals.filter(~F.col("WEEKLY").eqNullSafe(F.col("MONTHLY"))).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_gains_add_up_to_last_total(spark, data_root, dataset):
    deltas = jobs.video_daily_deltas(spark, os.path.join(data_root, dataset))
    # videos with no NULL counter or date on any row
    clean = deltas.groupBy("video_id").agg(
        F.count_if(F.col("total_views").isNull() | F.col("log_date").isNull()).alias("gaps"),
        F.sum("daily_views").alias("gained"),
        F.max_by("total_views", F.struct(*[F.col(c) for c in
                 ["log_date", "total_views", "total_likes", "total_comments", "total_shares", "total_saves"]])).alias("last"),
    ).filter("gaps = 0")
    assert clean.count() > 0
    assert clean.filter(F.col("gained") != F.col("last")).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_daily_channel_sales_adds_up(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    total = jobs.daily_channel_sales(spark, d).agg(F.sum("revenue")).first()[0]
    loaded = jobs.ingest_orders(spark, d).agg(F.sum("revenue")).first()[0]
    assert abs(total - loaded) <= 1e-6 * max(1.0, abs(loaded))
    ig = jobs.instagram_order_report(spark, d).agg(F.sum("revenue")).first()[0] or 0.0
    audit = {(r["metric"], r["scope"]): r["value"] for r in jobs.load_audit(spark, d).collect()}
    assert abs(ig - audit[("revenue", "instagram")]) <= 1e-6 * max(1.0, abs(ig))
