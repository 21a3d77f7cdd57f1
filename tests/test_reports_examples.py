"""The report example: five snapshots of two videos and four TikTok orders.

All names, handles and amounts are made up for the test.
"""

from datetime import date, datetime

import pytest

from chanlytics.plans import reports as R
from chanlytics.plans import snapshots as S
from chanlytics.sources.tables import ORDER_SCHEMA, SNAPSHOT_SCHEMA

SNAPSHOTS = [
    ("v1", "@anh.shop", "e1", "100", "10", "1", "1", "0", "5", "2026-04-01", "2026-04-01"),
    ("v1", "@anh.shop", "e1", "150", "12", "1", "2", "1", "5", "2026-04-02", "2026-04-01"),
    ("v1", "@anh.shop", "e1", "140", "12", "1", "2", None, "5", "2026-04-04", "2026-04-01"),
    ("v1", "@anh.shop", "e1", "200", "15", "2", "2", "3", "5", "2026-04-05", "2026-04-01"),
    ("v2", "@anh.shop", "e2", "30", "3", "0", "0", "0", "5", "2026-04-02", "2026-03-31"),
]


def order(name, day, revenue):
    return ("Farmbox", None, "TT " + name, name, "tiktok", "", "T4/2026", day, float(revenue), 0, 1,
            datetime(2026, 7, 1, 8))


ORDERS = [order("Ánh", date(2026, 4, 2), 100), order("Ánh", date(2026, 4, 2), 50),
          order("Ánh", date(2026, 4, 3), 70), order("Bảo", date(2026, 4, 2), 40)]


@pytest.fixture
def inputs(spark):
    snaps = spark.createDataFrame([s + (datetime(2026, 4, 6),) for s in SNAPSHOTS], SNAPSHOT_SCHEMA)
    stats = S.stage_video_stats(snaps)
    tiktok = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    instagram = spark.createDataFrame([], ORDER_SCHEMA)
    targets = spark.createDataFrame([("T4/2026", "anh.shop", "440", "10")],
                                    "month_label string, channel_name string, target_revenue string, target_leads string")
    return stats, tiktok, instagram, targets


def test_deltas_and_daily_performance(inputs):
    stats, tiktok, instagram, _ = inputs
    deltas = S.video_daily_deltas(stats)
    got = {(r["video_id"], r["log_date"]): tuple(r[f"daily_{c}"] for c in S.COUNTERS) for r in deltas.collect()}
    assert got[("v1", date(2026, 4, 4))] == (-10, 0, 0, 0, None)
    assert got[("v1", date(2026, 4, 5))] == (60, 3, 1, 0, 3)
    daily = R.daily_performance(deltas, R.stage_sales(tiktok, instagram))
    rows = {(r["log_date"], r["editor_name"]): r for r in daily.collect()}
    expect = {
        (date(2026, 4, 1), "e1"): (12, 160, 1, 0.0),
        (date(2026, 4, 2), "e1"): (4, 70, 0, 150.0),
        (date(2026, 4, 4), "e1"): (None, None, 0, 0.0),
        (date(2026, 4, 5), "e1"): (7, 95, 0, 0.0),
        (date(2026, 4, 2), "e2"): (3, 45, 0, 150.0),
    }
    assert {k: (r["total_engagement"], r["viral_score"], r["new_videos"], r["revenue"]) for k, r in rows.items()} == expect


def test_kpi_progress(inputs):
    stats = inputs[0]
    rows = {(r["editor_name"], r["period_type"]): (r["period_start"], r["actual_videos"], r["status"])
            for r in R.kpi_progress(stats).collect()}
    assert rows == {
        ("e1", "WEEKLY"): (date(2026, 3, 30), 1, "FAIL"),
        ("e2", "WEEKLY"): (date(2026, 3, 30), 1, "FAIL"),
        ("e1", "MONTHLY"): (date(2026, 4, 1), 1, "FAIL"),
        ("e2", "MONTHLY"): (date(2026, 3, 1), 1, "FAIL"),
    }


def test_monthly_performance(inputs):
    _, tiktok, _, targets = inputs
    report = R.monthly_performance(tiktok, R.channel_dimension(tiktok), targets)
    rows = {r["sales_display_name"]: r for r in report.collect()}
    assert rows["Ánh"]["actual_revenue"] == 220 and rows["Ánh"]["actual_orders"] == 3
    assert rows["Ánh"]["revenue_achievement_rate"] == 50
    assert rows["Bảo"]["target_revenue"] is None and rows["Bảo"]["revenue_achievement_rate"] == 0


def test_backfill_range_equals_full_build(inputs):
    stats, tiktok, instagram, _ = inputs
    sales = R.stage_sales(tiktok, instagram)
    full = R.daily_performance(S.video_daily_deltas(stats), sales)
    start, end = date(2026, 4, 4), date(2026, 4, 5)
    want = sorted(tuple(r) for r in full.collect() if start <= r["log_date"] <= end)
    got = sorted(tuple(r) for r in R.daily_performance_for_range(stats, sales, start, end).collect())
    assert got == want


def test_daily_views_add_up_to_last_total(spark):
    rows = [("v", "@a", "e", str(t), "0", "0", "0", "0", "1", f"2026-04-{d:02d}", "2026-04-01", datetime(2026, 5, 1))
            for d, t in [(1, 5), (3, 9), (3, 7), (7, 30), (9, 28)]]
    deltas = S.video_daily_deltas(S.stage_video_stats(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)))
    assert sum(r["daily_views"] for r in deltas.collect()) == 28
