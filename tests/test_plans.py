"""Physical plans stay JVM-side, avoid Cartesian products and shuffle the snapshots once."""

import os

import pytest

from chanlytics import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "daily_performance", "kpi_progress", "video_daily_deltas", "monthly_performance", "top_videos_monthly",
    "weekly_channel_engagement", "conflicting_snapshots", "normalize_orders", "unwrap_records",
])
def test_no_python_or_cartesian(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = plan_of(df)
    for node in BANNED:
        assert node not in plan, f"{name}: {node}"


def test_deltas_shuffle_snapshot_rows_once(spark, data_root):
    """Whole rows cross the network once; the per-day side is reduced before its shuffle."""
    df = jobs.video_daily_deltas(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning(video_id#") == 3
    assert "partial_max_by" in final


def test_scan_prunes_columns(spark, data_root):
    df = jobs.kpi_progress(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "view_count" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_month_close_types_snapshots_only_once(spark, data_root):
    """Both of its reports read the typed snapshots, not the landed ones again."""
    report = jobs.month_close_revisions(spark, os.path.join(data_root, "sf0.001"))
    assert not [path for path in report.inputFiles() if "video_snapshots" in path]
