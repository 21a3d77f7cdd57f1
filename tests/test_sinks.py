"""Table evolution, in-place reloads and snapshot merges."""

import os

import pytest
from datetime import date, datetime

from chanlytics.plans import pipeline as P
from chanlytics.plans import snapshots as S
from chanlytics.plans.snapshot_table import merge_snapshots, snapshot_table
from chanlytics.sinks.store import TableStore
from chanlytics.sinks.tables import Warehouse, replace_rows
from chanlytics.sources.tables import LEGACY_ORDER_SCHEMA, ORDER_COLUMNS, read_video_snapshots


def test_evolve_is_idempotent_and_defaults_old_rows(spark, tmp_path):
    wh = Warehouse(spark, "t_evolve", str(tmp_path / "wh"))
    legacy = spark.createDataFrame([("Ánh ", date(2026, 1, 2), 5.0, datetime(2026, 6, 30, 20)),
                                    ("Ánh ", date(2026, 1, 2), 5.0, datetime(2026, 6, 30, 20))], LEGACY_ORDER_SCHEMA)
    wh.create_from(P.TIKTOK_TABLE, legacy)
    P.ensure_order_tables(wh)
    first = sorted(map(tuple, wh.read(P.TIKTOK_TABLE).select(*ORDER_COLUMNS).collect()))
    P.ensure_order_tables(wh)
    assert sorted(map(tuple, wh.read(P.TIKTOK_TABLE).select(*ORDER_COLUMNS).collect())) == first
    row = wh.read(P.TIKTOK_TABLE).first()
    assert row["device_count"] == 0 and row["order_count"] == 1 and row["platform"] is None
    assert len(first) == 2
    assert wh.read(P.INSTAGRAM_TABLE).count() == 0
    assert set(wh.read(P.INSTAGRAM_TABLE).columns) == set(ORDER_COLUMNS)


def test_replace_rows_skips_empty_and_keeps_definition(spark, tmp_path):
    wh = Warehouse(spark, "t_replace", str(tmp_path / "wh"))
    wh.create_from("t", spark.createDataFrame([(1, "a")], "id int, v string"))
    assert replace_rows(wh, "t", spark.createDataFrame([], "id int, v string")) is False
    assert wh.read("t").count() == 1
    assert replace_rows(wh, "t", spark.createDataFrame([("b", 2), ("c", 3)], "v string, id int")) is True
    assert sorted(map(tuple, wh.read("t").collect())) == [(2, "b"), (3, "c")]


def test_snapshot_merge_any_batches_and_replay(spark, data_root, tmp_path):
    stats = S.stage_video_stats(read_video_snapshots(spark, os.path.join(data_root, "sf0.001")), keep_scraped_at=True)
    whole = Warehouse(spark, "t_merge_whole", str(tmp_path / "a"))
    snapshot_table(whole)
    merge_snapshots(whole, stats)
    parts = Warehouse(spark, "t_merge_parts", str(tmp_path / "b"))
    snapshot_table(parts)
    late = stats.filter("scraped_at >= '2026-01-01'")
    early = stats.filter("scraped_at < '2026-01-01'")
    for batch in (late, early, late):
        merge_snapshots(parts, batch)
    cols = whole.read("daily_snapshots").columns
    a = sorted(map(tuple, whole.read("daily_snapshots").select(*cols).collect()), key=repr)
    b = sorted(map(tuple, parts.read("daily_snapshots").select(*cols).collect()), key=repr)
    assert a == b
    assert len(a) == stats.filter("log_date IS NOT NULL").select("video_id", "log_date").distinct().count()


def test_refresh_then_backfill_keeps_other_days(spark, data_root, tmp_path):
    from datetime import date

    from chanlytics.plans import reports as R
    from chanlytics.sources.tables import read_feed_payloads, read_target_payloads

    data = os.path.join(data_root, "sf0.001")
    wh = TableStore(spark, str(tmp_path / "wh"))
    snaps = read_video_snapshots(spark, data)
    full = P.refresh_reports(read_feed_payloads(spark, data), read_target_payloads(spark, data), snaps, wh)
    before = sorted(map(tuple, full.collect()), key=repr)
    again = P.refresh_reports(read_feed_payloads(spark, data), read_target_payloads(spark, data), snaps, wh)
    assert sorted(map(tuple, again.collect()), key=repr) == before
    sales = R.stage_sales(wh.read(P.TIKTOK_TABLE), wh.read(P.INSTAGRAM_TABLE))
    P.backfill_daily_report(wh, S.stage_video_stats(snaps), sales, date(2026, 3, 1), date(2026, 3, 31))
    after = sorted(map(tuple, wh.read(P.DAILY_REPORT).select(*R.DAILY_COLUMNS).collect()), key=repr)
    assert after == before


def test_refresh_that_fails_anywhere_changes_no_table(spark, data_root, tmp_path, monkeypatch):
    from chanlytics.sinks.store import Release
    from chanlytics.sources.tables import read_feed_payloads, read_target_payloads

    data = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    inputs = read_feed_payloads(spark, data), read_target_payloads(spark, data), read_video_snapshots(spark, data)
    P.refresh_reports(*inputs, store)
    before = store.latest()
    orders = store.read(P.TIKTOK_TABLE).count()
    write, write_parts, left = Release.write, Release.write_parts, [0]

    def failing(original):
        def run(self, *args, **kwargs):
            left[0] -= 1
            if left[0] < 0:
                raise RuntimeError("disk full")
            return original(self, *args, **kwargs)

        return run

    monkeypatch.setattr(Release, "write", failing(write))
    monkeypatch.setattr(Release, "write_parts", failing(write_parts))
    for writes in (1, 4, 8):
        left[0] = writes
        with pytest.raises(RuntimeError, match="disk full"):
            P.refresh_reports(*inputs, store)
        assert store.latest() == before and store.read(P.TIKTOK_TABLE).count() == orders
