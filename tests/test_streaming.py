"""Streams end equal to the batch jobs, over several batches and across restarts."""

import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq

from chanlytics import config, jobs
from chanlytics.plans import pipeline as P
from chanlytics.plans import reports as R
from chanlytics.plans import snapshots as S
from chanlytics.sinks.store import TableStore
from chanlytics.sinks.tables import Warehouse
from chanlytics.sources.tables import read_feed_payloads, read_video_snapshots
from chanlytics.streaming.orders import ingest_orders_stream, payload_stream
from chanlytics.streaming.snapshots import daily_report_stream, snapshot_stream, stage_snapshots_stream


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def land_in_parts(src, landing, name, mask_fn):
    """Split a table into two landed files: rows matching the mask land second."""
    table = pq.read_table(src)
    late = mask_fn(table)
    pq.write_table(table.filter(pc.invert(late)), os.path.join(landing, f"{name}-1.parquet"))
    pq.write_table(table.filter(late), os.path.join(landing, f"{name}-2.parquet"))


def test_snapshot_stream_equals_batch_and_survives_restart(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    land_in_parts(os.path.join(data, "video_snapshots.parquet"), str(landing), "video_snapshots",
                  lambda t: pc.greater(t["scraped_at"], pc.min(t["scraped_at"]).as_py().replace(month=12)))
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for _ in range(2):
        stage_snapshots_stream(snapshot_stream(spark, str(landing)), target, ckpt).awaitTermination()
    got = rows(spark.read.parquet(target))
    want = rows(S.stage_video_stats(read_video_snapshots(spark, data), keep_scraped_at=True))
    assert got == want


def test_daily_report_stream_revises_days(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    # rows for odd days of the month land late, after later days were reported
    land_in_parts(os.path.join(data, "video_snapshots.parquet"), str(landing), "video_snapshots",
                  lambda t: pc.fill_null(pc.ends_with(t["log_date"], "5"), False))
    empty = spark.createDataFrame([], "platform string, channel_key string, revenue double, lead_count int, "
                                      "orders int, device_count int, log_date date")
    wh = Warehouse(spark, "t_stream_daily", str(tmp_path / "wh"))
    for _ in range(2):
        daily_report_stream(snapshot_stream(spark, str(landing)), empty, wh, str(tmp_path / "ckpt")).awaitTermination()
    stats = S.stage_video_stats(read_video_snapshots(spark, data))
    want = rows(R.daily_performance(S.video_daily_deltas(stats), empty))
    assert rows(wh.read("daily_performance").select(*R.DAILY_COLUMNS)) == want


def test_order_stream_equals_full_reload(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.01")
    landing = tmp_path / "landing"
    landing.mkdir()
    # the old feed, first in position order, lands last
    land_in_parts(os.path.join(data, "feed_payloads.parquet"), str(landing), "feed_payloads",
                  lambda t: pc.equal(t["feed"], "old"))
    settings = config.LoadSettings()
    wh = TableStore(spark, str(tmp_path / "wh"))
    ingest_orders_stream(payload_stream(spark, str(landing)), wh, str(tmp_path / "ckpt"), settings).awaitTermination()
    got = rows(P.published_orders(wh))
    batch_wh = TableStore(spark, str(tmp_path / "wh2"))
    want = rows(P.ingest_orders(read_feed_payloads(spark, data), batch_wh, settings))
    assert got == want


def test_order_stream_waits_for_usable_input(spark, data_root, tmp_path):
    import pyarrow as pa

    data = os.path.join(data_root, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(os.path.join(data, "feed_payloads.parquet"))
    # the first landed file holds only failed answers (statuses made up for the test)
    first = table.slice(0, 1)
    failed = first.set_column(first.schema.get_field_index("status"), "status", pa.array([500], pa.int32()))
    pq.write_table(failed, os.path.join(str(landing), "feed_payloads-0.parquet"))
    pq.write_table(table, os.path.join(str(landing), "feed_payloads-1.parquet"))
    wh = TableStore(spark, str(tmp_path / "wh"))
    ingest_orders_stream(payload_stream(spark, str(landing)), wh, str(tmp_path / "ckpt")).awaitTermination()
    batch_wh = TableStore(spark, str(tmp_path / "wh2"))
    assert rows(P.published_orders(wh)) == rows(P.ingest_orders(read_feed_payloads(spark, data), batch_wh))


def test_order_stream_moves_records_between_platforms(spark, tmp_path):
    """Made-up responses land one by one; each run goes on where the last one stopped."""
    import json
    from datetime import datetime

    from chanlytics.sources.tables import PAYLOAD_SCHEMA

    landing = tmp_path / "landing"
    landing.mkdir()
    store = TableStore(spark, str(tmp_path / "store"))

    def land(number, feed, status, *items):
        body = json.dumps({"sources": {"sg": list(items)}}, ensure_ascii=False)
        row = (number, feed, 0, status, body, datetime(2026, 7, 1))
        spark.createDataFrame([row], PAYLOAD_SCHEMA).coalesce(1).write.parquet(str(landing / f"feed_payloads-{number}.parquet"))

    def sale(record_id, channel, **cells):
        return {"record_id": record_id, "fields": {"channel": channel, "revenue": 5, **cells}}

    landed = str(landing / "feed_payloads-*.parquet")
    steps = [
        (9, "cloudphone", 500, sale("r0", "TT Lan")),  # a failed response alone publishes nothing
        (8, "cloudphone", 200, sale("r1", "TT Lan"), sale(None, "IG Mai"), sale(None, "IG Mai")),
        (7, "old", 200, sale("r1", "IG Lan")),  # TikTok loses its only record
        (6, "package", 200, sale("r1", "TT Lan"), sale("r2", "Lan"), sale(None, "IG Mai")),
        (5, "old", 200, sale("r2", "TT Hoa", month="T1/2026"), {"record_id": "r3", "fields": {"Tháng": "T2/2026", "month": "x", "channel": "TT Bo"}}),
        (4, "old", 200, {"record_id": "r4", "fields": {"month": "T3/2026", "Tháng": "y", "channel": "TT Bo"}}),
    ]
    for step, row in enumerate(steps):
        land(*row)
        source = spark.readStream.schema(PAYLOAD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(landing / "feed_payloads-*.parquet"))
        ingest_orders_stream(source, store, str(tmp_path / "ckpt")).awaitTermination()
        if step == 0:
            assert not store.exists(P.TIKTOK_TABLE)
            continue
        load = P.sales_load(spark.read.schema(PAYLOAD_SCHEMA).parquet(landed))
        assert rows(P.published_orders(store)) == rows(load.known)
        assert rows(store.read(P.TIKTOK_TABLE).select(load.known.columns)) == rows(load.tiktok)


def land_in_files(data, landing, name, files=3):
    table = pq.read_table(os.path.join(data, f"{name}.parquet"))
    step = -(-table.num_rows // files)
    folder = os.path.join(landing, f"{name}.parquet")
    os.makedirs(folder)
    for number in range(files):
        pq.write_table(table.slice(number * step, step), os.path.join(folder, f"part-{number}.parquet"))


def batches_run(checkpoint):
    return [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()]


def folder_of(df, levels):
    path = df.inputFiles()[0].removeprefix("file://")
    for _ in range(levels):
        path = os.path.dirname(path)
    return path


def test_daily_report_job_takes_all_landed_files_at_once(spark, data_root, tmp_path):
    for name in ("video_snapshots", "feed_payloads"):
        land_in_files(os.path.join(data_root, "sf0.001"), str(tmp_path), name)
    report = jobs.stream_daily_performance(spark, str(tmp_path))
    assert rows(report) == rows(jobs.daily_performance(spark, str(tmp_path)).select(report.columns))
    assert len(batches_run(os.path.join(folder_of(report, 3), "_checkpoint"))) == 1


def test_order_job_takes_all_landed_files_at_once(spark, data_root, tmp_path):
    land_in_files(os.path.join(data_root, "sf0.001"), str(tmp_path), "feed_payloads")
    orders = jobs.stream_ingest_orders(spark, str(tmp_path), str(tmp_path / "tables"))
    assert rows(orders) == rows(jobs.ingest_orders(spark, str(tmp_path)))
    assert len(batches_run(str(tmp_path / "tables" / "_checkpoint"))) == 1


def test_snapshot_job_takes_all_landed_files_at_once(spark, data_root, tmp_path):
    land_in_files(os.path.join(data_root, "sf0.001"), str(tmp_path), "video_snapshots")
    table = jobs.stream_stage_video_stats(spark, str(tmp_path))
    assert rows(table) == rows(jobs._stats(spark, str(tmp_path), keep_scraped_at=True))
    assert len(batches_run(os.path.join(folder_of(table, 2), "checkpoint"))) == 1
