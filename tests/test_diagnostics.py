"""Sales diagnostics, audits and estimates checked against brute-force results."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from chanlytics import jobs
from tests import brute_force_ingest as B

DATASETS = ["sf0.01", "odd"]
RUN_TS = datetime(2026, 7, 1, 8, 0)


def payload_path(data_root, dataset):
    return os.path.join(data_root, dataset, "feed_payloads.parquet")


@pytest.mark.parametrize("dataset", DATASETS)
def test_repeated_record_ids(spark, data_root, dataset):
    recs = B.records(payload_path(data_root, dataset))
    groups = defaultdict(list)
    for r in recs:
        if r["record_id"] is not None:
            groups[r["record_id"]].append(r)
    want = {k: (len(v), len({r["feed"] for r in v}), len({tuple(sorted(r["fields"].items())) for r in v}))
            for k, v in groups.items() if len(v) > 1}
    got = {r["record_id"]: (r["copies"], r["feeds"], r["variants"])
           for r in jobs.repeated_record_ids(spark, os.path.join(data_root, dataset)).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_order_code_and_date_diagnostics(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    fields = B.extract(B.dedup_feed(B.records(payload_path(data_root, dataset))))
    codes = defaultdict(list)
    for f in fields:
        c = (f["order_code"] or "").strip()
        if c:
            codes[c].append(f)
    want = {c: (len(v), len({f["record_id"] for f in v if f["record_id"] is not None}), len({f["feed"] for f in v}))
            for c, v in codes.items() if len(v) > 1}
    got = {r["order_code"]: (r["records"], r["record_ids"], r["feeds"]) for r in jobs.repeated_order_codes(spark, d).collect()}
    assert got == want
    unparsed = Counter((f["feed"], f["sale_date"]) for f in fields if B.sale_date(f["sale_date"]) is None)
    got = {(r["feed"], r["sale_date"]): r["records"] for r in jobs.unparsed_sale_dates(spark, d).collect()}
    assert got == dict(unparsed)
    labels = {B.label(f["channel"]) for f in fields}
    assert {tuple(r) for r in jobs.label_channels(spark, d).collect()} == labels


@pytest.mark.parametrize("dataset", DATASETS)
def test_load_audit_and_usable_input(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    path = payload_path(data_root, dataset)
    recs = B.dedup_feed(B.records(path))
    fields = B.extract(recs)
    orders = B.orders(path, RUN_TS)
    failed = duckdb.sql(f"SELECT count(*) FROM '{path}' WHERE status <> 200").fetchall()[0][0]
    want = {("records", f): n for f, n in Counter(r["feed"] for r in recs).items()}
    want[("duplicates_removed", "all")] = len(recs) - len(orders)
    want[("unknown_dropped", "all")] = sum(1 for o in orders if o[4] == "unknown")
    want[("zeroed_amounts", "all")] = sum(
        1 for f in fields if f["amount"] is not None and f["amount"] != "" and not B.NUM.fullmatch(f["amount"].strip()))
    want[("failed_payloads", "all")] = failed
    for scope in ("tiktok", "instagram", "known"):
        rows = [o for o in orders if (o[4] == scope) or (scope == "known" and o[4] in ("tiktok", "instagram"))]
        want[("rows", scope)] = len(rows)
        want[("revenue", scope)] = sum(o[8] for o in rows)
    got = {(r["metric"], r["scope"]): r["value"] for r in jobs.load_audit(spark, d).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-6), k
    check = jobs.check_usable_input(spark, d).first().asDict()
    assert check["records"] == len(fields)
    assert check["feeds_with_records"] == len({f["feed"] for f in fields})
    assert check["null_channels"] == sum(1 for f in fields if f["channel"] is None)
    assert check["failed_payloads"] == failed
    assert check["usable"] is True
    known = Counter(o for o in orders if o[4] in ("tiktok", "instagram"))
    assert Counter(tuple(r) for r in jobs.ingest_orders(spark, d).collect()) == known


@pytest.mark.parametrize("dataset", DATASETS)
def test_estimates_within_bounds(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    exact = {
        (r["channel_key"], r["month_start"]): r["n"]
        for r in jobs.stage_video_stats(spark, d)
        .where("channel_key IS NOT NULL AND log_date IS NOT NULL")
        .selectExpr("channel_key", "trunc(log_date, 'month') AS month_start", "video_id")
        .groupBy("channel_key", "month_start").agg(F.count_distinct("video_id").alias("n")).collect()
    }
    est = {(r["channel_key"], r["month_start"]): r["active_videos"] for r in jobs.approx_monthly_active_videos(spark, d).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        assert abs(est[k] - n) <= 0.15 * n
    deltas = jobs.video_daily_deltas(spark, d).where(
        "channel_key IS NOT NULL AND log_date IS NOT NULL AND daily_views IS NOT NULL").selectExpr(
        "channel_key", "trunc(log_date, 'month') AS m", "daily_views").collect()
    groups = defaultdict(list)
    for r in deltas:
        groups[(r["channel_key"], r["m"])].append(r["daily_views"])
    for r in jobs.approx_view_gain_percentiles(spark, d).collect():
        values = sorted(groups[(r["channel_key"], r["month_start"])])
        assert r["rows"] == len(values)
        slack = max(1, int(0.01 * len(values)))
        for q, got in ((0.5, r["p50_views"]), (0.9, r["p90_views"])):
            target = math.ceil(q * len(values))
            window = values[max(0, target - 1 - slack): target + slack]
            assert got in window
