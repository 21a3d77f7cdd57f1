"""Envelope decoding, record deduplication and order normalisation on small payloads."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chanlytics import config
from chanlytics.plans import orders as O
from chanlytics.plans import pipeline as P
from chanlytics.sinks.store import TableStore
from chanlytics.sources.payloads import flatten_envelope, records_from_payloads, scan_payloads
from chanlytics.sources.tables import PAYLOAD_SCHEMA

RUN_TS = datetime(2026, 7, 1, 8, 0, 0)

# Invented sales responses; names and amounts are made up for the test.
BODY = {
    "sources": {
        "sg": [{"record_id": "r1", "fields": {"channel": "TT Ánh", "revenue": 100}}, 7],
        "global": [
            {"record_id": "r1", "fields": {"channel": "TT Ánh", "revenue": 999}},
            {"id": "r2", "channel": "IG Mai", "revenue": "50"},
            {"fields": {"channel": "TT Bảo", "revenue": 5, "Bill ID": "b1"}},
            {"fields": {"channel": "TT Bảo", "revenue": 5, "Bill ID": "b1"}},
            {"fields": {"channel": "TT Bảo", "revenue": 5, "Bill ID": "b2"}},
        ],
        "note": "not a list",
    }
}


def payloads(spark, rows):
    return spark.createDataFrame(
        [(i, feed, 0, status, body, datetime(2026, 7, 1)) for i, (feed, status, body) in enumerate(rows)],
        PAYLOAD_SCHEMA,
    )


def test_envelope_and_dedup(spark):
    df = payloads(spark, [("cloudphone", 200, json.dumps(BODY, ensure_ascii=False))])
    items = flatten_envelope(scan_payloads(df))
    assert items.count() == 6
    records = P.feed_records(df)
    assert records.count() == 5
    r1 = records.filter(F.col("record_id") == "r1").first()
    assert r1["fields"]["revenue"] == "100"
    load = P.sales_load(df, config.LoadSettings(run_ts=RUN_TS))
    orders = load.orders.collect()
    assert len(orders) == 4
    assert sum(r["revenue"] for r in orders) == 160
    assert {r["platform"] for r in orders} == {"tiktok", "instagram"}


def test_other_envelope_shapes(spark):
    bodies = [
        ("old", 200, json.dumps({"sources": [{"record_id": "a", "fields": {"Nguồn khách": "TT x"}}, None, "s"]})),
        ("old", 200, json.dumps({"code": 0})),
        ("old", 200, "not json"),
        ("old", 500, json.dumps({"sources": [{"record_id": "b", "fields": {}}]})),
        ("old", 200, json.dumps({"sources": {"vn": {"a": 1}, "global": [{"record_id": "", "id": 7, "fields": None}]}})),
    ]
    df = payloads(spark, bodies)
    items = flatten_envelope(scan_payloads(df)).orderBy("payload_no").collect()
    assert [(r["payload_no"], r["region"], r["region_rank"], r["item_index"]) for r in items] == [
        (0, None, 0, 0), (4, "global", 1, 0)
    ]
    recs = records_from_payloads(df).orderBy("payload_no").collect()
    assert recs[1]["record_id"] == "7" and recs[1]["fields"] == {}


def test_first_copy_wins_across_feeds_and_later_pages(spark):
    def body(rid, amount, label="TT Ánh"):
        return json.dumps({"sources": {"global": [{"record_id": rid, "fields": {"channel": label, "revenue": amount}}]}})

    df = payloads(spark, [
        ("cloudphone", 200, body("x", 1)),
        ("old", 200, body("x", 2)),
        ("cloudphone", 200, body("y", 3, "no tag")),
        ("cloudphone", 200, body("y", 4)),
    ])
    load = P.sales_load(df, config.LoadSettings(run_ts=RUN_TS))
    got = {r["lark_record_id"]: (r["revenue"], r["platform"]) for r in load.orders.collect()}
    # the old feed comes first; an unknown first copy still suppresses later copies
    assert got == {"x": (2.0, "tiktok"), "y": (3.0, "unknown")}
    assert O.known_orders(load.orders).count() == 1


def test_keyword_order_and_package_renames(spark):
    old = {"Tuần ttrong tháng": "Tuần 2", "Tháng": "Tháng 4/2026", "Nguồn khách": "TT Ánh", "Tổng tiền bán": 10}
    pkg = {"Nguồn khách": "IG Mai", "Số tiền": "7", "Ngày thanh toán": "05/04/2026", "Tuần": "Tuần 1"}
    df = payloads(spark, [
        ("old", 200, json.dumps({"sources": {"global": [{"record_id": "o1", "fields": old}]}})),
        ("package", 200, json.dumps({"sources": {"global": [{"record_id": "p1", "fields": pkg}]}})),
    ])
    load = P.sales_load(df, config.LoadSettings(run_ts=RUN_TS))
    fields = {r["record_id"]: r for r in load.fields.collect()}
    assert fields["o1"]["month"] == "Tuần 2"
    assert fields["p1"]["amount"] == "7" and fields["p1"]["sale_date"] == "05/04/2026"
    assert fields["p1"]["product_type"] == "Package"


def test_unusable_input_fails(spark):
    df = payloads(spark, [("old", 500, "{}")])
    with pytest.raises(O.UnusableInput):
        P.sales_load(df)


def test_ingest_publishes_and_keeps_empty_platform(spark, tmp_path):
    wh = TableStore(spark, str(tmp_path / "wh"))
    df = payloads(spark, [("cloudphone", 200, json.dumps(BODY, ensure_ascii=False))])
    settings = config.LoadSettings(run_ts=RUN_TS)
    first = P.ingest_orders(df, wh, settings).collect()
    assert len(first) == 4
    only_tiktok = payloads(spark, [("old", 200, json.dumps(
        {"sources": [{"record_id": "z", "fields": {"channel": "TT Lan", "revenue": 1}}]}))])
    P.ingest_orders(only_tiktok, wh, settings)
    assert wh.read("business_performance").count() == 1
    assert wh.read("instagram_performance").count() == 1
    again = P.ingest_orders(only_tiktok, wh, settings)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, P.published_orders(wh).collect()))
    audit = {(r["metric"], r["scope"]): r["value"] for r in wh.read("load_audit").collect()}
    assert audit[("rows", "known")] == audit[("rows", "tiktok")] + audit[("rows", "instagram")]
