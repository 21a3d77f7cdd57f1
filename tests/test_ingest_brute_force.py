"""The Spark ingest queries against the brute-force reference on whole tables."""

import os
from collections import Counter
from datetime import datetime

import pytest

from chanlytics import jobs
from tests import brute_force_ingest as B

DATASETS = ["sf0.01", "odd"]


def spark_rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("dataset", DATASETS)
def test_records_and_dedup(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    path = os.path.join(d, "feed_payloads.parquet")
    want = Counter((r["feed"], r["payload_no"], r["region_rank"], r["item_index"], r["record_id"],
                    tuple(sorted(r["fields"].items(), key=lambda kv: kv[0]))) for r in B.dedup_feed(B.records(path)))
    got = Counter((r["feed"], r["payload_no"], r["region_rank"], r["item_index"], r["record_id"],
                   tuple(sorted(r["fields"].items(), key=lambda kv: kv[0]))) for r in jobs.dedup_feed_records(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_order_fields(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    cols = ["feed", "payload_no", "region_rank", "item_index", "record_id", "product_type", "channel", "amount",
            "boxes", "routers", "sale_date", "week", "month", "order_code"]
    want = Counter(tuple(r[c] for c in cols) for r in B.extract(B.dedup_feed(B.records(os.path.join(d, "feed_payloads.parquet")))))
    got = spark_rows(jobs.extract_order_fields(spark, d), cols)
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_normalized_orders(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    want = Counter(B.orders(os.path.join(d, "feed_payloads.parquet"), datetime(2026, 7, 1, 8, 0)))
    df = jobs.normalize_orders(spark, d)
    got = spark_rows(df, df.columns)
    assert (got - want, want - got) == (Counter(), Counter())
