"""Reports over orders and targets against reference SQL fed with brute-force loads."""

import os
from datetime import datetime

import pyarrow as pa
import pytest

from chanlytics import jobs
from chanlytics.oracle import report_sql
from tests import brute_force_ingest as B
from tests.oracle_compare import diff, duck, rows_of_duck, rows_of_spark

ORDER_SCHEMA = pa.schema([
    ("product_type", pa.string()), ("lark_record_id", pa.string()), ("channel_raw", pa.string()),
    ("channel_name", pa.string()), ("platform", pa.string()), ("week_label", pa.string()),
    ("month_label", pa.string()), ("log_date", pa.date32()), ("revenue", pa.float64()),
    ("device_count", pa.int32()), ("order_count", pa.int32()), ("created_at", pa.timestamp("us")),
])

DATASETS = ["sf0.01", "odd"]
_CACHE = {}


def oracle_db(data_dir):
    if data_dir not in _CACHE:
        con = duck(data_dir)
        orders = B.orders(os.path.join(data_dir, "feed_payloads.parquet"), datetime(2026, 7, 1, 8, 0))
        con.register("orders_arrow", pa.Table.from_pylist(
            [dict(zip(ORDER_SCHEMA.names, r)) for r in orders], schema=ORDER_SCHEMA))
        con.execute("CREATE TABLE orders AS SELECT * FROM orders_arrow")
        headers, rows = B.targets(os.path.join(data_dir, "target_payloads.parquet"))
        con.register("targets_arrow", pa.Table.from_pylist(
            [dict(zip(headers, r)) for r in rows], schema=pa.schema([(h, pa.string()) for h in headers])))
        con.execute("CREATE TABLE targets AS SELECT * FROM targets_arrow")
        _CACHE[data_dir] = con
    return _CACHE[data_dir]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(report_sql()))
def test_report_matches_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    df = getattr(jobs, name)(spark, data_dir)
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(oracle_db(data_dir), report_sql()[name], columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"spark-only {only_spark}\nsql-only {only_sql}"


@pytest.mark.parametrize("dataset", DATASETS)
def test_ingest_targets(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    headers, rows = B.targets(os.path.join(data_dir, "target_payloads.parquet"))
    df = jobs.ingest_targets(spark, data_dir)
    assert df.columns == headers
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(rows, key=repr)
    preview = jobs.preview_targets(spark, data_dir).orderBy("rank").collect()
    idx = [headers.index(c) for c in ("month_label", "channel_name", "target_revenue", "target_leads")]
    assert [tuple(r)[1:] for r in preview] == [tuple(row[i] for i in idx) for row in rows[:3]]
