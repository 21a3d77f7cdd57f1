"""Worked examples for labels, dates, amounts and handles."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from chanlytics.functions.channels import stats_handle
from chanlytics.functions.dates import with_business_date
from chanlytics.functions.labels import with_labels
from chanlytics.functions.numbers import with_order_numbers

LABELS = [
    ("Tiktok Ánh", "tiktok", "Ánh"),
    ("tik-tok: Bảo", "tiktok", "Bảo"),
    ("douyin_Bảo", "tiktok", "Bảo"),
    ("IGMai", "instagram", "Mai"),
    ("Reels Ánh", "instagram", "Ánh"),
    ("IG RIK", "instagram", "Quân Võ"),
    ("Igor", "instagram", "or"),
    ("Ánh tt ig", "tiktok", "Ánh tt ig"),
    ("Ánh ig tt", "instagram", "Ánh ig tt"),
    ("Tiktok", "tiktok", "Tiktok"),
    ("TT Tiktok Việt", "tiktok", "Tiktok Việt"),
    ("Instgaram Mai", "instagram", "Mai"),
    ("Tiktok Mai", "tiktok", "Mai"),
    ("shop_tt", "unknown", "shop_tt"),
    (None, "unknown", ""),
    (" TT\tÁnh ", "tiktok", "Ánh"),
    ("TT | Bảo", "tiktok", "Bảo"),
    ("tik tok Lan", "tiktok", "Lan"),
    ("Ánh", "unknown", "Ánh"),
]


def test_platform_and_channel_name(spark):
    df = spark.createDataFrame([(raw,) for raw, _, _ in LABELS], "raw string")
    got = {r["channel_raw"]: (r["platform"], r["channel_name"]) for r in with_labels(df, "raw").collect()}
    for raw, platform, name in LABELS:
        assert got[raw if raw is not None else ""] == (platform, name), raw


DATES = [
    ("1774978200000", date(2026, 4, 1)),
    ("1774978200", date(2026, 4, 1)),
    (" 1774978200000 ", date(2026, 4, 1)),
    ("05/04/2026", date(2026, 4, 5)),
    ("5/4/2026", date(2026, 4, 5)),
    ("05-04-2026", date(2026, 4, 5)),
    ("05.04.2026", date(2026, 4, 5)),
    ("2026-04-05", date(2026, 4, 5)),
    ("2026-04-05T23:30:00+07:00", date(2026, 4, 5)),
    ("05/04/2026 18:30", date(2026, 4, 6)),
    ("05/04/2026 16:59:59", date(2026, 4, 5)),
    ("31/02/2026", None),
    ("", None),
    (None, None),
    ("996624000000", None),
    ("12345", None),
    ("not a date", None),
]


def test_sale_dates(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(DATES)], "i int, raw string")
    got = {r["i"]: r["log_date"] for r in with_business_date(df, "raw").collect()}
    for i, (raw, expected) in enumerate(DATES):
        assert got[i] == expected, raw


AMOUNTS = [
    ("1500", 1500.0, False), ("1e3", 1000.0, False), ("1.500", 1.5, False), (" 42 ", 42.0, False),
    ("1,000", 0.0, True), ("1.500.000", 0.0, True), ("12d", 0.0, True), ("NaN", 0.0, True),
    ("abc", 0.0, True), (None, 0.0, False), ("", 0.0, False), ("1e999", 0.0, False), ("-5", -5.0, False),
]


def test_amounts(spark):
    df = spark.createDataFrame([(i, a, None, None) for i, (a, _, _) in enumerate(AMOUNTS)],
                               "i int, amount string, boxes string, routers string")
    got = {r["i"]: (r["revenue"], r["amount_zeroed"]) for r in with_order_numbers(df).collect()}
    for i, (raw, revenue, zeroed) in enumerate(AMOUNTS):
        assert got[i] == (revenue, zeroed), raw


@pytest.mark.parametrize("boxes,routers,expected", [("1.6", "1.6", 3), ("x", "2", 2), (None, None, 0), ("-1.5", "0", -1)])
def test_device_count(spark, boxes, routers, expected):
    df = spark.createDataFrame([("0", boxes, routers)], "amount string, boxes string, routers string")
    assert with_order_numbers(df).first()["device_count"] == expected


HANDLES = [
    ("https://www.tiktok.com/@Anh.Shop", "anh.shop"),
    ("@Anh.Shop", "anh.shop"),
    (" @anh.shop", "@anh.shop"),
    ("@https://tiktok.com/@x", "https://tiktok.com/@x"),
    ("Tiktok Bảo", "bao.tech"),
    ("bảo", "bao.tech"),
    ("http://www.tiktok.com/@anh.shop/", "anh.shop/"),
    ("HTTPS://www.tiktok.com/@x", "https://www.tiktok.com/@x"),
    (None, None),
]


def test_stats_handles(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(HANDLES)], "i int, raw string")
    got = {r["i"]: r["h"] for r in df.select("i", stats_handle(F.col("raw")).alias("h")).collect()}
    for i, (raw, expected) in enumerate(HANDLES):
        assert got[i] == expected, raw
