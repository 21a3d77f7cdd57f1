"""Rules for unusual input: dates out of range, malformed dates, headers that differ in case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chanlytics.functions.dates import with_business_date
from chanlytics.operators.headers import unique_names
from chanlytics.plans import reports as R
from chanlytics.plans import snapshots as S


@pytest.mark.parametrize("text", ["2026", "2026-04", "2026-04-05 garbage", "2026-02-30"])
def test_malformed_snapshot_dates_fail(spark, text):
    df = spark.createDataFrame([(text,)], "log_date string").select(S.strict_cast(F.col("log_date"), "date", "log_date"))
    with pytest.raises(Exception, match="malformed log_date"):
        df.collect()


def test_whole_dates_and_nulls_pass(spark):
    df = spark.createDataFrame([("2026-04-05",), (None,)], "log_date string")
    rows = df.select(S.strict_cast(F.col("log_date"), "date", "log_date").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2026, 4, 5), None]


def test_names_that_differ_in_case_get_numbers():
    assert unique_names(["A", "a", "record_id", "b"], ["record_id"]) == ["A", "a (2)", "record_id (2)", "b"]


def test_editor_weekly_output_counts_a_video_once(spark):
    day = dt.date(2026, 4, 8)  # a Wednesday
    rows = [("v1", "x", "An", day), ("v1", "y", "An", day), ("v2", "x", "An", day), ("v3", "x", None, day), ("v4", "x", "An", None)]
    stats = spark.createDataFrame(rows, "video_id string, channel_key string, editor_name string, published_date date")
    found = {(r.editor_name, r.week_start, r.videos, r.target_videos) for r in R.editor_weekly_output(stats).collect()}
    monday = dt.date(2026, 4, 6)
    assert found == {("An", monday, 2, 4), (None, monday, 1, 4)}


def test_sale_dates_beyond_the_supported_range_are_null(spark):
    texts = ["2300-01-01", "01/01/2300", "2262-04-01", "05/04/2026"]
    df = with_business_date(spark.createDataFrame([(t,) for t in texts], "raw string"), "raw")
    assert {r.raw: r.log_date for r in df.collect()} == {
        "2300-01-01": None, "01/01/2300": None, "2262-04-01": dt.date(2262, 4, 1), "05/04/2026": dt.date(2026, 4, 5),
    }
