"""Monthly revenue and lead targets from their landed responses.

Target records have no usable id: a record is only its fields.  Headers are
widened in first-seen order, and records equal in every header's value are one
row, kept at the position of their first copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlytics.operators.headers import header_order, unique_names, record_position

TARGET_COLUMNS = ["month_label", "channel_name", "target_revenue", "target_leads"]


def target_rows(records: DataFrame) -> DataFrame:
    """Distinct target records with ``_pos``, the position of each one's first copy."""
    headers = header_order(records, renames={}, feed_order=())
    # the named columns keep their spelling; other headers give way to them
    others = [h for h in headers if h not in TARGET_COLUMNS]
    names = dict(zip(others, unique_names(others, [*TARGET_COLUMNS, "_pos"])))
    headers += [h for h in TARGET_COLUMNS if h not in headers]
    cols = [F.col("fields").getItem(h).alias(names.get(h, h)) for h in headers]
    wide = records.select(record_position(()).alias("_pos"), *cols)
    return wide.groupBy(*[F.col(f"`{names.get(h, h)}`") for h in headers]).agg(F.min("_pos").alias("_pos"))


def ingest_targets(records: DataFrame) -> DataFrame:
    rows = target_rows(records)
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != "_pos"])


def preview_targets(records: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` distinct target records in input order, ranked 1..n."""
    first = target_rows(records).orderBy("_pos").limit(n)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy("_pos")).cast("int"))
    return ranked.select("rank", *TARGET_COLUMNS)


def duplicate_target_keys(targets: DataFrame) -> DataFrame:
    keyed = targets.filter(F.col("month_label").isNotNull() & F.col("channel_name").isNotNull())
    grouped = keyed.groupBy("month_label", "channel_name").agg(
        F.count(F.lit(1)).alias("target_rows"), F.count_distinct("target_revenue").alias("revenue_values")
    )
    return grouped.filter(F.col("target_rows") > 1)
