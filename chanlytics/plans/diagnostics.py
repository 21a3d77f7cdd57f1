"""Data-quality reports over landed sales responses and loaded orders.

Each report is a grouped aggregate over a whole table; groups are reduced on
the map side before the shuffle, so a hot key (one label, one record id, one
page) never has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.functions.dates import month_label, with_business_date
from chanlytics.functions.labels import with_labels
from chanlytics.functions.numbers import finite_number
from chanlytics.functions.text import strip_unicode
from chanlytics.plans.orders import RECORD_KEY, clean_month_label


def repeated_record_ids(records: DataFrame) -> DataFrame:
    """Record ids seen more than once, with copies, feeds and distinct contents.

    Contents compare as maps, whatever the key order: entries are sorted first.
    Only a digest of the contents travels.
    """
    keyed = records.filter(F.col("record_id").isNotNull()).select(
        "record_id", "feed", F.sha2(F.to_json(F.array_sort(F.map_entries("fields"))), 256).alias("_content")
    )
    grouped = keyed.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("feed").cast("int").alias("feeds"),
        F.count_distinct("_content").alias("variants"),
    )
    return grouped.filter(F.col("copies") > 1)


def repeated_order_codes(order_fields: DataFrame) -> DataFrame:
    """Order codes carried by more than one record (never merged by the load)."""
    coded = order_fields.select(strip_unicode(F.col("order_code")).alias("order_code"), "record_id", "feed").filter(
        F.col("order_code").isNotNull() & (F.col("order_code") != "")
    )
    grouped = coded.groupBy("order_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("record_id").alias("record_ids"),
        F.count_distinct("feed").cast("int").alias("feeds"),
    )
    return grouped.filter(F.col("records") > 1)


def channel_label_counts(orders: DataFrame) -> DataFrame:
    """Orders and revenue per raw channel label, with its platform and clean name."""
    return orders.groupBy("channel_raw").agg(
        F.min("platform").alias("platform"),
        F.min("channel_name").alias("channel_name"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def unknown_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("platform") == "unknown")


def unknown_channel_quarantine(orders: DataFrame) -> DataFrame:
    """Per raw label, the orders whose platform could not be told."""
    return unknown_orders(orders).groupBy("channel_raw").agg(
        F.min("channel_name").alias("channel_name"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
    )


def unparsed_sale_dates(order_fields: DataFrame) -> DataFrame:
    """Raw sale-date values that could not be read, per feed."""
    parsed = with_business_date(order_fields.select("feed", "sale_date"), "sale_date")
    return parsed.filter(F.col("log_date").isNull()).groupBy("feed", "sale_date").agg(
        F.count(F.lit(1)).alias("records")
    )


def failed_pages(payloads: DataFrame) -> DataFrame:
    """Pages whose request failed at least once, and whether a later answer recovered them."""
    failed = F.col("status") != 200
    grouped = payloads.groupBy("feed", "page_no").agg(
        F.count_if(failed).cast("int").alias("failures"),
        F.min(F.when(failed, F.col("payload_no"))).alias("_first_failure"),
        F.max(F.when(F.col("status") == 200, F.col("payload_no"))).alias("_last_ok"),
        F.max_by("status", "payload_no").alias("last_status"),
    )
    return grouped.filter(F.col("failures") > 0).select(
        "feed", "page_no", "failures",
        F.coalesce(F.col("_last_ok") > F.col("_first_failure"), F.lit(False)).alias("recovered"),
        "last_status",
    )


def faulty_orders(order_fields: DataFrame) -> DataFrame:
    """Every sales record with something to correct at the source, and all that is wrong with it.

    Faults are an unreadable or missing ``amount``, an unreadable ``date``, a
    ``month`` label that is not the month of the date, an ``order_code`` that other
    records carry too, and a channel label that names no ``platform``.
    """
    code = strip_unicode(F.col("order_code"))
    read = with_labels(with_business_date(order_fields.withColumn("_code", code), "sale_date"), "channel")
    repeated = repeated_order_codes(order_fields).select(F.col("order_code").alias("_code"), F.lit(True).alias("_repeated"))
    label = strip_unicode(clean_month_label(F.col("month")))
    rules = {
        "amount": finite_number(F.col("amount")).isNull(),
        "date": F.col("log_date").isNull(),
        "month": F.col("log_date").isNotNull() & (label != month_label(F.col("log_date"))),
        "order_code": F.col("_repeated"),
        "platform": F.col("platform") == "unknown",
    }
    faults = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in rules.items()]))
    found = read.join(repeated, "_code", "left").select(*RECORD_KEY, "feed", "record_id", faults.alias("faults"))
    return found.filter(F.size("faults") > 0)
