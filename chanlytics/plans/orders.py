"""Sales records to typed orders.

Pipeline: records (deduplicated within each feed) -> eight raw order fields
picked by header keyword -> labels, business dates, amounts -> orders
deduplicated by record id (first by position across feeds) or, for records
without an id, by whole row including the order code.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlytics import config
from chanlytics.functions.dates import with_business_date
from chanlytics.functions.labels import with_labels
from chanlytics.functions.numbers import with_order_numbers
from chanlytics.functions.text import strip_unicode
from chanlytics.operators.dedup import keep_first
from chanlytics.operators.headers import cell, header_order, record_position

RECORD_KEY = ["payload_no", "region_rank", "item_index"]
ORDER_FIELDS = [name for name, _ in config.ORDER_FIELD_KEYWORDS]
ORDER_COLUMNS = [
    "product_type", "lark_record_id", "channel_raw", "channel_name", "platform", "week_label",
    "month_label", "log_date", "revenue", "device_count", "order_count", "created_at",
]
KNOWN_PLATFORMS = ("tiktok", "instagram")


class UnusableInput(RuntimeError):
    """The landed feeds cannot support a reload (no records, or no channel field)."""


def dedup_feed_records(records: DataFrame, feed_order=config.FEED_ORDER) -> DataFrame:
    """Within each feed, the first copy of every record id; id-less records all pass."""
    pos = F.struct(*[F.col(c) for c in RECORD_KEY])
    return keep_first(records, ["feed", "record_id"], pos)


def product_type(feed: Column, types=config.PRODUCT_TYPES) -> Column:
    out = None
    for name, label in types.items():
        out = (F.when if out is None else out.when)(feed == name, F.lit(label))
    return out.otherwise(F.lit(config.UNKNOWN_PRODUCT))


def field_headers(headers: list[str], keywords=config.ORDER_FIELD_KEYWORDS) -> dict[str, list[str]]:
    """For each order field, the headers whose lowercase form contains one of its keywords."""
    return {
        name: [h for h in headers if any(k in h.lower() for k in kws)]
        for name, kws in keywords
    }


def extract_order_fields(records: DataFrame, headers: list[str] | None = None,
                         feed_order=config.FEED_ORDER) -> DataFrame:
    """Raw text of the eight order fields per record.

    A field's value is the first of its matching headers, in first-seen header
    order, whose cell is neither NULL nor ''.  Package headers are renamed first
    so all feeds line up.
    """
    if headers is None:
        headers = header_order(records, feed_order=feed_order)
    matches = field_headers(headers)
    used = [h for h in headers if any(h in hs for hs in matches.values())]
    feed, fields = F.col("feed"), F.col("fields")
    # Stage 1: each used header's cell once; stage 2: first non-empty per field.
    cells = records.select(
        "feed", *RECORD_KEY, "record_id",
        *[cell(feed, fields, h).alias(f"_cell{i}") for i, h in enumerate(used)],
    )
    picked = []
    for name in ORDER_FIELDS:
        refs = [F.col(f"_cell{used.index(h)}") for h in matches[name]]
        options = [F.when(r != "", r) for r in refs]
        if not options:
            value = F.lit(None).cast("string")
        elif len(options) == 1:
            value = options[0]
        else:
            value = F.coalesce(*options)
        picked.append(value.alias(name))
    return cells.select(
        "feed", *RECORD_KEY, "record_id", product_type(F.col("feed")).alias("product_type"), *picked
    )


def label_channels(order_fields: DataFrame) -> DataFrame:
    """Platform and clean channel name of every distinct raw channel label."""
    labels = order_fields.select(F.coalesce(F.col("channel"), F.lit("")).alias("_raw")).distinct()
    return with_labels(labels, "_raw").select("channel_raw", "platform", "channel_name")


def parse_sale_dates(order_fields: DataFrame) -> DataFrame:
    return with_business_date(order_fields.select(*RECORD_KEY, "sale_date"), "sale_date")


def coerce_order_numbers(order_fields: DataFrame) -> DataFrame:
    return with_order_numbers(order_fields.select(*RECORD_KEY, "amount", "boxes", "routers")).select(
        *RECORD_KEY, "revenue", "device_count", "amount_zeroed"
    )


def usable_input_stats(order_fields: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row deciding whether a load may proceed."""
    failed = payloads.agg(F.count_if(F.col("status") != 200).alias("failed_payloads")).first()[0]
    stats = order_fields.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("feed").cast("int").alias("feeds_with_records"),
        F.count_if(F.col("channel").isNull()).alias("null_channels"),
        F.count_if(F.col("channel") == "").alias("empty_channels"),
    )
    return stats.select(
        "records",
        "feeds_with_records",
        "null_channels",
        "empty_channels",
        F.lit(failed).cast("bigint").alias("failed_payloads"),
        (
            (F.col("records") > 0)
            & (F.col("null_channels") < F.col("records"))
            & (F.col("empty_channels") < F.col("records"))
        ).alias("usable"),
    )


def check_usable(stats: dict) -> None:
    """Raise unless some record arrived and the channel field is not wholly NULL or ''."""
    records = stats["records"]
    if not (records > 0 and stats["null_channels"] < records and stats["empty_channels"] < records):
        raise UnusableInput(
            f"unusable sales input: records={records}, null_channels={stats['null_channels']}, "
            f"empty_channels={stats['empty_channels']}"
        )


def assert_usable(order_fields: DataFrame, payloads: DataFrame) -> None:
    check_usable(usable_input_stats(order_fields, payloads).first().asDict())


def _timestamp_ntz(ts: datetime) -> Column:
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def clean_month_label(raw: Column) -> Column:
    return F.replace(F.coalesce(raw, F.lit("")), F.lit("Tháng "), F.lit("T"))


def typed_orders(order_fields: DataFrame, run_ts: datetime, feed_order=config.FEED_ORDER) -> DataFrame:
    """Every record as an order row, before cross-feed deduplication.

    Carries ``_pos`` (input position) and ``_order_code`` (stripped code) for
    the deduplication step.
    """
    base = order_fields.select(
        "product_type",
        F.col("record_id").alias("lark_record_id"),
        "channel", "sale_date", "amount", "boxes", "routers",
        F.coalesce(F.col("week"), F.lit("")).alias("week_label"),
        clean_month_label(F.col("month")).alias("month_label"),
        F.coalesce(strip_unicode(F.col("order_code")), F.lit("")).alias("_order_code"),
        record_position(feed_order).alias("_pos"),
    )
    typed = with_order_numbers(with_business_date(with_labels(base, "channel"), "sale_date"))
    return typed.select(
        "product_type", "lark_record_id", "channel_raw", "channel_name", "platform", "week_label",
        "month_label", "log_date", "revenue", "device_count",
        F.lit(1).alias("order_count"),
        _timestamp_ntz(run_ts).alias("created_at"),
        "_order_code", "_pos",
    )


def dedup_orders(rows: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """First row per record id by position across feeds; id-less rows dedupe on content."""
    content = F.struct(*ORDER_COLUMNS, "_order_code")
    key = F.when(F.col("lark_record_id").isNull(), content).alias("_content")
    first = rows.groupBy("lark_record_id", key).agg(F.min_by(F.struct(*columns), "_pos").alias("_row"))
    return first.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def normalize_orders(order_fields: DataFrame, payloads: DataFrame, run_ts: datetime,
                     feed_order=config.FEED_ORDER, check: bool = True) -> DataFrame:
    """Typed, deduplicated orders of all platforms, ``unknown`` included."""
    if check:
        assert_usable(order_fields, payloads)
    return dedup_orders(typed_orders(order_fields, run_ts, feed_order))


def known_orders(orders: DataFrame) -> DataFrame:
    """Orders attributed to a platform; dropped after dedup so an unknown first copy still wins."""
    return orders.filter(F.col("platform").isin(*KNOWN_PLATFORMS))


def check_split(counts: dict) -> None:
    """Raise unless the TikTok and Instagram counts add up to the known-platform count."""
    if counts["tiktok"] + counts["instagram"] != counts["known"]:
        raise RuntimeError(f"platform split does not add up: {counts}")


def load_audit(feed_records: DataFrame, orders: DataFrame, numbers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Figures of one load as (metric, scope, value) rows, computed in one Spark job.

    Each figure is a small aggregate; differences such as duplicates removed are
    formed by summing signed parts, so nothing is brought to the driver.
    """

    def fig(df: DataFrame, metric: str, scope, value: Column) -> DataFrame:
        scope_col = F.lit(scope) if isinstance(scope, str) else scope
        return df.select(
            F.lit(metric).alias("metric"), scope_col.cast("string").alias("scope"), value.cast("double").alias("value")
        )

    n = F.count(F.lit(1))
    known = orders.filter(F.col("platform").isin(*KNOWN_PLATFORMS))
    by_platform = known.groupBy("platform").agg(n.alias("n"), F.sum("revenue").alias("rev"))
    # Every platform scope reports a figure, 0 when it has no orders.
    zeros = orders.sparkSession.createDataFrame(
        [(m, s, 0.0) for m in ("rows", "revenue") for s in KNOWN_PLATFORMS + ("known",)],
        "metric string, scope string, value double",
    )
    parts = [
        fig(feed_records.groupBy("feed").agg(n.alias("n")), "records", F.col("feed"), F.col("n")),
        fig(feed_records.agg(n.alias("n")), "duplicates_removed", "all", F.col("n")),
        fig(orders.agg(n.alias("n")), "duplicates_removed", "all", -F.col("n")),
        fig(orders.agg(F.count_if(F.col("platform") == "unknown").alias("n")), "unknown_dropped", "all", F.col("n")),
        fig(numbers.agg(F.count_if(F.col("amount_zeroed")).alias("n")), "zeroed_amounts", "all", F.col("n")),
        fig(payloads.agg(F.count_if(F.col("status") != 200).alias("n")), "failed_payloads", "all", F.col("n")),
        fig(by_platform, "rows", F.col("platform"), F.col("n")),
        fig(by_platform, "revenue", F.col("platform"), F.col("rev")),
        fig(by_platform, "rows", "known", F.col("n")),
        fig(by_platform, "revenue", "known", F.col("rev")),
        zeros,
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("metric", "scope").agg(F.sum("value").alias("value"))
