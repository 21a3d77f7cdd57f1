"""Stream over landed sales-feed responses keeping both order tables current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlytics import config
from chanlytics.operators.headers import header_positions
from chanlytics.plans import orders as O
from chanlytics.plans.pipeline import INSTAGRAM_TABLE, TIKTOK_TABLE, materialize
from chanlytics.sinks.store import Release, TableStore
from chanlytics.sources.payloads import records_from_payloads
from chanlytics.sources.tables import PAYLOAD_SCHEMA, stream_landed

#: Orders of no known platform; their record ids still shut out later copies.
UNKNOWN_TABLE = "unknown_orders"
TABLES = {"tiktok": TIKTOK_TABLE, "instagram": INSTAGRAM_TABLE, "unknown": UNKNOWN_TABLE}
#: Order tables are kept in so many parts by record id; a batch rewrites only the parts of its own ids.
PARTS = 32
STATE_COLUMNS = [*O.ORDER_COLUMNS, "_order_code", "_pos"]


def payload_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The landed feed responses as a stream, in landing order of the files; see ``stream_landed``."""
    return stream_landed(spark, data_dir, "feed_payloads", PAYLOAD_SCHEMA, max_files_per_trigger)


def merge_orders(release: Release, rows: DataFrame, from_scratch: bool = False) -> None:
    """Merge typed orders into the order tables, keeping the first copy of each record by position.

    Of the tables, only the parts with ids of ``rows`` are read and replaced.  A
    record whose first copy now names another platform moves to that table.
    """
    key = F.when(F.col("lark_record_id").isNull(), F.xxhash64(*O.ORDER_COLUMNS, "_order_code")).otherwise(F.xxhash64("lark_record_id"))
    part = F.pmod(key, F.lit(PARTS)).cast("string")
    rows = materialize(O.dedup_orders(rows, STATE_COLUMNS).withColumn("part", part), "batch-orders")
    touched = None
    if not from_scratch:
        touched = {row["part"] for row in rows.select("part").distinct().collect()}
        for name in TABLES.values():
            rows = rows.unionByName(release.read(name, parts=touched))
        rows = materialize(O.dedup_orders(rows, [*STATE_COLUMNS, "part"]), "merged-orders")
    for platform, name in TABLES.items():
        release.write_parts(name, rows.filter(F.col("platform") == platform), "part", replaced=touched)


def _picks_same_cells(before: dict, now: dict) -> bool:
    """Whether records seen before still take each order field from the same header."""
    known, merged = (O.field_headers(sorted(positions, key=positions.get)) for positions in (before, now))
    return all([h for h in merged[name] if h in before] == headers for name, headers in known.items())


def ingest_orders_stream(payloads: DataFrame, store: TableStore, checkpoint: str,
                         settings: config.LoadSettings = config.DEFAULT_SETTINGS,
                         landed: str = "landed_records"):
    """Keep both order tables equal to a full reload of every response landed so far.

    Each micro-batch decodes only its own responses and merges them by record id.
    Which copy of a record wins depends on its position (feed, response, region,
    item), not on when it landed, so a copy from an earlier feed that lands late
    still replaces a later feed's copy.  Both tables and the batch's number are
    published in one step: a batch that is replayed after a restart changes nothing.

    Order fields are picked by the order in which headers were first seen.  When a
    late response changes that order for records already merged, or before any
    usable record has come, the tables are built from all landed records.
    """
    records_path = f"{store.location}/{landed}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, release = batch.sparkSession, store.begin()
        if release.notes.get("batch", -1) >= batch_id:
            return
        own = f"{records_path}/batch_id={batch_id}"
        records_from_payloads(batch).write.mode("overwrite").parquet(own)
        records = O.dedup_feed_records(spark.read.parquet(own), settings.feed_order)
        before = {header: tuple(position) for header, position in release.notes.get("headers", {}).items()}
        headers = dict(before)
        for header, position in header_positions(records, feed_order=settings.feed_order).items():
            headers[header] = min(position, headers.get(header, position))
        from_scratch = not release.exists(TIKTOK_TABLE) or not _picks_same_cells(before, headers)
        if from_scratch:
            records = O.dedup_feed_records(spark.read.parquet(records_path).drop("batch_id"), settings.feed_order)
            headers = header_positions(records, feed_order=settings.feed_order)
        fields = O.extract_order_fields(records, sorted(headers, key=headers.get), settings.feed_order)
        if from_scratch and fields.filter(F.col("channel").isNotNull()).isEmpty():
            return  # nothing usable has landed yet, say only failed pages
        merge_orders(release, O.typed_orders(fields, settings.run_ts, settings.feed_order), from_scratch)
        release.notes.update(batch=batch_id, headers=headers)
        release.publish()

    return (
        payloads.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
