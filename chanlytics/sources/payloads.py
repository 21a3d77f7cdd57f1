"""From landed feed responses to records.

A usable response (HTTP 200) has a JSON body whose ``sources`` is either an
object of region lists (``{"global": [...], "sg": [...]}``) or a plain list.
Each object item becomes one record with a position
``(feed rank, payload_no, region_rank, item_index)`` that stands in for the
input order the original load relied on.

Parsing stays in Spark's JSON reader: ``from_json`` into ``map<string,string>``
keeps keys in written order and hands nested values back as JSON text, so each
level is decoded only when needed.  One response is one task's worth of work;
parallelism comes from the number of responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlytics import config
from chanlytics.functions.text import blank_to_null

_MAP = "map<string,string>"
_LIST = "array<string>"


def feed_rank(feed: Column, feed_order=config.FEED_ORDER) -> Column:
    """0, 1, 2 for the configured feeds in order; unknown feeds sort after them."""
    out = None
    for i, name in enumerate(feed_order):
        out = (F.when if out is None else out.when)(feed == name, F.lit(i))
    return F.lit(0) if out is None else out.otherwise(F.lit(len(feed_order)))


# The JSON reader hands nested values back as text: strings without their quotes and
# numbers as it would write them itself.  Texts in which that could mislead are marked
# first: a string that looks like a list or object gets a sign at its start, and numbers
# become strings with another sign, so they keep their digits.
_NUMBER, _STRING = "\\u0003", "\\u0004"  # as escapes within JSON text
# Numbers that the reader writes differently: large, tiny or very long decimals, final zeros and exponents.
_REWRITTEN = (
    r"[:\[,]\s*-?(?:[0-9]{8,}\.[0-9]+|0\.000[0-9]*|[0-9]+\.(?:[0-9]*0|[0-9]{10,})|[0-9]+(?:\.[0-9]+)?[eE][-+]?[0-9]+)\s*[,}\]]"
)
_LOOKS_NESTED = r'(?<!\\)"(?=\s*[\[{])(?![^"\\]*+(?:\\.[^"\\]*+)*+"\s*:)'
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)'


def _marked(text: Column) -> Column:
    """JSON text whose nested-looking strings and, where some would be rewritten, numbers are marked."""
    parts = F.regexp_replace(text, _STRING_OR_NUMBER, "$1\x02$2\x02")
    quoted = F.regexp_replace(F.replace(parts, F.lit("\x02\x02"), F.lit("")), "\x02([^\x02]+)\x02", f'"\\{_NUMBER}$1"')
    numbers = F.when(text.rlike(_REWRITTEN), quoted).otherwise(text)
    return F.when(text.rlike(_LOOKS_NESTED), F.regexp_replace(numbers, _LOOKS_NESTED, f'"\\{_STRING}')).otherwise(numbers)


def _unmarked(value: Column) -> Column:
    """A value read from marked text, as it was written: its own sign goes, as do those within nested text."""
    bare = F.when(value.rlike("^[\x03\x04]"), F.substring(value, 2, 2**31 - 1)).otherwise(
        F.regexp_replace(F.regexp_replace(value, r'"\\u0003([^"]*)"', "$1"), r'"\\u0004', '"')
    )
    return F.when(value.rlike(r'^[\x03\x04]|"\\u000[34]'), bare).otherwise(value)


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """Responses that answered 200; any other status yields nothing downstream."""
    return payloads.filter(F.col("status") == 200).select(
        "payload_no", "feed", "page_no", "body", "fetched_at"
    )


def flatten_envelope(usable: DataFrame) -> DataFrame:
    """One row per object item of every region list (or of a plain ``sources`` list).

    ``region_rank`` is the region's 0-based rank among all keys of ``sources``;
    ``item_index`` counts every item of its list, skipped ones included.

    Most bodies are decoded in one pass, straight to region lists.  Only when
    that fails (``sources`` is a list, or some region is not a list) is the
    body decoded again, level by level; each fallback runs only for the rows
    that need it.
    """
    region = "struct<region: string, region_rank: int, items: array<string>>"
    fast = F.from_json("body", "struct<sources: map<string, array<string>>>")["sources"]
    staged = usable.select("feed", "payload_no", _marked(F.col("body")).alias("body"))
    staged = staged.select("feed", "payload_no", "body", fast.alias("_fast"))
    staged = staged.select(
        "feed", "payload_no", "_fast",
        F.when(F.col("_fast").isNull(), F.from_json("body", _MAP)["sources"]).alias("_sources"),
    )
    staged = staged.select(
        "feed", "payload_no", "_fast", "_sources", F.from_json("_sources", _MAP).alias("_regions"),
    )
    fast_list = F.transform(
        F.map_entries("_fast"),
        lambda e, i: F.struct(e["key"].alias("region"), i.alias("region_rank"), e["value"].alias("items")),
    )
    slow_list = F.transform(
        F.map_entries("_regions"),
        lambda e, i: F.struct(
            e["key"].alias("region"), i.alias("region_rank"), F.from_json(e["value"], _LIST).alias("items")
        ),
    )
    plain_items = F.from_json("_sources", _LIST)
    plain_list = F.array(
        F.struct(F.lit(None).cast("string").alias("region"), F.lit(0).alias("region_rank"), plain_items.alias("items"))
    )
    region_list = (
        F.when(F.col("_fast").isNotNull(), fast_list)
        .when(F.col("_regions").isNotNull(), slow_list)
        .when(F.col("_sources").isNotNull() & plain_items.isNotNull(), plain_list)
        .cast(f"array<{region}>")
    )
    regions = staged.select("feed", "payload_no", F.explode(region_list).alias("r")).select(
        "feed", "payload_no", "r.region", "r.region_rank", "r.items"
    )
    items = regions.select(
        "feed", "payload_no", "region", "region_rank", F.posexplode("items").alias("item_index", "item")
    )
    return items.filter(F.col("item").startswith("{")).select(
        "feed", "payload_no", "region", "region_rank", F.col("item_index").cast("int").alias("item_index"),
        _unmarked(F.col("item")).alias("item"),
    )


def _cells(fields_text: Column) -> Column:
    """Field map of a JSON object's marked text.

    Strings map to their text, JSON null to NULL, other values to their JSON text
    with numbers as written.
    """
    cells = F.from_json(fields_text, _MAP)
    return F.when(fields_text.rlike(r"\\u000[34]"), F.transform_values(cells, lambda k, s: _unmarked(s))).otherwise(cells)


def unwrap_records(items: DataFrame) -> DataFrame:
    """Record id and field map of each item.

    The id is ``record_id`` unless NULL or empty, else ``id`` under the same
    test.  Fields are the item's ``fields`` object when that key exists (empty
    when it is NULL or not an object), otherwise the item itself.
    """
    place = ["feed", "payload_no", "region_rank", "item_index"]
    staged = items.select(*place, _marked(F.col("item")).alias("item"))
    staged = staged.select(*place, "item", F.from_json("item", _MAP).alias("_obj"))
    o = F.col("_obj")
    record_id = F.coalesce(*[blank_to_null(_unmarked(o.getItem(name))) for name in ("record_id", "id")])
    fields_text = F.when(F.map_contains_key(o, "fields"), o.getItem("fields")).otherwise(F.col("item"))
    staged = staged.select("*", _cells(fields_text).alias("_cells"), F.map_contains_key(o, "fields").alias("_nested"))
    empty = F.create_map().cast(_MAP)
    fields = F.when(F.col("_nested"), F.coalesce(F.col("_cells"), empty)).otherwise(F.col("_cells"))
    return staged.select(
        "feed",
        "payload_no",
        "region_rank",
        "item_index",
        record_id.alias("record_id"),
        fields.alias("fields"),
    )


def records_from_payloads(payloads: DataFrame) -> DataFrame:
    """scan, flatten and unwrap in one plan."""
    return unwrap_records(flatten_envelope(scan_payloads(payloads)))
