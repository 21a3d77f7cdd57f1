"""Dynamic headers of free-form records.

Records carry their cells in a ``map<string,string>`` in written order.  The
set of headers is small, so it is the only thing brought to the driver: one
grouped aggregate finds each header's first position, and the header list is
then compiled into ordinary column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlytics import config
from chanlytics.sources.payloads import feed_rank


def record_position(feed_order=config.FEED_ORDER) -> Column:
    """Input order of a record across feeds, responses, regions and items."""
    return F.struct(
        feed_rank(F.col("feed"), feed_order).alias("feed_rank"),
        F.col("payload_no"),
        F.col("region_rank"),
        F.col("item_index"),
    )


def renamed_key(feed: Column, key: Column, renames=config.HEADER_RENAMES) -> Column:
    """Header after the per-feed renames that align feeds with each other."""
    out = None
    for feed_name, mapping in renames.items():
        for src, dst in mapping.items():
            cond = (feed == feed_name) & (key == src)
            out = (F.when if out is None else out.when)(cond, F.lit(dst))
    return key if out is None else out.otherwise(key)


def header_positions(records: DataFrame, renames=config.HEADER_RENAMES, feed_order=config.FEED_ORDER) -> dict[str, tuple]:
    """Every header, exactly spelled, with the place where records in position order first have it."""
    entries = records.select(
        record_position(feed_order).alias("_pos"),
        F.posexplode(F.map_keys("fields")).alias("_key_pos", "_key"),
        F.col("feed"),
    ).select(
        renamed_key(F.col("feed"), F.col("_key"), renames).alias("header"),
        F.struct(F.col("_pos"), F.col("_key_pos")).alias("_first"),
    )
    firsts = entries.groupBy("header").agg(F.min("_first").alias("_first"))
    return {r["header"]: (*r["_first"]["_pos"], r["_first"]["_key_pos"]) for r in firsts.collect()}


def header_order(records: DataFrame, renames=config.HEADER_RENAMES, feed_order=config.FEED_ORDER) -> list[str]:
    """All headers, exactly spelled, in first-seen order over records in position order."""
    positions = header_positions(records, renames, feed_order)
    return sorted(positions, key=positions.get)


def cell(feed: Column, fields: Column, header: str, renames=config.HEADER_RENAMES) -> Column:
    """Value of an (aligned) header in a record; a renamed source key comes first."""
    candidates = []
    for feed_name, mapping in renames.items():
        for src, dst in mapping.items():
            if dst == header:
                candidates.append(F.when(feed == feed_name, fields.getItem(src)))
    renamed_away = [f for f, m in renames.items() if header in m]
    own = fields.getItem(header)
    if renamed_away:
        cond = None
        for f in renamed_away:
            c = feed == f
            cond = c if cond is None else (cond | c)
        own = F.when(~cond, own)
    return F.coalesce(*candidates, own) if candidates else own


def unique_names(headers: list[str], taken: list[str]) -> list[str]:
    """A column name for each header: itself, or with a number where a name differs only in case.

    Spark matches column names ignoring case.  ``taken`` are names in use already.
    """
    used, names = {name.lower() for name in taken}, []
    for header in headers:
        name, number = header, 1
        while name.lower() in used:
            number += 1
            name = f"{header} ({number})"
        used.add(name.lower())
        names.append(name)
    return names


def widen_records(records: DataFrame, feed_order=config.FEED_ORDER) -> DataFrame:
    """One column per header in first-seen order; absent cells are NULL.

    Headers keep their exact spelling, but for a number after those that differ
    from an earlier column only in case or repeat one of the five fixed columns.
    """
    fixed = ["feed", "payload_no", "region_rank", "item_index", "record_id"]
    headers = header_order(records, renames={}, feed_order=feed_order)
    cols = [F.col("fields").getItem(h).alias(name) for h, name in zip(headers, unique_names(headers, fixed))]
    return records.select(*fixed, *cols)
