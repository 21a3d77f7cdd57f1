"""Suggested channels for sales labels whose platform could not be told."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chanlytics.operators.ranking import top_k


@F.pandas_udf(StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """Lowercase names without accents, 'đ' as 'd', white space as single spaces; NULL stays NULL.

    Spark has no function that decomposes accented letters.
    """

    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = unicodedata.normalize("NFD", name.lower())
        return " ".join("".join(c for c in letters if not unicodedata.combining(c)).replace("đ", "d").split())

    return names.map(plain)


def _pieces(name: str) -> Column:
    """A name cut into one more piece than the edits it may differ by, as (piece, at).

    An edit changes one piece, so a name near enough holds some piece unchanged.
    """
    size = F.length(name)
    count = F.floor(size / 3).cast("int") + 1

    def start(number: Column) -> Column:
        return F.floor(number * size / count).cast("int")

    def cut(number: Column) -> Column:
        at = start(number)
        return F.struct(F.substring(F.col(name), at + 1, start(number + 1) - at).alias("piece"), at.alias("at"))

    return F.transform(F.sequence(F.lit(0), count - 1), cut)


def _parts(name: str) -> Column:
    """Every part of one to three characters of a name, as (piece, at)."""

    def parts(width: int) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.length(name)), lambda at: at + width <= F.length(name))
        return F.transform(starts, lambda at: F.struct(F.substring(F.col(name), at + 1, F.lit(width)).alias("piece"), at.alias("at")))

    return F.concat(*[parts(width) for width in (1, 2, 3)])


def nearest_names(labels: DataFrame, names: DataFrame) -> DataFrame:
    """For each label the nearest name within a third of its length, as (label, name, distance).

    ``names`` has ``name`` and ``orders``; ties go to more orders, then to the name's
    order.  Only names that share a piece with a label at about the same place are
    compared with it.
    """
    cut = labels.filter(F.length("label") > 0).select("label", F.inline(_pieces("label")))
    parts = names.select("name", "orders", F.inline(_parts("name"))).withColumnRenamed("at", "_at")
    edits = F.floor(F.length("label") / 3)
    close = (F.abs(F.col("at") - F.col("_at")) <= edits) & (F.abs(F.length("label") - F.length("name")) <= edits)
    pairs = cut.join(parts, "piece").filter(close).select("label", "name", "orders").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("label", "name")).filter(F.col("distance") <= edits)
    best = F.struct("distance", (-F.col("orders")).alias("_orders"), "name")
    return pairs.groupBy("label").agg(F.min(best).alias("best")).select("label", "best.name", "best.distance")


def suggest_channel_names(quarantine: DataFrame, orders: DataFrame) -> DataFrame:
    """Each quarantined label with the known channel whose name is nearest to its own.

    The suggestion is NULL if no name is near enough.  Names are compared in plain
    form; orders are first reduced to one row per platform and exact name.
    """
    exact = orders.filter(F.col("channel_name").isNotNull()).groupBy("platform", "channel_name").agg(F.count(F.lit(1)).alias("orders"))
    exact = exact.withColumn("name", plain_form("channel_name"))
    by_platform = exact.groupBy("name", "platform").agg(
        F.sum("orders").alias("orders"), F.min(F.struct((-F.col("orders")).alias("_orders"), "channel_name"))["channel_name"].alias("suggested_name")
    )
    chosen = top_k(by_platform, ["name"], [F.col("orders").desc(), (F.col("platform") == "tiktok").desc()], 1)
    totals = by_platform.groupBy("name").agg(F.sum("orders").alias("_total"))
    names = chosen.join(totals, "name").select(
        "name", F.col("_total").alias("orders"), F.col("platform").alias("suggested_platform"), "suggested_name",
        (F.col("orders") / F.col("_total")).alias("platform_share"),
    )
    labels = quarantine.withColumn("label", plain_form("channel_name"))
    nearest = nearest_names(labels.select("label").distinct(), names.select("name", "orders"))
    found = nearest.join(names.drop("orders"), "name")
    return labels.join(found, "label", "left").select(
        "channel_raw", "orders", "revenue", "suggested_platform", "suggested_name", "distance", "platform_share"
    )
