"""Find documents that hold benchmark items, by MinHash containment in size classes.

An item's five-word shingles are ordered by hash, and its sketch is the smallest
few.  A document that holds enough of an item can miss only so many shingles, so
a sketch one longer than that always has one in the document: no long document
hides a short item.  Items are dealt into size classes, each with the sketch
length that its largest items need.  Documents that meet a sketch are then
checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm.scratch import Scratch

SHINGLE = 5


def exploded_shingles(texts: DataFrame, key: str) -> DataFrame:
    """Rows (key, code): the hash of every five consecutive words, in lower case; none for shorter and null texts."""
    words = texts.select(key, F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != "").alias("words"))
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words") - (SHINGLE - 1), F.lit(0))) for k in range(SHINGLE)]
    grams = words.where(F.size("words") >= SHINGLE).select(key, F.inline(F.arrays_zip(*[x.alias(f"w{k}") for k, x in enumerate(shifted)])))
    return grams.toDF(key, *[f"w{k}" for k in range(SHINGLE)]).select(key, F.xxhash64(*[f"w{k}" for k in range(SHINGLE)]).alias("code"))


def find_contained_items(
    documents: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and an item of which it holds ``containment`` or more, as (id, item id, containment).

    Containment is the share of the item's distinct five-word shingles that also
    stand in the document.  Items of fewer than five words, null texts and null
    ids match nothing.  Ids should be unique; rows that share an id count as one
    text.  Other columns are ignored, whatever their names.
    """
    scratch = Scratch(documents.sparkSession, "contained-items")
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).where("doc is not null")
    wanted = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).where("item is not null")
    wanted = scratch.store(exploded_shingles(wanted, "item").distinct())
    sizes = wanted.groupBy("item").agg(F.count("*").alias("size"))

    # a class holds items of up to 2**k shingles
    longest = F.pow(F.lit(2), F.ceil(F.log2("size")))
    sketches = (
        wanted.groupBy("item")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .withColumn("size", F.size("codes"))
        .withColumn("keep", F.least("size", F.floor((1 - containment) * longest + 1e-9).cast("int") + 1))
        .select("item", F.explode(F.slice("codes", 1, F.col("keep"))).alias("code"))
    )
    # stored, so that its true size decides whether the join may broadcast it
    sketches = scratch.store(sketches.select("code", "item"))

    found = exploded_shingles(texts, "doc")
    likely = scratch.store(found.join(sketches, "code").select("doc", "item").distinct())
    suspects = texts.join(likely.select("doc").distinct(), "doc", "left_semi")
    return (
        exploded_shingles(suspects, "doc").join(wanted, "code")
        .groupBy("doc", "item")
        .agg(F.count_distinct("code").alias("shared"))
        .join(sizes, "item")
        .withColumn("containment", F.col("shared") / F.col("size"))
        .where(F.col("containment") >= containment - 1e-9)
        .select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "containment")
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, containment: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """The documents that hold none of the items; rows with a null id stay."""
    found = find_contained_items(documents, items, containment, id_column)
    return documents.join(found.select(id_column).distinct(), id_column, "left_anti").select(documents.columns)
