"""Jobs over the tables of a folder: each takes a SparkSession and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlytics.llm import byte_pairs
from chanlytics.llm.byte_dedup import remove_repeated_bytes
from chanlytics.llm.decontamination import drop_contaminated, find_contained_items
from chanlytics.llm.lexical_search import rank_documents
from chanlytics.llm.line_dedup import drop_repeated_lines
from chanlytics.llm.near_dedup import keep_one_of_each_group, near_copy_groups
from chanlytics.llm.passage_dedup import remove_repeated_passages
from chanlytics.llm.personal_data import find_personal_data
from chanlytics.llm.phrases import find_phrases
from chanlytics.llm.pieces import decode, encode, load_vocabulary
from chanlytics.llm.quality import score_quality
from chanlytics.llm.toxicity import fit_toxicity, score_toxicity
from chanlytics.llm.vector_dedup import link_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier document has, as digests."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"), words=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def remove_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that stand earlier in the corpus, as digests."""
    cut = remove_repeated_bytes(_table(spark, data_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies of every document, and whether it is the one to keep."""
    groups = near_copy_groups(_table(spark, data_dir, "documents"), similarity=0.8)
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return find_contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), containment=0.8)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier line."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"), similarity=0.8)


def _learnable(labels: DataFrame) -> DataFrame:
    """Labels without the fifth that is held out to judge the model."""
    return labels.where(~_held_out())


def _held_out():
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths of the labels."""
    documents = _table(spark, data_dir, "documents")
    scored = score_toxicity(documents, fit_toxicity(documents, _learnable(_table(spark, data_dir, "labels"))))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document by heuristics that vote, and whether to keep it."""
    return score_quality(_table(spark, data_dir, "documents")).withColumn("kept", F.col("score") >= 0.5)


def encode_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The vocabulary pieces of each document, and a digest of the text that they decode to.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR if not given.
    """
    return _encoded(_table(spark, data_dir, "documents"), tokenizers)


def _encoded(documents: DataFrame, tokenizers: str | None) -> DataFrame:
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    vocabulary = load_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    decoded = decode(encode(documents, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("decoded", 256).alias("decoded_sha256"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two and three words in each language."""
    return find_phrases(_table(spark, data_dir, "documents"), least=10, share=50, k=2000)


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=20)


def encode_byte_pairs(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE tokens and of the text that they decode to.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR if not given.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    vocabulary = byte_pairs.load_vocabulary(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode(_table(spark, data_dir, "documents"), vocabulary)
    decoded = byte_pairs.decode(encoded, vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of cosine 0.95 or more between all embeddings, and the first vector of each component."""
    linked = link_vectors(_table(spark, data_dir, "embeddings"), cosine=0.95)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def list_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = _table(spark, data_dir, "documents")
    spans = F.coalesce("spans", F.array())
    found = documents.select("doc_id").join(find_personal_data(documents), "doc_id", "left").withColumn("spans", spans)
    fixed = F.filter("spans", lambda s: s["by_pattern"])
    counts = [F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(_written(fixed), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def _written(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


# ------------------------------------------------- stages of the corpus pipeline


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not likely toxic; texts without words and null ids stay."""
    labelled = _table(spark, data_dir, "documents")
    model = fit_toxicity(labelled, _learnable(_table(spark, data_dir, "labels")))
    toxic = score_toxicity(docs, model).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return keep_one_of_each_group(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, _table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as vocabulary pieces, with a digest of the text that they decode to."""
    return _encoded(docs, None)
