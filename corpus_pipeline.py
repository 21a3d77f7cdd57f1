"""Prepare a folder's documents for model training, stage by stage.

Each stage takes a SparkSession, the documents its predecessor kept and the
folder of input tables, and returns the documents that go on.  Stages are
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlytics.llm import jobs
from chanlytics.llm.scratch import Scratch

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("line_dedup", jobs.drop_lines),
    ("near_dedup", jobs.drop_near_copies),
    ("decontamination", jobs.drop_benchmark_items),
    ("pieces", jobs.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents that pass every stage."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
