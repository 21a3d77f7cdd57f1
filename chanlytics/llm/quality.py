"""Score the quality of texts without labels, from heuristics that vote.

Each heuristic calls a text good or bad or abstains.  Expectation-maximisation
over the counts of vote patterns estimates how often each is right, and with that
how likely each pattern belongs to a good text.  Those labels train a linear
scorer on hashed features, which also judges texts on which no heuristic votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm import batches as B
from chanlytics.llm.measures import NAMES, measure
from chanlytics.llm.scratch import Scratch

#: Measure, and the bounds within which a text looks good; outside the wider ones it looks bad.
HEURISTICS = [
    ("word_length", (3.5, 9.0), (2.5, 12.0)),
    ("symbols", (0.0, 0.01), (0.0, 0.04)),
    ("capitals", (0.0, 0.06), (0.0, 0.2)),
    ("exclaimed", (0.0, 0.01), (0.0, 0.05)),
    ("distinct", (0.35, 1.0), (0.2, 1.0)),
    ("commonest", (0.0, 0.12), (0.0, 0.25)),
    ("short_words", (0.15, 0.7), (0.06, 0.85)),
]
BUCKETS = 1024
PORTION_BYTES = 1 << 20


def votes(measures: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, -1 for no opinion; texts without words get none."""
    out = np.full((len(measures), len(HEURISTICS)), -1, np.int8)
    for k, (name, (low, high), (least, most)) in enumerate(HEURISTICS):
        value = measures[:, NAMES.index(name)]
        out[(value >= low) & (value <= high), k] = 1
        out[(value < least) | (value > most), k] = 0
    out[measures[:, 0] == 0] = -1
    return out


def hashed_features(column: pa.Array, measures: np.ndarray) -> np.ndarray:
    """Shares of hashed pairs of bytes, and hashed steps of the measures."""
    data, starts = B.text_bytes(column)
    rows = len(starts) - 1
    out = np.zeros(rows * BUCKETS, np.float64)
    if len(data) > 1:
        row = np.repeat(np.arange(rows), np.diff(starts))
        pairs = np.arange(1 << 16, dtype=np.uint64)
        bucket = (B.mix(pairs + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64)
        pair = bucket[data[:-1].astype(np.int64) << 8 | data[1:]]
        out += np.bincount(row[:-1] * BUCKETS + pair, minlength=len(out))
    out = out.reshape(rows, BUCKETS)
    out = np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))
    steps = np.floor(np.log2(measures[:, 1:] + 2.0**-10) * 2).astype(np.int64) + 64
    for k in range(steps.shape[1]):
        bucket = B.mix((steps[:, k] * 64 + k + (1 << 20)).astype(np.uint64)) % np.uint64(BUCKETS)
        out[np.arange(rows), bucket.astype(np.int64)] += 0.3
    return out


@dataclass
class Reliability:
    """Share of good texts, and each heuristic's chance of each vote on bad and good texts."""

    good: float
    chances: np.ndarray  # [bad or good, heuristic, vote + 1]

    def probability(self, patterns: np.ndarray) -> np.ndarray:
        each = np.arange(patterns.shape[1])
        logs = [np.log(self.chances[side, each, patterns + 1]).sum(1) for side in (0, 1)]
        odds = logs[1] - logs[0] + np.log(self.good / (1 - self.good))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> Reliability:
    """Expectation-maximisation over vote patterns, starting from the majority."""
    ayes, noes = (patterns == 1).sum(1), (patterns == 0).sum(1)
    good = np.clip((ayes + 1) / (ayes + 3 * noes + 2), 0.05, 0.95)
    for _ in range(rounds):
        weights = np.stack([counts * (1 - good), counts * good])
        chances = np.stack([(weights[:, :, None] * (patterns == vote)).sum(1) for vote in (-1, 0, 1)], 2) + 0.5
        chances /= chances.sum(2, keepdims=True)
        share = float(np.clip(weights[1].sum() / max(counts.sum(), 1), 0.01, 0.99))
        model = Reliability(share, chances)
        now = model.probability(patterns)
        if np.abs(now - good).max(initial=0) < 1e-6:
            break
        good = now
    return model


def score_quality(
    documents: DataFrame, most_rows: int = 10_000, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The quality of every text as (id, votes, label_probability, score).

    ``label_probability`` is what the votes say and ``score`` what the trained
    scorer says, both 1 for good.  Vote patterns are counted over all texts; the
    scorer is trained on at most about ``most_rows`` texts, drawn by a hash of
    the id.  Null and blank texts score 0.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "quality")
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    voted = scratch.store(texts.mapInArrow(_vote, "doc bigint, votes string"))
    counted = voted.where("votes is not null").groupBy("votes").count().collect()  # at most 3 ** heuristics rows
    total = sum(r["count"] for r in counted)
    if not total:
        return voted.select(F.col("doc").alias(id_column), "votes", F.lit(0.0).alias("label_probability"), F.lit(0.0).alias("score"))
    patterns = np.array([[int(v) - 1 for v in r.votes] for r in counted])
    model = estimate_reliability(patterns, np.array([r["count"] for r in counted], float))

    share = min(1.0, most_rows / total)
    drawn = texts.where(F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000)))
    ready = scratch.store(drawn.mapInArrow(_train_rows(model), "probability double, features array<float>"))
    # a text that is good with probability p counts as good with weight p and as bad with the rest
    sides = F.explode(F.array(*[F.struct(F.lit(float(s)).alias("label"), w.alias("weight")) for s, w in ((1, F.col("probability")), (0, 1 - F.col("probability")))]))
    rows = ready.select(array_to_vector("features").alias("features"), sides.alias("side")).select("features", "side.*").where("weight > 0.01")
    scorer = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60, standardization=False).fit(rows)
    weights, intercept = scorer.coefficientMatrix.toArray()[0], float(scorer.interceptVector[0])
    kind = "doc bigint, votes string, label_probability double, score double"
    return texts.mapInArrow(_score(model, weights, intercept), kind).withColumnRenamed("doc", id_column)


def _portions(stream: Iterator[pa.RecordBatch]):
    for batch in stream:
        for portion in B.portions(batch, "text", PORTION_BYTES):
            measures = measure(portion.column("text"))
            yield portion, measures, votes(measures)


def _written(found: np.ndarray, measures: np.ndarray) -> pa.Array:
    """Votes as one digit each, 0 for no opinion, 1 for bad, 2 for good; null without words."""
    return pa.array(["".join(map(str, row)) if words else None for row, words in zip((found + 1).tolist(), measures[:, 0])], pa.string())


def _vote(stream):
    for portion, measures, found in _portions(stream):
        yield pa.RecordBatch.from_arrays([portion.column("doc"), _written(found, measures)], ["doc", "votes"])


def _train_rows(model: Reliability):
    def run(stream):
        for portion, measures, found in _portions(stream):
            kept = np.flatnonzero(measures[:, 0] > 0)
            table = hashed_features(portion.column("text"), measures)[kept].astype(np.float32)
            offsets = pa.array(np.arange(len(kept) + 1, dtype=np.int32) * BUCKETS, pa.int32())
            values = pa.ListArray.from_arrays(offsets, pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(model.probability(found[kept])), values], ["probability", "features"])

    return run


def _score(model: Reliability, weights: np.ndarray, intercept: float):
    def run(stream):
        for portion, measures, found in _portions(stream):
            filled = measures[:, 0] > 0
            linear = hashed_features(portion.column("text"), measures) @ weights + intercept
            score = np.where(filled, 1 / (1 + np.exp(-np.clip(linear, -50, 50))), 0.0)
            label = np.where(filled, model.probability(found), 0.0)
            yield pa.RecordBatch.from_arrays(
                [portion.column("doc"), _written(found, measures), pa.array(label), pa.array(score)],
                ["doc", "votes", "label_probability", "score"],
            )

    return run
