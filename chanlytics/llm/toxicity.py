"""Score texts for toxicity with gradient-boosted trees over a few dense features.

Features are densities of lexicon words, how close they stand to words of
address, capitals, punctuation and disguised words.  Beside a short fixed
lexicon, words and word beginnings that mark toxic texts are learned from one
part of the labelled rows; the trees are grown on a second part and isotonic
regression on a third turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm import batches as B
from chanlytics.llm.measures import measure
from chanlytics.llm.scratch import Scratch

INSULTS = """idiot idiots stupid moron morons loser losers pathetic worthless disgusting trash scum clown garbage dumb
filth filthy imbecile jerk creep freak vermin hate""".split()
ADDRESS = "you your yours you're u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split()
STEM_BYTES = 6
NEAR_WORDS = 5
PORTION_BYTES = 1 << 20
MOST_LEARNED = 20_000

#: Letters in lower case; everything else of ASCII, digits apart, ends a word.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]


@dataclass
class ToxicityModel:
    base_rate: float
    lexicon: np.ndarray
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _tokens(column: pa.Array):
    """Text, and codes of every folded word and its beginning."""
    data, starts = B.text_bytes(column)
    data = FOLD[data]
    begins, ends = B.word_spans(data, starts)
    row = np.searchsorted(starts, begins, "right") - 1
    stems = B.mix(B.span_codes(data, begins, np.minimum(ends, begins + STEM_BYTES)))
    return row, B.span_codes(data, begins, ends), stems


def _codes_of(words: list[str]) -> np.ndarray:
    return np.unique(_tokens(pa.array([" ".join(words)]))[1])


def _among(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which codes are in a sorted array."""
    if not len(known):
        return np.zeros(len(codes), bool)
    return known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes


def features(column: pa.Array, learned: np.ndarray) -> np.ndarray:
    rows = len(column)
    general = measure(column)
    row, codes, stems = _tokens(column)
    count = np.maximum(np.bincount(row, minlength=rows), 1)
    insults, marked = _among(codes, _codes_of(INSULTS)), _among(codes, learned)
    begun = _among(stems, learned)
    # words of each kind within reach of a word of address of the same text
    place = np.arange(len(row)) + row * (NEAR_WORDS + 1)
    address = place[_among(codes, _codes_of(ADDRESS))]
    hits = np.flatnonzero(insults | marked)
    near = np.searchsorted(address, place[hits] - NEAR_WORDS) < np.searchsorted(address, place[hits] + NEAR_WORDS, "right")
    tallies = [np.bincount(row[x], minlength=rows) for x in (insults, marked, begun, hits[near])]
    return np.column_stack([np.log1p(general[:, 0]), general[:, 2:6], *(t / count for t in tallies), *tallies[:3]])


def _with_features(df: DataFrame, learned: np.ndarray, others: str) -> DataFrame:
    """Columns other than ``text`` as they are, and ``features``."""

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for portion in B.portions(batch, "text", PORTION_BYTES):
                found = features(portion.column("text"), learned)
                offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.int32())
                values = pa.ListArray.from_arrays(offsets, pa.array(found.ravel(), pa.float64()))
                rest = [name for name in portion.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays([*(portion.column(n) for n in rest), values], [*rest, "features"])

    return df.mapInArrow(run, f"{others}, features array<double>")


def _learn_lexicon(sample: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Codes of words and beginnings that stand in toxic texts far more often than chance allows."""

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for portion in B.portions(batch, "text", PORTION_BYTES):
                row, codes, stems = _tokens(portion.column("text"))
                pairs = np.unique(np.stack([np.concatenate([codes, stems]), np.tile(row, 2).astype(np.uint64)]), axis=1)
                label = portion.column("toxic").to_numpy(zero_copy_only=False)[pairs[1].astype(np.int64)]
                code, where = np.unique(pairs[0], return_inverse=True)
                marked = np.bincount(where, label, len(code)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code.view(np.int64)), pa.array(marked), pa.array(np.bincount(where, minlength=len(code)))],
                    ["code", "marked", "texts"],
                )

    share = toxic / (toxic + clean)
    totals = sample.select("toxic", "text").mapInArrow(count, "code bigint, marked bigint, texts bigint").groupBy("code")
    totals = totals.agg(F.sum("marked").alias("marked"), F.sum("texts").alias("texts")).where(f"marked > 2 and marked > texts * {2 * share}")
    rate = F.col("marked") / F.col("texts")
    surprise = F.col("marked") * F.log(rate / share)
    surprise += F.when(rate < 1, (F.col("texts") - F.col("marked")) * F.log((1 - rate) / (1 - share))).otherwise(0)
    best = totals.withColumn("surprise", surprise).where("surprise > 12").orderBy(F.desc("surprise"), "code").limit(MOST_LEARNED)
    return np.sort(np.array([r.code for r in best.select("code").collect()], np.int64).view(np.uint64))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    most_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from at most ``most_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` holds the ids to learn from with 1 for toxic and 0 for clean; rows
    without an id or label are left out.  If only one class is labelled, the
    model gives every text the share of toxic labels (0 without any).  Four tenths
    of the rows teach the lexicon, four the trees and two the calibration; if trees
    and calibration have fewer than 500 rows together, both use them all.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    known = labels.select(F.col(id_column).alias("doc"), F.col(label_column).cast("int").alias("toxic")).dropna()
    known = scratch.store(known.dropDuplicates(["doc"]).orderBy(F.xxhash64("doc"), "doc").limit(most_rows))
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc"), F.lit(10)).cast("int").alias("part")
    # at most most_rows ids and labels go to the texts, which stay where they are
    sample = scratch.store(texts.join(F.broadcast(known), "doc").select("toxic", part, "text"))

    sizes = {(r.learn, r.toxic): r["count"] for r in sample.groupBy((F.col("part") < 4).alias("learn"), "toxic").count().collect()}
    toxic, clean = (sum(n for (_, label), n in sizes.items() if label == wanted) for wanted in (1, 0))
    model = ToxicityModel(toxic / max(toxic + clean, 1), np.zeros(0, np.uint64))
    if min(sizes.get((False, 0), 0), sizes.get((False, 1), 0)) == 0:
        return model
    if min(sizes.get((True, 0), 0), sizes.get((True, 1), 0)):
        model.lexicon = _learn_lexicon(sample.where("part < 4"), sizes[True, 1], sizes[True, 0])
    ready = scratch.store(_with_features(sample.where("part >= 4"), model.lexicon, "toxic int, part int"))
    ready = ready.select(F.col("toxic").cast("double").alias("label"), "part", array_to_vector("features").alias("features"))
    # too few rows to spare some for calibration alone: use all for both
    few = sum(n for (learn, _), n in sizes.items() if not learn) < 500
    grown = ready if few else ready.where("part < 8")
    model.trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=1).fit(grown.coalesce(2))
    judged = _raw_scores(ready if few else ready.where("part >= 8"), model).select("label", F.col("raw").alias("features"))
    model.calibration = IsotonicRegression().fit(judged.coalesce(2))
    return model


def _raw_scores(df: DataFrame, model: ToxicityModel) -> DataFrame:
    return model.trees.transform(df).withColumn("raw", vector_to_array("probability")[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The probability that each text is toxic, as (id, score); null and blank texts are scored like empty ones.

    Only the text is judged; other columns are ignored, whatever their names.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    if model.trees is None:
        return texts.select(F.col("doc").alias(id_column), F.lit(model.base_rate).alias("score"))
    ready = _with_features(texts, model.lexicon, "doc bigint").withColumn("features", array_to_vector("features"))
    raw = _raw_scores(ready, model).select("doc", F.col("raw").alias("features"))
    scored = model.calibration.transform(raw)
    # isotonic steps are flat; a little of the trees' own score keeps the order within a step
    score = 0.98 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction"))) + 0.02 * F.col("features")
    return scored.select(F.col("doc").alias(id_column), score.alias("score"))
