import os

import numpy as np

from chanlytics.llm import jobs
from chanlytics.llm.quality import estimate_reliability, score_quality
from chanlytics.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, features string, votes string"
LABELS = "doc_id long, toxic int, text string"


def test_toxicity_on_held_out_labels(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    found = jobs.classify_toxicity(spark, data)
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select("toxic", "score", "predicted").toPandas()
    right = (rows.toxic == rows.predicted).mean()
    ranks = rows.score.rank()
    toxic = rows.toxic == 1
    auc = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    print("accuracy", right, "auc", auc, "recall", rows.predicted[toxic].mean())
    assert right > 0.95 and auc > 0.95
    assert found.count() == spark.read.parquet(f"{data}/documents.parquet").count()


def test_quality_against_labels_it_never_saw(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = jobs.classify_quality(spark, data).join(labels, "doc_id").select("quality", "kept", "label_probability").toPandas()
    right = [(rows.kept[rows.quality == q] == bool(q)).mean() for q in (0, 1)]
    print("kept right", right, ((rows.label_probability > 0.5) == (rows.quality == 1)).mean())
    assert min(right) > 0.85


def test_odd_rows_and_missing_classes(spark):
    docs = spark.createDataFrame([(1, None, "", ""), (2, "", "", ""), (3, "x" * 50000, "", ""), (None, "fine words", "", "")], DOCS)
    for labels in ([], [(1, 1, None), (3, None, None), (None, 0, None)], [(3, 0, None), (3, 0, None)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS))
        assert all(0 <= r.score <= 1 for r in score_toxicity(docs, model).collect())
    assert [r.score for r in score_quality(docs).where("doc_id < 3").collect()] == [0, 0]
    assert score_quality(docs.limit(0)).count() == 0


def test_reliability_is_recovered():
    rng = np.random.default_rng(2)
    good = rng.random(20000) < 0.7
    right = np.array([0.95, 0.8, 0.7, 0.9])
    found = np.where(rng.random((20000, 4)) < right, good[:, None], ~good[:, None]).astype(int)
    found[rng.random(found.shape) < 0.2] = -1
    patterns, counts = np.unique(found, axis=0, return_counts=True)
    model = estimate_reliability(patterns, counts.astype(float))
    assert abs(model.good - 0.7) < 0.03
    estimate = model.chances[1, :, 2] / model.chances[1, :, 1:].sum(1)
    assert np.abs(estimate - right).max() < 0.04
