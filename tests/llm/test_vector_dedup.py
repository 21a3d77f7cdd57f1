import os

import numpy as np
import pytest

from chanlytics.llm import vector_dedup
from chanlytics.llm.vector_dedup import link_vectors

SCHEMA = "vec_id long, embedding array<float>, filter string, links string"


def brute_force(ids, numbers, cosine=0.95):
    unit = numbers / np.linalg.norm(numbers, axis=1, keepdims=True)
    pairs = unit @ unit.T >= cosine
    np.fill_diagonal(pairs, False)
    least = ids.copy()
    for _ in range(len(ids)):
        least = np.minimum(least, np.where(pairs, least[None], ids.max()).min(1))
    return {int(i): (int(n), int(c)) for i, n, c in zip(ids, pairs.sum(1), least)}


@pytest.mark.parametrize("block", [1024, 30])
def test_equals_brute_force_with_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 24))
    numbers = (centres[rng.integers(0, 60, 500) * (rng.random(500) < 0.8)] + rng.standard_normal((500, 24)) * 0.12).astype(np.float32)
    ids = rng.permutation(500) * 3
    rows = [(int(i), x.tolist(), "x", "y") for i, x in zip(ids, numbers)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(5000 + k, x, None, None) for k, x in enumerate(odd)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert found == brute_force(ids, numbers.astype(float)) | {5000 + k: (0, 5000 + k) for k in range(len(odd))}


def test_recall_on_the_embeddings_table(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = table.select("vec_id", "embedding").collect()
    expected = brute_force(np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float))
    found = {r.vec_id: r.n_links for r in link_vectors(table).collect()}
    assert all(found[i] <= n for i, (n, _) in expected.items())
    assert sum(found.values()) >= 0.999 * sum(n for n, _ in expected.values())


def test_very_many_equal_vectors(spark):
    """Copies link with each other and with what their vector links to, without being compared in pairs."""
    one, near, far = [1.0, 0.0, 0.0, 0.0], [1.0, 0.1, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0]
    rows = [(i, near if i % 100 == 7 else one, None, None) for i in range(5, 100_005)] + [(1, far, None, None), (2, far, None, None), (3, [0.0] * 4, None, None)]
    found = link_vectors(spark.createDataFrame(rows, SCHEMA)).groupBy("n_links", "component_id").count().collect()
    assert {tuple(r) for r in found} == {(99_999, 5, 100_000), (1, 1, 2), (0, 3, 1)}


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
