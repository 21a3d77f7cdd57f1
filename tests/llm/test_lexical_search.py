import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from chanlytics.llm import lexical_search as L
from chanlytics.llm.jobs import search_benchmark_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, score string, item_id int"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranks_by_brute_force(documents, items, k):
    counted = [(name, Counter(terms(text))) for name, text in documents]
    filled = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    found = []
    for item, text in items:
        ranked = []
        for name, c in counted:
            slack = 100 - 25 + 25 * sum(c.values()) * filled // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * slack))
                for t in terms(text) if t in c
            )
            if score:
                ranked.append((-score, name is None, name))
        found += [(item, rank, name, -score) for rank, (score, _, name) in enumerate(sorted(ranked, key=lambda r: r[:2] + (r[2] or 0,))[:k], 1)]
    return Counter(found)


def made_up_rows():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["É", "É", "日本", "The", "the", "x-y", "a_b", "9"]
    weights = [1 / (1 + i) for i in range(len(words))]
    documents = [(i, " ".join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 40, 300])))) for i in range(400)]
    documents += [(1000, None), (1001, ""), (1002, " -- "), (None, "w3 w4 w5"), (None, "w3 w4 w5"), (5, documents[5][1]), (1003, "w7 " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(60)]
    return documents, items + [(70, None), (71, ""), (72, "nowhere"), (73, "w3 w3 w3 the"), (73, "w3 w3 w3 the")]


@pytest.mark.parametrize("segment, queries", [(1 << 17, 4096), (40, 25)])
def test_ranks_equal_brute_force(spark, monkeypatch, segment, queries):
    monkeypatch.setattr(L, "SEGMENT_DOCS", segment)
    monkeypatch.setattr(L, "PORTION_BYTES", 2000)
    monkeypatch.setattr(L, "QUERIES", queries)
    documents, items = made_up_rows()
    docs = spark.createDataFrame([(*row, "x", 1) for row in documents], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(i, text, 1) for i, text in items], "item_id int, text string, rank int")
    for k in (20, 3):
        found = L.rank_documents(docs, asked, k).collect()
        expected = ranks_by_brute_force(documents, items, k)
        # a repeated item gets twice the ranks; rows without id are interchangeable
        assert Counter(map(tuple, found)) == expected


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "x", 1)], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert L.rank_documents(docs.limit(0), items).count() == 0
    assert L.rank_documents(docs, items.limit(0)).count() == 0
    assert L.rank_documents(docs, items).columns == ["item_id", "rank", "doc_id", "score"]


def test_bounds_hold_and_joint_ones_are_tighter():
    weights = np.array([10, 10])
    row = {"ids": [1, 2, 3], "lengths": [5, 5, 5], "terms": [0, 1], "counts": [2, 2], "docs": [0, 1, 1, 2], "tfs": [4, 1, 1, 4]}
    segment = L.Segment({name: np.array(values) for name, values in row.items()}, weights, 3, 15)
    segment.join_pairs({(0, 1)})
    repeats = {0: 1, 1: 2}
    scores = sum(repeats[t] * segment.impact_in(t, np.arange(3)) for t in (0, 1))
    assert scores.max() <= segment.bound((0, 1), repeats) < segment.bound((0,), repeats) + segment.bound((1,), repeats)


def test_ranks_of_all_documents(spark, data_root):
    folder = f"{data_root}/odd"
    documents, items = (
        [tuple(row) for row in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert Counter(map(tuple, search_benchmark_items(spark, folder).collect())) == ranks_by_brute_force(documents, items, 20)
