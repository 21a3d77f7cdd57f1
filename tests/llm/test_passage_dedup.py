import random
import re

import pytest

from chanlytics.llm.passage_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, bucket string, n_words string"


def brute_force(rows, width):
    """Check every window of every document against all documents with a smaller id."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    least = {}
    for i, w in words.items():
        for k in range(len(w) - width + 1):
            key = tuple(w[k : k + width])
            least[key] = min(i, least.get(key, i))
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if least[tuple(w[k : k + width])] < i:
                gone.update(range(k, k + width))
        out[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    return out


def run(spark, rows, width):
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(5)
    return {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in remove_repeated_passages(df, width).collect()}


@pytest.mark.parametrize("width", [3, 5, 13])
def test_equals_brute_force(spark, width):
    rng = random.Random(width)
    vocabulary = ["a", "bb", "ça", "日本", "d d", "e"] + [f"w{i}" for i in range(30)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(3, 40))] for _ in range(8)]
    rows = []
    for i in range(150):
        words = [w for _ in range(rng.randint(0, 5)) for w in (rng.choice(passages) if rng.random() < 0.5 else rng.choices(vocabulary, k=9))]
        rows.append((i * 3 - 40, "".join(w + rng.choice([" ", "  ", "\n", "\t "]) for w in words)))
    rows += [(1001, None), (1002, ""), (1003, " \n "), (1004, rows[5][1]), (1005, rows[5][1]), (1006, "a " * 5000), (1007, "a " * 100)]
    assert run(spark, rows, width) == brute_force(rows, width)


def test_empty_table_and_null_ids(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(None, text, None, None), (1, text, None, None)], SCHEMA)
    assert [r.n_removed for r in remove_repeated_passages(df).collect()] == [0, 0]
