import random
import re
from collections import Counter, defaultdict

import pytest

from chanlytics.llm import phrases as P
from chanlytics.llm.jobs import mine_phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, phrase string, a int"


def phrases_by_brute_force(rows, least, share, k):
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, count in f.items():
        long_enough = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in long_enough.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= share * a for q, b in long_enough.items()):
                continue
            score, cut = min((10**6 * a * a // (count[p[:i]] * count[p[i:]]), i) for i in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:k], 1):
            found.add((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return found


def made_up_rows():
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "en", "de", "É", "日本", "x-1", "a_b", " "]
    breaks = [" "] * 8 + ["  ", "\t", ", ", ".", "\n", "? ", "\r\n"]
    rows = []
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice(breaks) for _ in range(rng.randint(0, 60)))
        rows.append((text + rng.choice(["", "new york city " * 3]), rng.choice(["en", "en", "de", None, "und"])))
    return rows + [(None, "en"), ("", "en"), (" .\n", None), ("na " * 5000, "fr"), rows[0], rows[0]]


@pytest.mark.parametrize("portion", [1 << 22, 3000])
def test_phrases_equal_brute_force(spark, monkeypatch, portion):
    monkeypatch.setattr(P, "PORTION_BYTES", portion)
    rows = made_up_rows()
    df = spark.createDataFrame([(i, text, lang, "x", 1) for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(3)
    for least, share, k in ((5, 50, 2000), (12, 80, 7)):
        found = P.find_phrases(df, least, share, k).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == phrases_by_brute_force(rows, least, share, k)


def test_tables_without_phrases(spark):
    assert P.find_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert P.find_phrases(spark.createDataFrame([(1, "one two three", "en", None, None)], SCHEMA)).count() == 0


def test_scores_of_very_large_counts_are_exact(spark):
    rng, rows = random.Random(1), []
    for _ in range(500):
        a = int(10 ** rng.uniform(1, 15))
        rows.append((a, a + int(10 ** rng.uniform(0, 15)), a + int(10 ** rng.uniform(0, 15))))
    scored = spark.createDataFrame(rows, "a long, l long, r long").selectExpr("a", "l", "r", P.SCORE.format(l="l", r="r") + " as score")
    assert all(row.score == 10**6 * row.a**2 // (row.l * row.r) for row in scored.collect())


def test_phrases_of_all_documents(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [(row.text, row.lang) for row in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()]
    assert set(map(tuple, mine_phrases(spark, folder).collect())) == phrases_by_brute_force(rows, 10, 50, 2000)
