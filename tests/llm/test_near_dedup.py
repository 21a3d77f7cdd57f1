import random
from collections import Counter

import numpy as np
from chanlytics.llm import near_dedup as N
from chanlytics.llm.components import connected_components

SCHEMA = "doc_id long, text string, group_id string, doc string"


def similarity(a, b):
    """Probability Jaccard from its definition."""
    def grams(t):
        w = t.split()
        return Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) > 4 else Counter([tuple(w)] if w else [])
    x, y = grams(a), grams(b)
    every = x.keys() | y.keys()
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in every) for i in x.keys() & y.keys())


def groups_by_brute_force(rows):
    parent = {i: i for i, _ in rows}
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    filled = [(i, t) for i, t in rows if t and t.split()]
    for n, (i, a) in enumerate(filled):
        for j, b in filled[n + 1 :]:
            if similarity(a, b) >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i, _ in rows}


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        text = rng.choices(words, k=rng.choice([3, 20, 80, 300]))
        for _ in range(rng.randint(1, 5)):
            copy = list(text)
            for _ in range(int(len(copy) * rng.choice([0, 0.01, 0.02, 0.1]))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 2 - 20, " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, ""), (904, "the " * 9000), (905, "the " * 9000), (906, rows[3][1])]
    return rows


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(4)
    found = {r.doc_id: r.group_id for r in N.near_copy_groups(df).collect()}
    assert found == groups_by_brute_force(rows)
    kept = N.keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, g in found.items() if i == g}


def test_subgroups_among_pages_of_one_template_are_joined(spark, monkeypatch):
    rng = random.Random(6)
    def new(count):
        return [f"w{rng.randrange(10**9)}" for _ in range(count)]
    template, texts = new(340), []
    for _ in range(30):
        group = new(12)
        for _ in range(2):
            half = new(34)
            texts += [" ".join(template + group + half + new(3)) for _ in range(2)]
    rng.shuffle(texts)
    grams = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(i, j) for j in range(len(texts)) for i in range(j) if len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])]
    expected = {i: min([i, *(a for a, b in links if b == i)]) for i in range(len(texts))}
    assert len(set(expected.values())) == 30
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    for block in (N.BLOCK, 32):  # also with the template's pages dealt out in several blocks
        monkeypatch.setattr(N, "BLOCK", block)
        assert {r.doc_id: r.group_id for r in N.near_copy_groups(df).collect()} == expected


def test_similarity_follows_its_definition_and_signatures_estimate_it():
    rng = random.Random(1)
    one = rng.choices("abcdefgh", k=200)
    other = one[:150] + rng.choices("abcdefgh", k=50)
    import pyarrow as pa

    texts = [" ".join(one), " ".join(other)]
    row, code, weight = N.weighted(*N.shingles(pa.array(texts))[:2])
    a, b = row == 0, row == 1
    exact = similarity(*texts)
    assert abs(N.probability_jaccard(code[a], weight[a], code[b], weight[b]) - exact) < 1e-9
    agree = []
    for seed in range(60):  # other codes draw other arrivals
        signature = N.signatures(row, N.B.mix(code + np.uint64(seed)), weight, 2)
        agree.append((signature[0] == signature[1]).mean())
    assert abs(np.mean(agree) - exact) < 0.03


def test_bounds_hold_and_are_exact_for_equal_weights():
    import pyarrow as pa

    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=120)
    texts = [" ".join(base)]
    for n in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(copy + copy[:20] * (n % 4)))
    sets, others = N.WeightedSets(pa.array(texts)), np.arange(1, 41)
    most, exact = sets.most_alike(0, others), np.array([similarity(texts[0], texts[i]) for i in others])
    assert (most >= exact - 1e-9).all()
    assert np.allclose(most[::4], exact[::4])
    assert np.allclose([sets.similarity(0, i) for i in others], exact)


def test_only_texts_that_share_a_band_are_fetched_and_only_once(spark, monkeypatch):
    stored, store = [], N.Scratch.store
    def watched(self, df, once=False):
        table = store(self, df, once)
        if "text" in table.columns:
            stored.append(table)
        return table
    monkeypatch.setattr(N.Scratch, "store", watched)
    rows = [(i, " ".join(f"w{i}-{k}" for k in range(60)), "x", "y") for i in range(40)]
    rows += [(100, rows[7][1] + " more", "x", "y")]
    groups = {r.doc_id: r.group_id for r in N.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert groups == {i: i for i in range(40)} | {100: 7}
    assert [sorted(r.doc for r in table.collect()) for table in stored] == [[7, 100]]


def test_empty_table_and_null_ids(spark):
    assert N.near_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    df = spark.createDataFrame([(None, "a b c", None, None), (None, "a b c", None, None), (1, "a b c", None, None)], SCHEMA)
    assert N.keep_one_of_each_group(df).count() == 3


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 400)] + [(7, 7), (500, 400), (500, 400)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 400)} | {500: 400}
