import random

from chanlytics.llm.decontamination import drop_contaminated, find_contained_items

DOCS = "doc_id long, text string, item_id string, code string"
ITEMS = "item_id long, text string, doc_id string"


def grams(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(90)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 5, 9, 17, 40])))) for i in range(40)]
    items += [(100, None), (101, ""), (None, "a b c d e f"), (102, items[4][1])]
    docs = []
    for i in range(150):
        text = rng.choices(words, k=rng.choice([0, 4, 50, 2000]))
        for _ in range(rng.randint(0, 2)):
            item = rng.choice(items[:40])[1].split()
            if rng.random() < 0.5:
                item[rng.randrange(len(item))] = "EDITED"
            text[len(text) // 2 : len(text) // 2] = item[rng.randint(0, 2) :]
        docs.append((i, "  ".join(text).upper()))
    docs += [(500, None), (501, " \n"), (None, items[4][1])]
    expected = {}
    for d, text in docs:
        for i, item in items:
            if d is not None and i is not None and grams(item):
                share = len(grams(text) & grams(item)) / len(grams(item))
                if share >= 0.8:
                    expected[d, i] = share
    df = spark.createDataFrame([(d, t, "x", "y") for d, t in docs], DOCS).repartition(4)
    table = spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS)
    found = {(r.doc_id, r.item_id): r.containment for r in find_contained_items(df, table).collect()}
    assert found == expected and len(expected) > 20
    kept = drop_contaminated(df, table)
    assert kept.columns == df.columns and kept.count() == len(docs) - len({d for d, _ in expected})


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert find_contained_items(docs, items).count() == 0
    assert drop_contaminated(spark.createDataFrame([(1, "a b c d e f", None, None)], DOCS), items).count() == 1
