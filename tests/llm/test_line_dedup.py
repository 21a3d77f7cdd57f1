import random
import re

from chanlytics.llm import line_dedup as L
from chanlytics.llm.line_dedup import SHINGLES, drop_repeated_lines

SCHEMA = "doc_id long, text string, line string, gone int"


def grams(line):
    return set(re.findall(SHINGLES, line.strip(" ")))


def brute_force(rows):
    lines = [(i, at, grams(x)) for i, t in sorted(rows) for at, x in enumerate((t or "").split("\n")) if x.strip()]
    parent = list(range(len(lines)))
    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for n, (_, _, a) in enumerate(lines):
        for m in range(n):
            b = lines[m][2]
            if len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((root(n), root(m)))
                parent[high] = low
    gone = {lines[n][:2] for n in range(len(lines)) if root(n) != n}
    return {i: None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if (i, at) not in gone) for i, t in rows}


def test_equals_brute_force(spark):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(300)]
    base = [rng.choices(words, k=rng.choice([1, 2, 12, 40, 60])) for _ in range(60)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(0, 8)):
            line = list(rng.choice(base)) if rng.random() < 0.5 else rng.choices(words, k=30)
            if len(line) >= 40 and rng.random() < 0.6:
                line[rng.randrange(len(line))] = "edited"
            lines.append(rng.choice(["", " "]) + " ".join(line))
            if rng.random() < 0.2:
                lines.append(" ")
        rows.append((i - 10, "\n".join(lines)))
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, "x" * 20000), (904, rows[4][1]), (905, "日本語の行\n日本語の行")]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(4)
    result = drop_repeated_lines(df)
    assert result.columns == df.columns
    assert {r.doc_id: r.text for r in result.collect()} == brute_force(rows)


def test_lines_that_differ_late_in_a_long_word_stay(spark):
    lines = ["order_id=0000001", "order_id=0000002", "https://www.example.org/cats", "https://www.example.org/a/list/of/dogs"]
    lines += ["今日は天気がとても良いので公園へ散歩に行きました", "今日は天気がとても良いので家で本を読んでいます", "😀" * 12 + "abcdefgh", "😀" * 12 + "ijklmnop"]
    long = "".join(chr(0x4E00 + 37 * k % 5000) for k in range(200))
    rows = [(1, "\n".join(lines)), (2, long), (3, long[:5] + "新" + long[5:])]
    kept = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()}
    assert kept == {1: rows[0][1], 2: long, 3: ""}
    assert kept == brute_force(rows)


def test_near_copies_among_lines_of_one_template(spark):
    rng = random.Random(2)
    common = " ".join(f"template{i:04}" for i in range(50))
    rows = []
    for _ in range(300):
        own = [f"own{rng.randrange(10**9):09}" for _ in range(9)]
        rows.append((len(rows), common + " " + " ".join(own)))
        rows.append((len(rows), common + " " + " ".join(own[:-1]) + " edited"))
    rng.shuffle(rows)
    rows = [(i, text) for i, (_, text) in enumerate(rows)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    expected = brute_force(rows)
    assert sum(t != "" for t in expected.values()) == 300
    assert {r.doc_id: r.text for r in drop_repeated_lines(df).collect()} == expected


def test_empty_table_and_null_ids(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    df = spark.createDataFrame([(None, "a b\na b", None, None), (1, "a b\na b", None, None)], SCHEMA)
    assert {r.doc_id: r.text for r in drop_repeated_lines(df).collect()} == {None: "a b\na b", 1: "a b"}


def test_only_links_leave_the_blocks_of_a_crowded_band(spark):
    # 200 lines in one band: all share three quarters of their shingles, but only neighbours of a pair are alike
    grams = [(i, [*range(150), *range(1000 * (i // 2 + 1), 1000 * (i // 2 + 1) + 45), -i - 1]) for i in range(200)]
    texts = spark.createDataFrame(grams, "node long, grams array<long>")
    members = spark.createDataFrame([(key, i, i) for key in (7, 8) for i in range(200)], "key long, node long, component long")
    found = L._links_across(members, texts, 0.8)
    assert sorted(map(tuple, found.collect())) == [(i, i + 1) for i in range(0, 200, 2)]


def test_shingles_start_at_words_and_inside_long_ones(spark):
    def by_definition(line):
        starts = [i for i, c in enumerate(line) if not c.isspace() and (i == 0 or line[i - 1].isspace() or (len(line[i : i + 12]) == 12 and not any(map(str.isspace, line[i : i + 12]))))]
        return {line[i : i + 12] for i in starts}

    lines = ["a  b\tc", "order_id=0000001 x", "thirteenchars twelve-chars eleven-char", "今日は天気がとても良いので公園へ散歩に行きました", "x" * 40, "é ü " * 9]
    for line in lines:
        assert set(re.findall(SHINGLES, line)) == by_definition(line)
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    sizes = [r[0] for r in df.selectExpr("line").select(L.F.size(L.shingle_codes(L.F.col("line")))).collect()]
    assert sorted(sizes) == sorted(len(by_definition(line)) for line in lines)


def test_band_keys_hash_the_smallest_codes_of_each_range(spark):
    df = spark.createDataFrame([(1, "one"), (2, " ".join(f"word{i}" for i in range(40))), (3, "a b a b a b"), (4, "x" * 50)], "place long, line string")
    codes = {r.place: sorted(r.codes) for r in df.select("place", L.shingle_codes(L.F.col("line")).alias("codes")).collect()}
    smallest = [(place, part, *[c for c in codes[place] if c >> 61 == part - 4][:2]) for place in codes for part in range(8)]
    expected = spark.createDataFrame([(*row, None, None)[:4] for row in smallest], "place long, part int, a long, b long")
    expected = expected.selectExpr("place", "part", "if(a is null, null, xxhash64(a, b)) as key").orderBy("place", "part").collect()
    keyed = L.with_band_keys(df)
    found = {r.place: r["keys"] for r in keyed.collect()}
    assert found == {place: [r.key for r in expected if r.place == place] for place in codes}
    # only the hashing of shingles runs element by element, the rest is compiled
    assert keyed._jdf.queryExecution().optimizedPlan().toString().count("lambdafunction(") == 1


def test_only_lines_that_may_be_similar_are_compared(spark):
    rng = random.Random(5)
    lines = [[f"word{rng.randrange(200)}" for _ in range(rng.choice([3, 30, 50]))] for _ in range(60)]
    lines += [[*line[:-1], "edited"] for line in lines[:20]]
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    sets = {i: grams(line) for i, line in rows}
    alike = {i for i in sets for j in sets if i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    counted = L.with_band_keys(spark.createDataFrame(rows, "node long, line string")).select("node", "counts")
    assert {r.node: sum(r.counts) for r in counted.collect()} == {i: len(s) for i, s in sets.items()}
    # all lines in one band, in one block and in several
    for size in (80, 3 * L.BLOCK):
        band = counted.selectExpr("1L as key", "node", "counts", f"{size}L as lines")
        found = [r.node for r in L.with_possible_partners(band, 0.8).collect()]
        assert len(found) == len(set(found)) < 80 and alike <= set(found)
