import hashlib
import random
import re

from chanlytics.llm import jobs
from chanlytics.llm.personal_data import find_personal_data

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for rank, (kind, pattern) in enumerate(KINDS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                spans.append((m.start(), rank, m.end(), kind))
    return [f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(spans)]


def made_up_texts():
    """Random strings of parts that look like personal data; all of it is made up for the test."""
    rng = random.Random(12)
    parts = ["a@b.c", "x.y%z@mail-1.example.com", "@", ".", "1", "22", " ", "-", "+1 (017) 555-7713", "+", "4111 1111 1111 1111", "4111111111111111",
             "10.0.0.1", "999.1.1.1", "1.2.3.4.5.6.7.8", "é🙂", "\n", "word", "_", "%", "(", ")", 'token = "04dbebab91ab85687d33eeaaf9ac69"', "phone: 017-555-7713", "2024-01-02"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(500)]
    return texts + [None, "", "1" * 3000, "1 " * 9000, "a" * 3000 + "@", "a@b." * 900, "+1" + " 1" * 9000, "a.b@" * 900]


def test_patterns_equal_plain_search(spark, monkeypatch):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    monkeypatch.setattr(jobs, "_table", lambda *_: df)
    for r in jobs.list_personal_data(spark, "").collect():
        spans = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s.startswith(k + ":") for s in spans) for k in KINDS)
        assert [s for s in r.spans.split(",") if s and s.split(":")[0] in KINDS] == spans


def test_votes_add_spans_and_leave_harmless_numbers(spark):
    # credentials and numbers are made up for the test
    rows = [(i, f'the token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and more') for i in range(60)]
    rows += [(100 + i, f"phone: {200 + i}-555-{1000 + i} please") for i in range(60)]
    rows += [(200 + i, f"page 20{i:02}-01-02 | 12-{i:02} | 13-14 |") for i in range(60)]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(i in found for i in range(60)) >= 55 and sum(100 + i in found for i in range(60)) >= 55
    assert sum(200 + i in found for i in range(60)) <= 3
    assert not found[0][0].by_pattern and rows[0][1][found[0][0].start : found[0][0].stop] == hashlib.sha1(b"0").hexdigest()


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string, kind string")).count() == 0
