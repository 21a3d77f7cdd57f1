import random

import numpy as np
import pyarrow as pa
import pytest

from chanlytics.llm import byte_dedup
from chanlytics.llm import suffix_arrays as A
from chanlytics.llm.byte_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, bucket string"


def brute_force(rows, length):
    """Look every string up among all that start earlier."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone[k : k + length] = True
            seen.add(data[k : k + length])
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0]) if len(data) else 0
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), int(gone.sum()), spans)
    return out


def made_up_rows(length):
    rng = random.Random(length)
    passages = ["".join(rng.choices("abc é日 \n", k=rng.randint(5, 3 * length))) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh ü", k=length)) for _ in range(rng.randint(0, 5))]
        rows.append((i * 7 - 100, "".join(parts)))
    return rows + [(2000, None), (2001, ""), (2002, "a" * 5000), (2003, "ab" * 900), (2004, rows[7][1]), (2005, rows[7][1])]


@pytest.mark.parametrize("length", [12, 30, 100])
def test_equals_brute_force(spark, length):
    rows = made_up_rows(length)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_bytes(df, length).collect()}
    assert found == brute_force(rows, length)


def removed_in_one_bucket(rows, length):
    batch = pa.record_batch({"doc": [i for i, _ in rows], "text": pa.array([t for _, t in rows], pa.string())})
    tables = pa.Table.from_batches(list(byte_dedup._pack(batch, length, 1)))
    found = byte_dedup._finder(length)(tables).to_pydict()
    gone = {i: set() for i, _ in rows}
    for i, first, stop in zip(found["doc"], found["first"], found["stop"]):
        gone[i].update(range(first, stop))
    return {i: len(x) for i, x in gone.items()}


def test_shards_of_one_bucket_are_merged(monkeypatch):
    monkeypatch.setattr(byte_dedup, "SHARD_BYTES", 2000)
    rows = sorted(made_up_rows(30))
    assert removed_in_one_bucket(rows, 30) == {i: x[2] for i, x in brute_force(rows, 30).items()}


def test_earlier_copy_has_the_minimiser_again_before_the_passage():
    rng = random.Random(3)
    rows = []
    for i in range(0, 80, 2):
        passage = "".join(rng.choices("abcdefghijkl", k=110))
        codes = byte_dedup._gram_codes(np.frombuffer(passage.encode(), np.uint8))
        at = int(codes.argmin())
        before, after = ("".join(rng.choices("mnopqrst", k=150)) for _ in range(2))
        rows.append((i, before + passage[at : at + 12] + before[:20] + passage + after))
        rows.append((i + 1, after[::-1] + passage + before[::-1]))
    expected = {i: x[2] for i, x in brute_force(rows, 100).items()}
    assert sum(expected.values()) >= 40 * 110
    assert removed_in_one_bucket(rows, 100) == expected


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffix_array_and_prefixes():
    text = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    text[500:900] = text[1500:1900]
    raw = text.tobytes()
    order, place = A.suffix_array(A.prefix_keys(text), 4096)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = A.common_prefixes(text, order, place, 64)
    for k in range(1, len(raw)):
        a, b = raw[order[k - 1] :][:64], raw[order[k] :][:64]
        assert shared[k] == next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_large_shard_sorted_only_as_far_as_needed():
    rng = np.random.default_rng(4)
    text = rng.integers(97, 100, 400_000).astype(np.uint8)
    for start in range(0, 200_000, 400):
        size = rng.integers(129, 300)
        text[200_000 + start :][:size] = text[start:][:size]
    count = len(text) - 99
    raw, seen, expected = text.tobytes(), set(), set()
    for k in range(count):
        if raw[k : k + 100] in seen:
            expected.add(k)
        seen.add(raw[k : k + 100])
    one = np.zeros(1, np.int64)
    _, at, _ = byte_dedup._shard(text, one, one, np.array([len(text)]), 100, [])
    assert len(expected) > 10_000
    assert set(at.tolist()) == expected
