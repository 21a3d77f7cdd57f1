import hashlib
import os
import random

import numpy as np
import pytest

from chanlytics.llm import byte_pairs as P
from chanlytics.llm.jobs import encode_byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    import tiktoken

    ranks = P.load_vocabulary(path).ranks
    return tiktoken.Encoding("own", pat_str=P.WORDS, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(4)
    signs = ["the", "of", " ", " ", "  ", "\n", "é", "日本", "🙂", "qz", "1999", "tion", "\t", "x" * 60, "\x00", "'s", "'ll", "=-", " "]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 90))) for _ in range(400)]
    return texts + ["", " ", "<|endoftext|>", "word" * 3000, "日" * 4000, "abc" * 9000, " " * 5000, "á" * 50]


def test_ids_equal_the_library(path, library):
    encoder, texts = P.Encoder(P.load_vocabulary(path)), made_up_texts()
    for start in range(0, len(texts), 50):
        part = texts[start : start + 50]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.tokens(encoder.number(part))] == [library.encode_ordinary(text) for text in part]


def merge_one_by_one(word, ranks):
    """Always the leftmost of the pairs with the lowest rank."""
    parts = [bytes([value]) for value in word]
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], 10**9), i) for i in range(len(parts) - 1))
        if rank == 10**9:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


def test_merges_of_any_ranks_go_in_order(tmp_path):
    import base64

    rng = random.Random(9)
    for number in range(30):  # ranks drawn at random: tokens often arise below the rank at hand
        tokens = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(14)}
        ranks = list(range(256, 256 + len(tokens)))
        rng.shuffle(ranks)
        file = tmp_path / f"{number}"
        lines = [(bytes([value]), value) for value in range(256)] + list(zip(sorted(tokens), ranks))
        file.write_bytes(b"\n".join(base64.b64encode(token) + b" %d" % rank for token, rank in lines))
        vocabulary = P.load_vocabulary(str(file))
        words = [bytes(rng.choices(b"abc", weights=[5, 5, 1], k=rng.randint(1, 30))) for _ in range(200)]
        ids, counts = P.replay_merges(words, vocabulary)
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [merge_one_by_one(word, vocabulary.ranks) for word in words]


def test_words_are_learned_in_groups(path, library, monkeypatch):
    monkeypatch.setattr(P, "MERGE_BYTES", 16)
    encoder = P.Encoder(P.load_vocabulary(path))
    for text in made_up_texts()[:40]:
        assert np.frombuffer(encoder.tokens(encoder.number([text]))[0], "<u4").tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("size", [1 << 20, 50])
def test_odd_rows_through_spark(spark, path, library, monkeypatch, size):
    for name in ("PORTION_BYTES", "MERGED_TEXT", "REMEMBERED"):  # small ones: words are forgotten and learned again
        monkeypatch.setattr(P, name, size)
    vocabulary = P.load_vocabulary(path)
    texts = [*made_up_texts(), None]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, "the", None, None), (3, texts[3], None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, tokens string, n_tokens int")
    found = P.decode(P.encode(df, vocabulary), vocabulary).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "the" if row.doc_id is None else texts[row.doc_id] or ""
        assert bytes(row.decoded) == text.encode() and row.n_tokens == len(library.encode_ordinary(text))
    assert P.encode(df.limit(0), vocabulary).count() == 0


def test_unknown_ids_fail_and_null_ids_pass(spark, path):
    vocabulary = P.load_vocabulary(path)
    schema = "doc_id long, tokens binary"
    assert P.decode(spark.createDataFrame([(1, None)], schema), vocabulary).first().decoded is None
    with pytest.raises(Exception, match="not in the vocabulary"):
        P.decode(spark.createDataFrame([(1, bytearray(b"\xff\xff\xff\x00"))], schema), vocabulary).collect()


def test_digests_of_all_documents(spark, data_root, library):
    folder = os.path.join(data_root, "odd")
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = encode_byte_pairs(spark, folder).collect()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for row in found:
        ids = np.array(library.encode_ordinary(texts[row.doc_id]), "<u4").tobytes()
        assert (row.n_tokens, row.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
