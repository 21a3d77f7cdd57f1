import os
import random

import pyarrow as pa
import pytest

from chanlytics.llm.pieces import decode, decode_batch, encode, encode_batch, load_vocabulary


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_sum(text, model, scores):
    """The highest sum of scores over all ways to cut a text into pieces, character by character."""
    text = "▁" + text.replace(" ", "▁")
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - 48), end):
            best[end] = max(best[end], best[start] + scores.get(text[start:end], float("-inf")))
    return best[-1]


def made_up_texts():
    rng = random.Random(4)
    signs = ["the", "of", " ", " ", "  ", "\n", "é", "日本", "🙂", "qz", "1999", "tion", "\t", "x" * 60, "\x00", "Ünder"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(400)]
    return texts + ["", " ", "a", "Hello world, this is a test.", "word" * 3000, "日" * 4000]


def test_no_segmentation_has_a_higher_sum(path):
    import sentencepiece

    vocabulary, model = load_vocabulary(path), sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(259, model.get_piece_size())}
    rng = random.Random(6)
    words = ["the", "of", "é", "日本", "qz", "1999", "tion", "Ünder", "x", "hello", "ation", "unbelievable"]
    texts = [" ".join("".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    for text, ids in zip(texts, encode_batch(pa.array(texts), vocabulary).to_pylist()):
        assert sum(map(model.get_score, ids)) == best_sum(text, model, scores)
        assert model.decode(ids) == text


def test_round_trip_through_spark(spark, path):
    vocabulary = load_vocabulary(path)
    texts = [*made_up_texts(), None, "the sign ▁ itself"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    found = {r.doc_id: r.decoded for r in decode(encode(df, vocabulary), vocabulary).collect()}
    assert found == dict(enumerate(texts))
    assert encode(df.limit(0), vocabulary).count() == 0


def test_decoding_any_ids(path):
    vocabulary = load_vocabulary(path)
    hello = encode_batch(pa.array(["Hello"]), vocabulary).to_pylist()[0]
    lists = pa.array([[1, *hello, 2], [3 + 0xE9], [], None], pa.list_(pa.int32()))
    assert decode_batch(lists, vocabulary).to_pylist() == ["Hello", "�", "", None]
