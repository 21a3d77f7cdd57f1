"""Encode texts with a byte-level BPE vocabulary by replaying its merges over the words of many texts.

Texts are split into words by a pattern.  The distinct words of a portion of the
corpus lie side by side as bytes, and an index lists, for each merge, the places
where its two tokens meet.  Merges are applied in the order of their ranks, each
at all of its places at once; only the neighbours of a place change their pairs,
and join the index under a later merge.  So the work follows the number of
distinct words, not the length of the texts.

Token ids are kept as binary, four bytes each with the lowest first, which is how
training jobs map them into memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from chanlytics.llm import batches as B

#: Short endings, words, numbers and runs of signs, each with the space before it; then white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text split at once, text whose words are merged together, bytes of words merged at once, and words remembered within a task.
PORTION_BYTES, MERGED_TEXT, MERGE_BYTES, REMEMBERED = 4 << 20, 16 << 20, 4 << 20, 1 << 20
#: The rank of two tokens that do not merge.
NEVER = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """Tokens by rank, and every way to put one together from two others."""

    ranks: dict[bytes, int]
    size: int  # one more than the highest rank; also stands for the gap between words
    text: np.ndarray  # all tokens, one after another
    starts: np.ndarray
    pairs: np.ndarray  # sorted; left token times (size + 1) plus right token
    merged: np.ndarray  # and the rank of the token that they make
    unruly: np.ndarray  # whether a token of this rank may merge at once into one of lower rank

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * np.int64(self.size + 1) + right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[place] == wanted, self.merged[place], NEVER)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a file that has a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("the vocabulary lacks single bytes, so some texts could not be encoded")
    size = max(ranks.values()) + 1
    names = [b""] * size
    for name, rank in ranks.items():
        names[rank] = name
    ways = [
        (ranks[name[:cut]] * (size + 1) + ranks[name[cut:]], rank)
        for name, rank in ranks.items()
        for cut in range(1, len(name))
        if name[:cut] in ranks and name[cut:] in ranks
    ]
    pairs, merged = np.array(sorted(ways), np.int64).reshape(-1, 2).T.copy()
    unruly = np.zeros(size, bool)
    for part in divmod(pairs, size + 1):
        unruly[part[merged < part]] = True
    starts = np.append(0, np.cumsum([len(name) for name in names]))
    return Vocabulary(ranks, size, np.frombuffer(b"".join(names), np.uint8), starts, pairs, merged, unruly)


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after another, and how many each word has.

    Of two equal pairs in a word the left one merges first, and a pair that
    arises with a lower rank than the current one goes before the rest.
    """
    gap, rank_of = vocabulary.size, vocabulary.rank_of
    text = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
    gaps = np.cumsum([0, *(len(word) + 1 for word in words)])
    token = np.array([vocabulary.ranks[bytes([value])] for value in range(256)])[text]
    token[gaps] = gap
    after, before = np.arange(1, len(text) + 1), np.arange(-1, len(text) - 1)
    pair = np.append(rank_of(token[:-1], token[1:]), NEVER)
    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def enter(places: np.ndarray) -> None:
        places = places[pair[places] != NEVER]
        places = places[np.argsort(pair[places], kind="stable")]
        ranks = pair[places]
        heads = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, start, stop in zip(ranks[heads].tolist(), heads.tolist(), [*heads[1:].tolist(), len(ranks)]):
            if rank not in index:
                index[rank] = []
                heappush(waiting, rank)
            index[rank].append(places[start:stop])

    def lower_beside(places: np.ndarray, rank: int) -> bool:
        """Whether the token made there may merge with a neighbour, or with its like, into one of lower rank."""
        right, left = token[after[after[places]]], token[before[places]]
        made = np.full(1, rank)
        return min(rank_of(made, right).min(), rank_of(left, made).min(), rank_of(made, made).min()) < rank

    enter(np.arange(len(text)))
    while waiting:
        rank = heappop(waiting)
        left = np.concatenate(index.pop(rank))
        left = every = np.unique(left[pair[left] == rank])  # other pairs are gone since a neighbour merged
        if not len(left):
            continue
        number = np.arange(len(left))
        run = np.append(True, after[left[:-1]] != left[1:])
        if not run.all():  # of overlapping pairs, as in "aaaa", every second one merges
            left = left[(number - np.maximum.accumulate(np.where(run, number, 0))) % 2 == 0]
        if vocabulary.unruly[rank] and lower_beside(left, rank):  # then each word merges one pair at a time
            word = np.searchsorted(gaps, left)
            left = left[np.append(True, word[1:] != word[:-1])]
            index[rank] = [np.setdiff1d(every, left, assume_unique=True)]
            heappush(waiting, rank)
        right = after[left]
        following = after[right]
        token[left], token[right], pair[right] = rank, -1, NEVER
        after[left], before[following] = following, left
        changed = np.concatenate([left, before[left]])
        pair[changed] = rank_of(token[changed], token[after[changed]])
        enter(changed)
    kept = (token >= 0) & (token != gap)
    return token[kept].astype(np.uint32), np.diff(np.cumsum(kept)[gaps])


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = WORDS):
        import regex

        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode words not met before; one that is a token as a whole stays whole."""
        raw = [word.encode() for word in words]
        whole = np.array([self.vocabulary.ranks.get(word, -1) for word in raw])
        sizes = np.array([len(word) for word in raw])
        parts, counts = [self.ids], np.ones(len(raw), np.int64)
        for group in np.split(np.arange(len(raw)), np.flatnonzero(np.diff(np.cumsum(sizes) // MERGE_BYTES)) + 1):
            merging = group[whole[group] < 0]
            merged, counts[merging] = replay_merges([raw[place] for place in merging.tolist()], self.vocabulary)
            ids = np.repeat(whole[group], counts[group])
            ids[ids < 0] = merged
            parts.append(ids.astype(np.uint32))
        self.ids, self.counts = np.concatenate(parts), np.concatenate([self.counts, counts])

    def number(self, texts: list[str | None]) -> list[np.ndarray]:
        """The words of each text by number; null counts as empty."""
        numbers = self.numbers
        return [
            np.array([numbers.setdefault(word, len(numbers)) for word in self.split(text)] if text else [], np.int32) for text in texts
        ]

    def tokens(self, words: list[np.ndarray]) -> list[bytes]:
        """The token ids of texts given by their words, as four bytes each."""
        if len(self.numbers) > len(self.counts):
            self.learn(list(self.numbers)[len(self.counts) :])
        first = np.cumsum(self.counts) - self.counts
        return [self.ids[B.expand(first[at], self.counts[at])].astype("<u4").tobytes() for at in words]

def encode(documents: DataFrame, vocabulary: Vocabulary, pattern: str = WORDS, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """The token ids of every text, as (id, n_tokens, tokens); null and empty texts have none.

    Rows without an id and rows that repeat stay as they are.  Other columns are
    left out, whatever their names.  Special tokens in a text are ordinary text.
    """

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting, size = Encoder(vocabulary, pattern), [], 0

        def encoded() -> Iterator[pa.RecordBatch]:
            for ids, words in waiting:
                tokens = encoder.tokens(words)
                counts = pa.array([len(of_text) // 4 for of_text in tokens], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, counts, pa.array(tokens, pa.binary())], ["doc", "n", "tokens"])
            waiting.clear()
            if len(encoder.numbers) > REMEMBERED:
                encoder.forget()

        for batch in stream:
            for portion in B.portions(batch, "text", PORTION_BYTES):
                waiting.append((portion.column("doc"), encoder.number(portion.column("text").to_pylist())))
                size += portion.column("text").nbytes
                if size >= MERGED_TEXT:
                    yield from encoded()
                    size = 0
        yield from encoded()

    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "doc bigint, n bigint, tokens binary").toDF(id_column, "n_tokens", "tokens")


def decode(encoded: DataFrame, vocabulary: Vocabulary, tokens_column: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; null ids give null, unknown ids fail the job."""
    starts, place = vocabulary.starts, encoded.columns.index(tokens_column)

    def text_of(tokens: bytes) -> bytes:
        ids = np.frombuffer(tokens, "<u4").astype(np.int64)
        if len(ids) and (ids.max() >= vocabulary.size or (starts[ids] == starts[ids + 1]).any()):
            raise ValueError("a token id is not in the vocabulary")
        return B.gather(vocabulary.text, starts[ids], starts[ids + 1]).tobytes()

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                decoded = [None if tokens is None else text_of(tokens) for tokens in part.column(place).to_pylist()]
                yield part.append_column("decoded", pa.array(decoded, pa.binary()))

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
