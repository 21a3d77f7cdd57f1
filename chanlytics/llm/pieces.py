"""Encode texts into the pieces of a SentencePiece vocabulary and decode them again.

The segmentation is the one with the highest sum of piece scores, found by
Viterbi's algorithm over batches: the distinct words of a batch are grouped by
length, and all words of a length advance together.  Hashes of their substrings
are looked up among the sorted hashes of the pieces.

A vocabulary trained by merging pairs carries merge ranks as scores; the best
sum then need not be the segmentation that replaying the merges gives, but
decoding returns the text either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm import batches as B

PORTION_BYTES = 1 << 20
#: Bytes of distinct words whose substrings are looked up at once.
WORD_BYTES = 1 << 18
UNKNOWN_PENALTY = 10.0
SPACE, LINE_FEED = 32, 10
FILTER_BITS = 20


@dataclass
class Vocabulary:
    """Pieces as bytes, with a plain space for the piece sign of a space."""

    text: np.ndarray  # all pieces, one after another
    starts: np.ndarray
    scores: np.ndarray
    codes: np.ndarray  # sorted codes of the pieces that texts may match
    ids: np.ndarray  # and their ids
    maybe: np.ndarray  # whether any code begins with these bits
    longest: int
    byte_ids: np.ndarray
    unknown_score: float
    lines_apart: bool  # no piece holds a line feed


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file that has a piece for every byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    pieces, usable, byte_ids = [], [], np.full(256, -1)
    for number in range(count):
        name = model.id_to_piece(number)
        if model.is_byte(number):
            value = int(name[3:5], 16)
            byte_ids[value] = number
            pieces.append(bytes([value]))
        elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
            pieces.append(b"")
        else:
            usable.append(number)
            pieces.append(name.replace("▁", " ").encode())
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary lacks byte pieces, so some texts could not be decoded")
    if any(b" " in pieces[n].lstrip(b" ") for n in usable):
        raise ValueError("pieces that go on after a space within them are not supported")
    scores = np.array([model.get_score(n) for n in range(count)], np.float32)
    ends = np.cumsum([len(p) for p in pieces])
    starts = np.append(0, ends)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    ids = np.array(usable)
    codes = B.span_codes(text, starts[ids], starts[ids + 1])
    order = np.argsort(codes)
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[codes >> np.uint64(64 - FILTER_BITS)] = True
    return Vocabulary(
        text, starts, scores, codes[order], ids[order], maybe, int(np.diff(starts)[ids].max()), byte_ids,
        float(scores[ids].min()) - UNKNOWN_PENALTY, not any(b"\n" in pieces[n] for n in usable),
    )


def _matches(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The piece of each length at each position, or -1; -2 for a character that no piece covers alone."""
    count = len(data)
    spans = B.Spans(data)
    found = np.full((vocabulary.longest + 1, count), -1, np.int32)
    for length in range(1, min(vocabulary.longest, count) + 1):
        begins = np.arange(count - length + 1)
        codes = spans.codes(begins, begins + length)
        at = np.flatnonzero(vocabulary.maybe[codes >> np.uint64(64 - FILTER_BITS)])
        place = np.minimum(np.searchsorted(vocabulary.codes, codes[at]), len(vocabulary.codes) - 1)
        hit = vocabulary.codes[place] == codes[at]
        found[length, at[hit]] = vocabulary.ids[place[hit]]
    width = np.where(data < 128, 1, np.where(data >= 240, 4, np.where(data >= 224, 3, 2)))
    leads = np.flatnonzero((data < 128) | (data >= 192))
    alone = leads[found[np.minimum(width[leads], vocabulary.longest), leads] < 0]
    found[width[alone], alone] = -2
    return found


def _segment(data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of every word, one after another, and where each word's begin."""
    found = _matches(data, vocabulary)
    scores = np.concatenate([vocabulary.scores, [vocabulary.unknown_score, -np.inf]]).astype(np.float64)  # -2, -1
    sizes = np.diff(starts)
    words, ends, widths, ids = [], [], [], []
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = int(sizes[group[0]]) if len(group) else 0
        if not size:
            continue
        first = starts[group]
        best = np.full((len(group), size + 1), -np.inf, np.float64)
        best[:, 0] = 0
        width = np.zeros((len(group), size + 1), np.int16)
        for end in range(1, size + 1):
            lengths = np.arange(min(end, vocabulary.longest), 0, -1)  # of equal sums the longest last piece wins
            begins = end - lengths
            sums = best[:, begins] + scores[found[lengths, first[:, None] + begins]]
            top = sums.argmax(1)
            best[:, end] = sums[np.arange(len(group)), top]
            width[:, end] = lengths[top]
        at, open_ = np.full(len(group), size), np.arange(len(group))
        while len(open_):
            step = width[open_, at[open_]].astype(np.int64)
            words.append(group[open_])
            ends.append(at[open_].copy())
            at[open_] -= step
            widths.append(step)
            ids.append(found[step, first[open_] + at[open_]])
            open_ = open_[at[open_] > 0]
    word, end, width, ids = (np.concatenate(x) for x in (words, ends, widths, ids))
    order = np.argsort(starts[word] + end)
    word, end, width, ids = word[order], end[order], width[order], ids[order]
    # characters without a piece become their bytes
    copies = np.where(ids == -2, width, 1)
    byte = data[B.expand(starts[word] + end - width, copies)]
    out = np.repeat(ids, copies)
    out = np.where(out == -2, vocabulary.byte_ids[byte], out).astype(np.int32)
    return out, np.append(0, np.cumsum(np.bincount(word, copies, len(sizes)))).astype(np.int64)


def encode_batch(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Lists of piece ids; null for a null text."""
    data, starts = B.text_bytes(column)
    filled = np.diff(starts) > 0
    data = np.insert(data, starts[:-1][filled], SPACE)
    starts = starts + np.append(0, np.cumsum(filled))
    begins = data == SPACE
    begins[1:] &= data[:-1] != SPACE
    if vocabulary.lines_apart:
        feed = data == LINE_FEED
        begins |= feed
        begins[1:] |= feed[:-1]
    begins[starts[:-1][filled]] = True
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(data))[: len(first)]
    _, one, which = np.unique(B.span_codes(data, first, last), return_index=True, return_inverse=True)
    parts, counts, done = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    sizes = last[one] - first[one]
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // WORD_BYTES)) + 1
    for part in np.split(np.arange(len(one)), edges):
        if len(part):
            text = B.gather(data, first[one[part]], last[one[part]])
            ids, where = _segment(text, np.append(0, np.cumsum(sizes[part])), vocabulary)
            parts.append(ids)
            counts.append(np.diff(where))
    ids, counts = np.concatenate(parts), np.concatenate(counts)
    offsets = np.cumsum(counts) - counts
    pieces = ids[B.expand(offsets[which], counts[which])]
    row = np.searchsorted(first, starts)
    ends = np.append(0, np.cumsum(counts[which]))[row]
    mask = pa.compute.is_null(column)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces, pa.int32()), mask=mask)


def decode_batch(column: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Texts of lists of piece ids; bytes that form no character are replaced; null for a null list."""
    counts = np.nan_to_num(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    ids = column.flatten().to_numpy(zero_copy_only=False)
    begins, ends = vocabulary.starts[ids], vocabulary.starts[ids + 1]
    data = B.gather(vocabulary.text, begins, ends)
    starts = np.append(0, np.cumsum(ends - begins))[np.append(0, np.cumsum(counts))]
    lead = starts[:-1][np.diff(starts) > 0]
    lead = lead[data[lead] == SPACE]
    keep = np.ones(len(data), bool)
    keep[lead] = False
    offsets = np.append(0, np.cumsum(keep))[starts].astype(np.int64)
    data = data[keep]
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    try:
        texts = texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())
    return pa.compute.if_else(pa.compute.is_null(column), pa.scalar(None, pa.string()), texts)


def encode(documents: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The piece ids of every text, as (id, text, pieces).

    A space goes before each text that is not empty, as the vocabulary expects.
    An empty text has no pieces and a null text gives null.  Other columns are
    left out, whatever their names.
    """

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for portion in B.portions(batch, "text", PORTION_BYTES):
                yield portion.append_column("pieces", encode_batch(portion.column("text"), vocabulary))

    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "doc bigint, text string, pieces array<int>").toDF(id_column, text_column, "pieces")


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", pieces_column: str = "pieces") -> DataFrame:
    """The text of every list of piece ids, as (id, pieces, decoded)."""

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield part.append_column("decoded", decode_batch(part.column("pieces"), vocabulary))

    lists = encoded.select(F.col(id_column).cast("bigint").alias("doc"), F.col(pieces_column).alias("pieces"))
    return lists.mapInArrow(run, "doc bigint, pieces array<int>, decoded string").toDF(id_column, pieces_column, "decoded")
