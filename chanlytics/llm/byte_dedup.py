"""Remove byte strings that already stand earlier in the corpus, by suffix arrays.

Every string of a fixed length is compared, wherever it starts.  Neighbouring
starts that share their minimiser (the smallest code among their short grams)
travel as one segment to the minimiser's bucket.  Equal strings share their
minimiser, so a bucket sees all copies.  There, segments that no other shares a
minimiser with are left out, equal segments are settled as wholes, and the rest
is cut into shards of bounded size: each gets a suffix array by Larsson-Sadakane
refinement and common prefixes by Kasai's algorithm, and binary search carries
what one shard holds over to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm import batches as B
from chanlytics.llm import segments as S
from chanlytics.llm import suffix_arrays as A

GRAM = 12
SHARD_BYTES = 4 << 20


def remove_repeated_bytes(
    documents: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text", buckets: int | None = None
) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document.  Strings never cross documents and are judged on the input, not on
    what is left.  Returns one row per input row: the id, ``kept`` (the remaining
    UTF-8 bytes, binary since a cut may fall within a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).

    A null text counts as empty.  Rows with a null id are returned whole and
    repeat nothing.  Ids should be unique; rows that share an id share their
    removals.  Other columns are ignored, whatever their names.

    ``buckets`` defaults to eight times ``spark.sql.shuffle.partitions``; one
    bucket is held in memory at a time.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    if buckets is None:
        buckets = 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    packed = texts.where("doc is not null").mapInArrow(_packer(length, buckets), S.PACKED)
    cut = S.ranges_by_document(texts, packed, _finder(length)).mapInArrow(
        _cut, "doc bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    )
    return cut.withColumnRenamed("doc", id_column)


def _gram_codes(data: np.ndarray) -> np.ndarray:
    return B.rolling_codes(data + np.uint16(1), GRAM)


def _packer(length: int, buckets: int):
    def pack(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for portion in B.portions(batch, "text", S.PORTION_BYTES):
                yield from _pack(portion, length, buckets)

    return pack


def _pack(portion: pa.RecordBatch, length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    data, starts = B.text_bytes(portion.column("text"))
    if len(data) < length:
        return
    minima = B.rolling_minimum(_gram_codes(data), length - GRAM + 1)
    inside = np.ones(len(data), bool)
    tails = np.maximum(starts[:-1], starts[1:] - length + 1)
    inside[B.expand(tails, starts[1:] - tails)] = False
    window = np.flatnonzero(inside)
    if not len(window):
        return
    new = np.ones(len(window), bool)
    new[1:] = (np.diff(window) != 1) | (minima[window[1:]] != minima[window[:-1]])
    heads = np.flatnonzero(new)
    first = window[heads]
    count = np.diff(np.append(heads, len(window))) + length - 1
    row = np.searchsorted(starts, first, "right") - 1
    doc = portion.column("doc").to_numpy(zero_copy_only=False)[row]
    place = first - starts[row]

    later = _later_copies(B.span_codes(data, first, first + count), doc, place)
    if later.any():
        yield S.settled_ranges(int(doc[0]) % buckets, doc[later], place[later], count[later])
    sent = ~later
    bucket = (minima[first[sent]] % np.uint64(buckets)).astype(np.int64)
    yield from S.packed(data, first[sent], first[sent] + count[sent], bucket, doc[sent], place[sent], count[sent], b"")


def _later_copies(whole: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which segments equal one that starts earlier."""
    order = np.lexsort((place, doc, whole))
    later = np.zeros(len(order), bool)
    later[order[1:]] = whole[order[1:]] == whole[order[:-1]]
    return later


def _finder(length: int):
    def find(table: pa.Table) -> pa.Table:
        known, table = S.split_settled(table)
        return S.ranges_table([known, *_repeated(table, length)] if table.num_rows else [known])

    return find


def _repeated(table: pa.Table, length: int) -> list[tuple]:
    """Ranges of bytes that also start earlier, within one bucket."""
    doc, place, count = S.flat(table["docs"]), S.flat(table["firsts"]), S.flat(table["counts"]).astype(np.int64)
    alone, sides, owners, whole, texts, done = [], [], [], [], [], 0
    for data in S.unpacked(table, b""):
        upto = done + np.searchsorted(np.cumsum(count[done:]), len(data), "right")
        begins = np.cumsum(count[done:upto]) - count[done:upto]
        grams = np.append(_gram_codes(data), np.zeros(GRAM - 1, np.uint64))
        edges = np.stack([begins, begins + length - GRAM + 1], 1).ravel()
        least = np.minimum.reduceat(grams, edges)[::2]
        same = grams == np.repeat(least, count[done:upto])
        alone.append(np.add.reduceat(same, begins, dtype=np.int64) < 2)
        spots = np.flatnonzero(same)
        owner = np.searchsorted(begins, spots, "right") - 1
        spans = B.Spans(data)
        sides.append(_sides(spans, begins[owner], count[done:upto][owner], spots, length))
        owners.append(done + owner)
        whole.append(spans.codes(begins, begins + count[done:upto]))
        texts.append(data)
        done = upto
    later = _later_copies(np.concatenate(whole), doc, place)
    parts = [(doc[later], place[later], count[later])]

    # a string can only repeat where its minimiser does, in the same segment or, with one of its sides, in another
    shared = ~np.concatenate(alone)
    owner = np.concatenate(owners)
    first = ~later[owner]
    owner = owner[first]
    for side in np.concatenate(sides, axis=1)[:, first]:
        _, group, size = np.unique(side, return_inverse=True, return_counts=True)
        shared[owner[(size[group] > 1) & (side != 0)]] = True
    rest = np.flatnonzero(shared & ~later)
    rest = rest[np.lexsort((place[rest], doc[rest]))]
    begins = np.cumsum(count) - count
    data = np.concatenate(texts)
    earlier: list[tuple] = []
    shard = np.cumsum(count[rest]) // SHARD_BYTES
    for part in np.split(rest, np.flatnonzero(np.diff(shard)) + 1):
        if len(part):
            text = B.gather(data, begins[part], begins[part] + count[part])
            parts.append(_shard(text, doc[part], place[part], count[part], length, earlier))
    return parts


def _sides(spans: B.Spans, begins, count, spot, length: int) -> np.ndarray:
    """Codes of the longer reach that a string must have on one side of its minimiser, each way; zero beyond a segment.

    Two equal strings hold the minimiser at the same place, so that they agree
    on half of the remaining bytes before it or after it.  A segment can hold it
    at several places, and any of them can be the one in the string.
    """
    reach = (length - GRAM + 1) // 2
    out = np.zeros((2, len(begins)), np.uint64)
    for side, (first, last) in enumerate(((spot - reach, spot + GRAM), (spot, spot + GRAM + reach))):
        inside = (first >= begins) & (last <= begins + count)
        out[side, inside] = spans.codes(first[inside], last[inside])
    return out


def _shard(text, doc, place, count, length: int, earlier: list[tuple]) -> tuple:
    """Ranges of one shard that start earlier in it or in an earlier shard, which it then joins."""
    keys = A.prefix_keys(text)
    order, rank = A.suffix_array(keys, length)
    shared = A.common_prefixes(text, order, rank, length)
    per = count - length + 1
    starts = B.expand(np.cumsum(count) - count, per)
    real = np.zeros(len(text), bool)
    real[starts] = True

    group = np.cumsum(shared < length)  # equal strings stand together
    keep = real[order]
    positions, group = order[keep], group[keep]
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    heads = np.flatnonzero(new)
    first = np.minimum.reduceat(positions, heads)
    number = np.cumsum(new) - 1
    known = np.zeros(len(first), bool)
    for other_keys, ordered in earlier:
        open_ = np.flatnonzero(~known)
        known[open_] = A.found_in(keys, first[open_], other_keys, ordered, length)
    earlier.append((keys, first))

    repeated = np.zeros(len(text), bool)
    repeated[positions] = (positions != first[number]) | known[number]
    gone = repeated[starts]
    at = B.expand(place.astype(np.int64), per)[gone]
    return np.repeat(doc, per)[gone], at, np.full(len(at), length)


def _cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in stream:
        for portion in B.portions(batch, "text", S.PORTION_BYTES):
            data, starts = B.text_bytes(portion.column("text"))
            gone = S.covered(portion, starts[:-1], len(data))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = starts[:-1][starts[:-1] < len(data)]
            begins[edges] = gone[edges]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[starts]) for x in (gone, begins))
            sizes = np.diff(starts)
            offsets = np.concatenate([[0], np.cumsum(sizes - removed)])
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), portion.num_rows, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [portion.column("doc"), kept.cast(pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                ["doc", "kept", "n_bytes", "n_removed", "n_spans"],
            )
