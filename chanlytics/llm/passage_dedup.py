"""Remove word passages that a document with a smaller id already has.

Windows of consecutive words are compared exactly.  Neighbouring windows that
share their minimiser (the smallest code among their short word grams) travel
together as one packed string to the minimiser's bucket, so a passage costs
little more than its own text instead of one row per window.  Equal windows
share their minimiser and so meet in one bucket, where sorting brings them
together.

Hot passages are settled before the shuffle: of the strings that repeat within
one portion of the input, only those of the smallest document are sent on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm import batches as B
from chanlytics.llm import segments as S

GRAM = 3
SECOND_BASE = np.uint64(0xA0761D6478BD642F)



def remove_repeated_passages(
    documents: DataFrame, words: int = 13, id_column: str = "doc_id", text_column: str = "text", buckets: int | None = None
) -> DataFrame:
    """Cut every word covered by a ``words``-long window that a smaller id also has.

    Words are runs of characters other than ASCII white space, compared as they
    are.  Windows are judged on the input, not on what is left of it.  Returns
    one row per input row: the id, ``kept_text`` (kept words joined by one
    space), ``n_words`` and ``n_removed``.

    A null or blank text has no words and gives an empty ``kept_text``.  Rows
    with a null id are returned whole and repeat nothing.  Ids should be
    unique; rows that share an id share their removals.  Other columns are
    ignored, whatever their names.

    ``buckets`` defaults to eight times ``spark.sql.shuffle.partitions``; one
    bucket is held in memory at a time.
    """
    if words < GRAM:
        raise ValueError(f"words must be at least {GRAM}")
    if buckets is None:
        buckets = 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    packed = texts.where("doc is not null").mapInArrow(_packer(words, buckets), S.PACKED)
    cut = S.ranges_by_document(texts, packed, _finder(words)).mapInArrow(
        _cut, "doc bigint, kept_text string, n_words bigint, n_removed bigint"
    )
    return cut.withColumnRenamed("doc", id_column)


def _packer(words: int, buckets: int):
    def pack(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for portion in B.portions(batch, "text", S.PORTION_BYTES):
                yield from _pack(portion, words, buckets)

    return pack


def _pack(portion: pa.RecordBatch, words: int, buckets: int) -> Iterator[pa.RecordBatch]:
    data, starts = B.text_bytes(portion.column("text"))
    ids = portion.column("doc").to_numpy(zero_copy_only=False)
    begins, ends = B.word_spans(data, starts)
    row = np.searchsorted(starts, begins, "right") - 1
    if len(begins) < words:
        return
    codes = B.span_codes(data, begins, ends)
    minima = B.rolling_minimum(B.rolling_codes(codes, GRAM), words - GRAM + 1)
    window = np.flatnonzero(row[: len(minima)] == row[words - 1 :])
    if not len(window):
        return
    new = np.ones(len(window), bool)
    new[1:] = (np.diff(window) != 1) | (minima[window[1:]] != minima[window[:-1]])
    heads = np.flatnonzero(new)
    first = window[heads]
    count = np.diff(np.append(heads, len(window))) + words - 1
    doc = ids[row[first]]
    place = first - np.searchsorted(row, row[first])

    # strings of a portion that repeat: all but the smallest document's are settled here
    whole = B.span_codes(codes, first, first + count)
    order = np.lexsort((doc, whole))
    group = np.ones(len(order), bool)
    group[1:] = whole[order[1:]] != whole[order[:-1]]
    least = doc[order[np.flatnonzero(group)]][np.cumsum(group) - 1]
    settled = np.zeros(len(order), bool)
    settled[order] = doc[order] > least
    if settled.any():
        yield S.settled_ranges(int(doc[0]) % buckets, doc[settled], place[settled], count[settled])
    sent = ~settled
    bucket = (minima[first[sent]] % np.uint64(buckets)).astype(np.int64)
    last = first[sent] + count[sent] - 1
    yield from S.packed(data, begins[first[sent]], ends[last], bucket, doc[sent], place[sent], count[sent], b" ")


def _finder(words: int):
    def find(table: pa.Table) -> pa.Table:
        known, table = S.split_settled(table)
        return S.ranges_table([known, _repeated(table, words)] if table.num_rows else [known])

    return find


def _word_codes(data: np.ndarray) -> np.ndarray:
    return B.span_codes(data, *B.word_spans(data, np.array([0, len(data)])))


def _repeated(table: pa.Table, words: int):
    """Ranges of words whose windows also start in a smaller document, within one bucket."""
    codes = np.concatenate([_word_codes(data) for data in S.unpacked(table, b" ")])
    docs, firsts, counts = S.flat(table["docs"]), S.flat(table["firsts"]), S.flat(table["counts"]).astype(np.int64)
    starts = np.cumsum(counts) - counts
    per = counts - words + 1
    window = B.expand(starts, per)
    doc = np.repeat(docs, per)
    code, check = B.rolling_codes(codes, words)[window], B.rolling_codes(codes, words, SECOND_BASE)[window]
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    if (same & (check[order[1:]] != check[order[:-1]])).any():
        order = np.lexsort((check, code))
    new = np.ones(len(order), bool)
    new[1:] = (code[order[1:]] != code[order[:-1]]) | (check[order[1:]] != check[order[:-1]])
    least = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    covered = np.zeros(len(order), bool)
    covered[order] = doc[order] > least
    place = B.expand(firsts.astype(np.int64), per)[covered]
    return doc[covered], place, np.full(len(place), words)


def _cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in stream:
        for portion in B.portions(batch, "text", S.PORTION_BYTES):
            data, starts = B.text_bytes(portion.column("text"))
            begins, ends = B.word_spans(data, starts)
            row = np.searchsorted(starts, begins, "right") - 1
            per_row = np.bincount(row, minlength=portion.num_rows)
            removed = S.covered(portion, np.cumsum(per_row) - per_row, len(begins))
            kept = np.flatnonzero(~removed)
            gone = np.flatnonzero(removed)
            # keep the kept words' bytes and, but for a text's first kept word, the white space before them
            mask = np.zeros(len(data) + 1, bool)
            mask[:-1] = (data != 32) & ((data - np.uint8(9)) > 4)
            mask[B.expand(begins[gone], ends[gone] - begins[gone])] = False
            later = kept[1:][row[kept[1:]] == row[kept[:-1]]]
            spaces = begins[later] - 1
            mask[spaces] = True
            data = data.copy()
            data[spaces] = 32
            lengths = np.concatenate([[0], np.cumsum(mask[:-1])])
            text = pa.LargeStringArray.from_buffers(
                portion.num_rows, pa.py_buffer(lengths[starts].astype(np.int64)), pa.py_buffer(data[mask[:-1]])
            )
            yield pa.RecordBatch.from_arrays(
                [
                    portion.column("doc"),
                    text.cast(pa.string()),
                    pa.array(per_row, pa.int64()),
                    pa.array(np.bincount(row[gone], minlength=portion.num_rows), pa.int64()),
                ],
                ["doc", "kept_text", "n_words", "n_removed"],
            )
