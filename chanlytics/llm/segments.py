"""Strings cut from texts that travel to buckets, packed and compressed.

One row carries many strings: their bytes as one compressed value, and for each
the document it comes from, where it starts there and how long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text handled at once; numpy needs some thirty bytes for each byte of it.
PORTION_BYTES = 4 << 20
#: Text of a bucket handled at once; arrays of this size stay in the processor's cache.
CHUNK_BYTES = 1 << 19

PACKED = "bucket int, text binary, text_bytes long, docs array<bigint>, firsts array<int>, counts array<int>, settled boolean"
RANGES = "doc bigint, first int, stop int"


def packed(data, begins, ends, bucket, doc, place, count, glue: bytes) -> Iterator[pa.RecordBatch]:
    """Deal spans of ``data`` to their buckets: one row for each bucket."""
    order = np.argsort(bucket, kind="stable")
    bucket, doc, place, count = bucket[order], doc[order], place[order], count[order]
    raw = data.tobytes()
    spans = list(zip(begins[order].tolist(), ends[order].tolist()))
    edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(order)]
    rows, codec = [], pa.Codec("zstd", compression_level=3)
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            text = glue.join([raw[a:b] for a, b in spans[start:stop]])
            part = slice(start, stop)
            squeezed = codec.compress(text, asbytes=True)
            rows.append((int(bucket[start]), squeezed, len(text), doc[part], place[part], count[part], False))
    if rows:
        yield _batch(rows)


def settled_ranges(bucket: int, doc, place, count) -> pa.RecordBatch:
    """Ranges already known to repeat, which only pass through a bucket."""
    return _batch([(bucket, None, 0, *joined(doc, place, count), True)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.bool_()]
    names = ["bucket", "text", "text_bytes", "docs", "firsts", "counts", "settled"]
    columns = []
    for kind, values in zip(kinds, zip(*rows)):
        if pa.types.is_list(kind):
            offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
            flat = pa.array(np.concatenate(values), kind.value_type, safe=False)
            columns.append(pa.ListArray.from_arrays(pa.array(offsets), flat))
        else:
            columns.append(pa.array(values, kind))
    return pa.RecordBatch.from_arrays(columns, names)


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def unpacked(table: pa.Table, glue: bytes) -> Iterator[np.ndarray]:
    """The bytes of a bucket's strings, a few megabytes at a time; rows stay whole."""
    texts, size = [], 0
    for text, length in zip(table.column("text"), table.column("text_bytes").to_pylist()):
        texts.append(pa.decompress(text.as_buffer(), length, "zstd", asbytes=True))
        size += length
        if size >= CHUNK_BYTES:
            yield np.frombuffer(glue.join(texts), np.uint8)
            texts, size = [], 0
    if texts:
        yield np.frombuffer(glue.join(texts), np.uint8)


def joined(doc, first, count):
    """Merge ranges of one document that touch or overlap."""
    order = np.lexsort((first, doc))
    doc, first, stop = doc[order], first[order], (first + count)[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (first[1:] > stop[:-1])
    heads = np.flatnonzero(new)
    return doc[heads], first[heads], np.maximum.reduceat(stop, heads) - first[heads]


def split_settled(table: pa.Table) -> tuple[tuple, pa.Table]:
    """A bucket's ranges that are settled, and its rows with strings to compare."""
    known = table.filter(table.column("settled"))
    return (flat(known["docs"]), flat(known["firsts"]), flat(known["counts"])), table.filter(
        pa.compute.invert(table.column("settled"))
    )


def ranges_table(parts: list[tuple]) -> pa.Table:
    """Ranges of all parts as rows, joined where they touch."""
    doc, first, count = (np.concatenate(x) for x in zip(*parts))
    if len(doc):
        doc, first, count = joined(doc, first, count)
    return pa.table(
        {"doc": pa.array(doc, pa.int64()), "first": pa.array(first, pa.int32()), "stop": pa.array(first + count, pa.int32())}
    )


def covered(portion: pa.RecordBatch, row_starts: np.ndarray, total: int) -> np.ndarray:
    """Which of a portion's words or bytes lie in the ranges (firsts, stops) of their row."""
    firsts, stops = portion.column("firsts"), portion.column("stops")
    counts = np.nan_to_num(pa.compute.list_value_length(firsts).to_numpy(zero_copy_only=False)).astype(np.int64)
    base = np.repeat(row_starts, counts)
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, base + firsts.flatten().to_numpy(zero_copy_only=False), 1)
    np.add.at(change, base + stops.flatten().to_numpy(zero_copy_only=False), -1)
    return np.cumsum(change[:-1], dtype=np.int32) > 0


def ranges_by_document(texts: DataFrame, packed_rows: DataFrame, find) -> DataFrame:
    """Compare the strings of each bucket and put the ranges found beside their document's text."""
    ranges = packed_rows.groupBy("bucket").applyInArrow(find, RANGES)
    by_doc = ranges.groupBy("doc").agg(F.collect_list(F.struct("first", "stop")).alias("ranges"))
    by_doc = by_doc.select("doc", F.col("ranges.first").alias("firsts"), F.col("ranges.stop").alias("stops"))
    return texts.join(by_doc, "doc", "left")
