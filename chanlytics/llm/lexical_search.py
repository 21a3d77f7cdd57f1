"""Rank all documents for each query by the words they share, skipping documents that cannot rank.

One pass over the documents writes the index: for each segment of documents, in
which of them each query term stands and how often.  From the counts of all
segments follow the weights of the terms, and from these the impact of a term on
a document's score.

Each segment is then searched by MaxScore with bounds on pairs.  For each pair of
terms that a query puts together, the documents of a segment that hold both give
the highest joint impact.  That is often far below the sum of the two terms' own
maxima, so more terms turn out too weak to bring a document among the best: only
documents with one of the other terms are scored, and only while they can still
rank.  Thresholds are carried from segment to segment within a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm import batches as B
from chanlytics.llm.scratch import Scratch
from chanlytics.operators.ranking import top_k

PORTION_BYTES = 4 << 20
#: Documents and postings of a segment, at most (but for those of one portion), and queries searched at once.
SEGMENT_DOCS, SEGMENT_POSTINGS, QUERIES = 1 << 17, 1 << 22, 4096
#: Letters and digits; every character beyond ASCII counts as one.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Rankings of so many parts are merged, so that no task gets all candidates of a query.
PARTS = 64
NO_ID = np.iinfo(np.int64).max

SEGMENT = "ids array<bigint>, lengths array<int>, total bigint, terms array<int>, counts array<int>, docs array<int>, tfs array<int>"


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the code of every term of a column of texts."""
    data, starts = B.text_bytes(column)
    begins, ends = B.runs(IN_TERM[data], starts)
    return np.searchsorted(starts, begins, "right") - 1, B.span_codes(B.lower_case(data), begins, ends)


@dataclass
class Queries:
    """A bounded number of queries, by numbers of their distinct terms."""

    ids: list
    codes: np.ndarray  # sorted codes of all terms
    terms: list[np.ndarray]  # terms of each query
    repeats: list[np.ndarray]  # and how often it has them


def _queries(rows: list) -> Queries:
    row, code = terms(pa.array([text for _, text in rows], pa.string()))
    codes, number = np.unique(code, return_inverse=True)
    edges = np.searchsorted(row, np.arange(1, len(rows)))
    counted = [np.unique(part, return_counts=True) for part in np.split(number, edges)]
    return Queries([name for name, _ in rows], codes, [one for one, _ in counted], [other for _, other in counted])


def index_segments(documents: DataFrame, codes: np.ndarray) -> DataFrame:
    """Segments of ``documents`` (doc, text) with the postings of the terms of these codes.

    Documents without any term are left out.
    """

    def postings(portion: pa.RecordBatch) -> tuple:
        row, code = terms(portion.column("text"))
        lengths = np.bincount(row, minlength=portion.num_rows)
        place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        found = codes[place] == code if len(codes) else np.zeros(len(code), bool)
        key, tf = np.unique(row[found] * np.int64(max(len(codes), 1)) + place[found], return_counts=True)
        doc, term = np.divmod(key, max(len(codes), 1))
        ids = portion.column("doc").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        filled = lengths > 0
        return ids[filled], lengths[filled], (np.cumsum(filled) - 1)[doc], term, tf

    def segment(parts: list[tuple]) -> pa.RecordBatch:
        before = np.cumsum([0, *(len(part[0]) for part in parts)])
        ids, lengths = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
        doc = np.concatenate([part[2] + first for part, first in zip(parts, before)])
        term, tf = (np.concatenate([part[i] for part in parts]) for i in (3, 4))
        order = np.argsort(term, kind="stable")
        names, counts = np.unique(term, return_counts=True)
        values = [ids, lengths, int(lengths.sum()), names, counts, doc[order], tf[order]]
        kinds = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), *[pa.list_(pa.int32())] * 4]
        columns = ["ids", "lengths", "total", "terms", "counts", "docs", "tfs"]
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, kinds)], columns)

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in stream:
            for portion in B.portions(batch, "text", PORTION_BYTES):
                parts.append(postings(portion))
                if sum(len(part[0]) for part in parts) >= SEGMENT_DOCS or sum(len(part[2]) for part in parts) >= SEGMENT_POSTINGS:
                    yield segment(parts)
                    parts = []
        if parts:
            yield segment(parts)

    return documents.mapInArrow(run, SEGMENT)


class Segment:
    """The impacts of a segment's postings, with the maxima of terms and of pairs."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, total: int):
        self.ids = np.array(row["ids"], np.int64)
        lengths = np.array(row["lengths"], np.int64)
        self.docs = np.array(row["docs"], np.int64)
        names, tf = np.array(row["terms"], np.int64), np.array(row["tfs"], np.int64)
        counts = np.array(row["counts"], np.int64)
        slack = 100 - 25 + 25 * lengths * documents // max(total, 1)
        self.impacts = np.repeat(weights[names], counts) * (1_000_000_000 * tf // (1000 * tf + 12 * slack[self.docs]))
        self.first, self.count = np.zeros(len(weights), np.int64), np.zeros(len(weights), np.int64)
        self.first[names], self.count[names] = np.cumsum(counts) - counts, counts
        self.highest = np.zeros(len(weights), np.int64)
        if len(names):
            self.highest[names] = np.maximum.reduceat(self.impacts, self.first[names])
        self.joint: dict[tuple[int, int], int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.first[term], self.first[term] + self.count[term])
        return self.docs[part], self.impacts[part]

    def impact_in(self, term: int, docs: np.ndarray) -> np.ndarray:
        """The term's impact on each of these documents, 0 where it is missing."""
        held, impacts = self.postings(term)
        if not len(held):
            return np.zeros(len(docs), np.int64)
        place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[place] == docs, impacts[place], 0)

    def join_pairs(self, pairs: set[tuple[int, int]]) -> None:
        """Intersect the documents of each pair and keep the highest joint impact; 0 if no document has both."""
        for one, other in pairs:
            if self.count[one] and self.count[other]:
                few, many = sorted((one, other), key=self.count.__getitem__)
                docs, impacts = self.postings(few)
                beside = self.impact_in(many, docs)
                self.joint[one, other] = int(np.where(beside > 0, impacts + beside, 0).max())

    def bound(self, unit: tuple, repeats: dict[int, int]) -> int:
        """The most that the terms of a unit (one term, or a pair) can add to a document's score."""
        alone = [repeats[term] * int(self.highest[term]) for term in unit]
        if len(unit) == 1 or not (joint := self.joint.get(unit, 0)):
            return max(alone)
        further = sum((repeats[term] - 1) * int(self.highest[term]) for term in unit)
        return max(*alone, joint + further)


class Ranking:
    """The best ``k`` documents of one query so far."""

    def __init__(self, terms_: np.ndarray, repeats: np.ndarray, weights: np.ndarray, k: int):
        self.k, self.repeats = k, dict(zip(terms_.tolist(), repeats.tolist()))
        common_first = sorted(self.repeats, key=lambda term: (weights[term], term))
        self.units = [tuple(common_first[at : at + 2]) for at in range(0, len(common_first), 2)]
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def search(self, segment: Segment) -> None:
        least = int(self.scores[-1]) if len(self.scores) == self.k else 1
        units = sorted(((segment.bound(unit, self.repeats), unit) for unit in self.units), reverse=True)
        rest = sum(bound for bound, _ in units)  # what the units still to come can add
        scores = np.zeros(len(segment.ids), np.int64)
        while units and rest >= least:  # a document without any unit so far may still rank
            bound, unit = units.pop(0)
            for term in unit:
                docs, impacts = segment.postings(term)
                scores[docs] += self.repeats[term] * impacts
            rest -= bound
        docs = np.flatnonzero((scores > 0) & (scores + rest >= least))
        scores = scores[docs]
        for bound, unit in units:
            if not len(docs):
                return
            scores = scores + sum(self.repeats[term] * segment.impact_in(term, docs) for term in unit)
            rest -= bound
            able = scores + rest >= least
            docs, scores = docs[able], scores[able]
        ids, scores = np.append(self.ids, segment.ids[docs]), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def _best_of_segments(segments: DataFrame, queries: Queries, weights: np.ndarray, documents: int, total: int, k: int) -> DataFrame:
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(*query, weights, k) for query in zip(queries.terms, queries.repeats)]
        pairs = {unit for ranking in rankings for unit in ranking.units if len(unit) == 2}
        for batch in stream:
            for place in range(batch.num_rows):
                row = {name: batch.column(name)[place].values if name != "total" else None for name in batch.schema.names}
                segment = Segment(row, weights, documents, total)
                segment.join_pairs(pairs)
                for ranking in rankings:
                    ranking.search(segment)
        number = np.repeat(np.arange(len(rankings)), [len(ranking.ids) for ranking in rankings])
        if len(number):
            ids, scores = (np.concatenate([getattr(ranking, name) for ranking in rankings]) for name in ("ids", "scores"))
            names = pa.array(queries.ids, pa.int64()).take(pa.array(number))
            columns = [pa.array(number, pa.int32()), names, pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["number", "item", "doc", "score"])

    return segments.mapInArrow(run, "number int, item bigint, doc bigint, score bigint")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text",
                   item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every item, as (item id, rank, id, score).

    Terms are runs of letters and digits with A-Z in lower case.  A term weighs
    floor(1000 ln((2N+2) / (2df+1))); a document's score sums, over the terms of the
    item with repeats, the weight times a fraction (in millionths) that grows with
    the term's count in the document and falls with the document's length.  Equal
    scores rank by id, those without an id last.  Documents with score 0 and null or
    empty texts never rank, and an item without terms has no rows; each repeated
    row counts as an item or a document of its own.

    Items are searched in blocks of a fixed number, each with a pass over the
    documents, so any number of items is possible.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "lexical-search")
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    rows = items.select(F.col(item_id_column).cast("bigint"), item_text_column).toLocalIterator()
    ranked = None
    while (block := list(islice(rows, QUERIES))) or ranked is None:
        best = _rank_block(texts, _queries([tuple(row) for row in block]), k, scratch)
        ranked = best if ranked is None else ranked.union(best)
    return ranked.toDF(item_id_column, "rank", id_column, "score")


def _rank_block(texts: DataFrame, queries: Queries, k: int, scratch: Scratch) -> DataFrame:
    segments = scratch.store(index_segments(texts, queries.codes))
    documents, total = segments.agg(F.sum(F.size("ids").cast("bigint")), F.sum("total")).first()
    held = segments.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts"))
    df = dict(map(tuple, held.collect()))  # one row for each term of these queries
    documents, total = documents or 0, total or 0
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df.get(term, 0) + 1))) for term in range(len(queries.codes))]
    found = _best_of_segments(segments, queries, np.array(weights, np.int64), documents, total, k)
    order = [F.col("score").desc(), F.col("doc").asc_nulls_last()]
    parted = found.withColumn("part", F.pmod(F.hash("doc"), F.lit(PARTS)))
    best = top_k(top_k(parted, ["number", "part"], order, k), ["number"], order, k)
    return best.select("item", F.col("rank").cast("int"), "doc", "score")
