"""Group near-copies of documents by ProbMinHash signatures of weighted word shingles.

A document is the multiset of its five-word shingles.  Each shingle sends
arrivals of a Poisson process whose rate is its count; every arrival falls on a
random slot of the signature, which keeps the earliest.  A shingle stops as soon
as its next arrival comes later than every slot of its document.  Two documents
agree on a slot with the probability Jaccard similarity of their shingles.

Bands of slots bring likely copies together, and an exact similarity decides.
Equal texts count once.  Within a band's bucket, texts link to the smallest id,
and those that do not fit it to the texts most like them, so a few pairs for each
text join most of a group.  Where a bucket still holds several components, its
texts meet in blocks, which compare all likely pairs across components on the spot
and give back links only: pages of one template may be unlike in very many pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm import batches as B
from chanlytics.llm.components import connected_components
from chanlytics.llm.scratch import Scratch

SHINGLE = 5
BANDS, ROWS = 18, 5
SLOTS = BANDS * ROWS
PORTION_BYTES = 1 << 20
#: Signature agreement at which a text is tied to its bucket's smallest id without looking further.
SAFE_MARGIN = 0.06
#: Texts of one bucket compared at once, and their bytes.
BLOCK = 2048
BLOCK_BYTES = 16 << 20


def near_copy_groups(
    documents: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The group of near-copies each document belongs to, as (id, group_id).

    Two documents are linked if the probability Jaccard similarity of their
    five-word shingles, weighted by count, is at least ``similarity``; a group
    is everything reachable by links, named by its smallest id.  Texts of one to
    four words count as a single shingle.  Null and blank texts stand alone, as
    do rows with a null id.  Ids should be unique; rows that share an id get one
    group.  Other columns are ignored, whatever their names.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "near-copies")
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    signed = scratch.store(
        texts.where("doc is not null").mapInArrow(_sign, "doc bigint, size bigint, whole bigint, whole2 bigint, signature binary, bands array<bigint>")
    )
    # equal texts have equal signatures: the smallest id stands for all of them
    distinct = signed.where("whole is not null").groupBy("whole", "whole2").agg(F.min("doc").alias("first"))
    same = signed.where("whole is not null").join(distinct, ["whole", "whole2"]).select("doc", "first")
    same = scratch.store(same.where("doc <> first"), once=True)

    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = (
        signed.where("whole is not null")
        .join(same.select("doc").distinct(), "doc", "left_anti")
        .select("doc", "size", "signature", F.explode("bands").alias("key"))
        .withColumn("bucket", F.pmod("key", F.lit(buckets)))
    )
    pairs = keys.drop("size").groupBy("bucket").applyInArrow(_likely_pairs(similarity), "one bigint, other bigint").distinct()
    pairs = scratch.store(pairs, once=True)
    # all texts that share a band are in some pair: they are fetched once, for both comparisons
    paired = scratch.store(pairs.select(F.explode(F.array("one", "other")).alias("doc")).distinct(), once=True)
    likely = scratch.store(texts.join(paired, "doc", "left_semi"), once=True)
    links = connected_components(scratch.store(_alike(pairs, likely, similarity), once=True), "one", "other")
    more = scratch.store(_links_across(keys, links, signed, likely, similarity, buckets), once=True)
    near = links.select("component", "node").union(more).toDF("one", "other")
    groups = connected_components(near.union(same), "one", "other")
    named = texts.select("doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    return named.select(F.col("doc").alias(id_column), F.coalesce("component", "doc").alias("group_id"))


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts have at least that similarity."""
    return (
        pairs.join(texts.toDF("one", "text_one"), "one")
        .join(texts.toDF("other", "text_other"), "other")
        .mapInArrow(_verify(similarity), "one bigint, other bigint")
    )


def _links_across(keys: DataFrame, links: DataFrame, signed: DataFrame, texts: DataFrame, similarity: float, buckets: int) -> DataFrame:
    """Links between texts that share a band but no component; large bands are dealt out in pairs of blocks.

    Each text is fetched once, with its few bands that hold several components, and
    goes to every block it has to meet.
    """
    known = keys.select("key", "doc", "size").join(links.withColumnRenamed("node", "doc"), "doc", "left")
    known = known.withColumn("component", F.coalesce("component", "doc"))
    mixed = known.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_BYTES)).alias("blocks"),
    )
    mixed = mixed.where("low < high").select("key", "blocks")
    wanted = known.join(mixed, "key").groupBy("doc", "component").agg(F.collect_set(F.struct("key", "blocks")).alias("shared"))
    fetched = texts.join(wanted, "doc").join(signed.select("doc", "signature", "bands"), "doc")
    dealt = fetched.select("doc", "component", "signature", "bands", "text", F.inline("shared")).withColumn("own", F.pmod(F.xxhash64("doc"), "blocks"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("key", "doc", "component", "signature", "bands", "text", "own", F.least("own", "with").alias("row"), F.greatest("own", "with").alias("column"))
    dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64("key", "row", "column"), F.lit(4 * buckets)))
    return dealt.groupBy("bucket").applyInArrow(_find_across(similarity), "one bigint, other bigint").distinct()


def keep_one_of_each_group(documents: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that are near-copies of one with a smaller id; rows with a null id stay."""
    groups = near_copy_groups(documents, similarity, id_column, text_column)
    copies = groups.where(F.col(id_column) != F.col("group_id")).select(id_column).distinct()
    return documents.join(copies, id_column, "left_anti").select(documents.columns)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple, np.ndarray]:
    """Row and code of every shingle of a column of texts; each row's two codes of all its words, and word count."""
    data, starts = B.text_bytes(column)
    begins, ends = B.word_spans(data, starts)
    row = np.searchsorted(starts, begins, "right") - 1
    codes = B.span_codes(data, begins, ends)
    counts = np.bincount(row, minlength=len(starts) - 1)
    first = np.cumsum(counts) - counts
    whole, second = (B.span_codes(x, first, first + counts) for x in (codes, B.mix(codes)))
    rolled = B.rolling_codes(codes, SHINGLE)
    inside = np.flatnonzero(row[: len(rolled)] == row[SHINGLE - 1 :]) if len(rolled) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    return np.concatenate([row[inside], short]), np.concatenate([rolled[inside], whole[short]]), (whole, second), counts


def weighted(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every row with their counts, in the order of rows and codes."""
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    heads = np.flatnonzero(new)
    return row[heads], code[heads], np.diff(np.append(heads, len(row)))


def signatures(row: np.ndarray, code: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """For each row and slot the shingle that arrives there first; zero for rows without shingles."""
    earliest = np.full(rows * SLOTS, np.inf)
    winner = np.zeros(rows * SLOTS, np.uint64)
    base, time, turn = row * SLOTS, np.zeros(len(row)), 0
    while len(code):
        turn += 1
        drawn = B.mix(code + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log1p((drawn >> np.uint64(11)) * -(2.0**-53)) / weight
        slot = base + (B.mix(drawn) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        winner[slot[won]] = code[won]
        latest = earliest.reshape(rows, SLOTS).max(1)
        going = time < latest[base // SLOTS]
        base, code, weight, time = base[going], code[going], weight[going], time[going]
    return winner.reshape(rows, SLOTS)


def _sign(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in stream:
        for portion in B.portions(batch, "text", PORTION_BYTES):
            count = portion.num_rows
            row, code, (whole, second), words = shingles(portion.column("text"))
            signature = signatures(*weighted(row, code), count)
            bands = np.stack(
                [B.span_codes(signature[:, k * ROWS : (k + 1) * ROWS].ravel(), np.arange(count) * ROWS, np.arange(1, count + 1) * ROWS) + np.uint64(k) for k in range(BANDS)],
                1,
            )
            blank = words == 0
            short = np.frombuffer((signature & np.uint64(255)).astype(np.uint8).tobytes(), np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    portion.column("doc"),
                    pc.coalesce(pc.binary_length(portion.column("text")).cast(pa.int64()), pa.scalar(0, pa.int64())),
                    pa.array(whole.view(np.int64), mask=blank),
                    pa.array(second.view(np.int64), mask=blank),
                    pa.Array.from_buffers(
                        pa.binary(), count, [None, pa.py_buffer((np.arange(count + 1) * SLOTS).astype(np.int32)), pa.py_buffer(short)]
                    ),
                    pa.ListArray.from_arrays(pa.array((np.arange(count + 1) * BANDS).astype(np.int32)), pa.array(bands.view(np.int64).ravel())),
                ],
                ["doc", "size", "whole", "whole2", "signature", "bands"],
            )


def _likely_pairs(similarity: float):
    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("doc", "ascending")])
        key, doc = table["key"].to_numpy(), table["doc"].to_numpy()
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SLOTS)
        edges = np.flatnonzero(np.diff(key)) + 1
        starts, stops = np.append(0, edges), np.append(edges, len(key))
        found = [np.zeros((0, 2), np.int64)]
        for start, stop in zip(starts[stops - starts > 1], stops[stops - starts > 1]):
            found.append(doc[start + _edges(signature[start:stop], similarity)])
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"one": pairs[:, 0], "other": pairs[:, 1]})

    return find


def _find_across(similarity: float):
    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("key", "row", "column", "own")])
        key, row, column = (table[x].to_numpy() for x in ("key", "row", "column"))
        edges = np.flatnonzero((np.diff(key) != 0) | (np.diff(row) != 0) | (np.diff(column) != 0)) + 1
        found = [np.zeros((0, 2), np.int64)]
        for start, stop in zip(np.append(0, edges), np.append(edges, len(key))):
            found.append(_links_of_block(table.slice(start, stop - start).combine_chunks(), similarity))
        pairs = np.sort(np.concatenate(found), axis=1)
        return pa.table({"one": pairs[:, 0], "other": pairs[:, 1]})

    return find


def _links_of_block(table: pa.Table, similarity: float) -> np.ndarray:
    """Links that join the components of two blocks of one band, or of a block with itself.

    A pair that shares several bands is compared in the first of them only, and not
    at all once other links have joined its components.
    """
    doc, component, own = table["doc"].to_numpy(), table["component"].to_numpy().copy(), table["own"].to_numpy()
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SLOTS)
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    here = int(np.argmax(bands[0] == table["key"][0].as_py()))
    row, column = table["row"][0].as_py(), table["column"][0].as_py()
    # the texts of the row's block come first; a block also meets itself
    middle = int(np.searchsorted(own, row, "right"))
    sets, found = None, []
    for one in range(middle):
        others = np.arange(one + 1 if row == column else middle, len(doc))
        others = others[component[others] != component[one]]
        others = others[(signature[others] == signature[one]).mean(1) >= similarity - 0.2]
        others = others[~(bands[others, :here] == bands[one, :here]).any(1)]
        if not len(others):
            continue
        sets = sets or WeightedSets(table["text"].combine_chunks())
        most = sets.most_alike(one, others)
        for other in others[np.argsort(-most)][: int((most >= similarity - 1e-9).sum())]:
            if component[other] != component[one] and sets.similarity(one, other) >= similarity - 1e-9:
                found.append((doc[one], doc[other]))
                component[component == component[other]] = component[one]
    return np.array(found, np.int64).reshape(-1, 2)


class WeightedSets:
    """The weighted shingles of a block of texts, numbered so that one text meets many at once."""

    def __init__(self, texts: pa.Array):
        row, code, self.weight = weighted(*shingles(texts)[:2])
        _, self.code = np.unique(code, return_inverse=True)
        self.starts = np.searchsorted(row, np.arange(len(texts) + 1))
        self.total = np.diff(np.append(0, np.cumsum(self.weight))[self.starts])
        self.marked = np.zeros(len(code) + 1)

    def of(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        inside = slice(self.starts[text], self.starts[text + 1])
        return self.code[inside], self.weight[inside]

    def similarity(self, one: int, other: int) -> float:
        return probability_jaccard(*self.of(one), *self.of(other))

    def most_alike(self, one: int, others: np.ndarray) -> np.ndarray:
        """An upper bound of the similarity of one text to each of the others.

        A shared element adds at most the smaller of its two shares of the texts,
        and, if its weight is the same in both, exactly that weight over the sum of
        larger weights.  It is the similarity itself where all shared weights agree.
        """
        code, weight = self.of(one)
        self.marked[code] = weight
        sizes = np.diff(self.starts)[others]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[others] - (ends - sizes), sizes)
        x, y = self.marked[self.code[at]], self.weight[at]
        self.marked[code] = 0
        owner = np.repeat(np.arange(len(others)), sizes)
        shared = np.flatnonzero(x)
        x, y, owner = x[shared], y[shared], owner[shared]
        larger = self.total[one] + self.total[others] - np.bincount(owner, np.minimum(x, y), len(others))
        part = np.where(x == y, x / larger[owner], np.minimum(x / self.total[one], y / self.total[others][owner]))
        return np.bincount(owner, part, len(others))


def _edges(signature: np.ndarray, similarity: float) -> np.ndarray:
    """Pairs of one bucket's texts that connect it: at most three for each text.

    Texts that clearly fit the first are tied to it.  Each other is tied to the
    first, to the one most like it among those that fit, and among the others.
    """
    like = (signature == signature[0]).mean(1)
    fits = like >= similarity + SAFE_MARGIN
    edges = [np.stack([np.zeros(len(signature) - 1, np.int64), np.arange(1, len(signature))], 1)]
    rest = np.flatnonzero(~fits)
    for side in (np.flatnonzero(fits)[1:], rest):
        if not len(side):
            continue
        best, match = np.full(len(rest), -1.0), np.zeros(len(rest), np.int64)
        for a in range(0, len(rest), BLOCK // 16):
            for b in range(0, len(side), BLOCK):
                one, other = rest[a : a + BLOCK // 16], side[b : b + BLOCK]
                agree = (signature[one][:, None] == signature[other][None]).mean(2)
                agree[one[:, None] == other[None]] = -1
                top = agree.argmax(1)
                value = agree[np.arange(len(one)), top]
                better = value > best[a : a + len(one)]
                best[a : a + len(one)][better] = value[better]
                match[a : a + len(one)][better] = other[top[better]]
        near = best >= similarity - 0.2
        edges.append(np.sort(np.stack([rest[near], match[near]], 1), 1))
    return np.concatenate(edges)


def _verify(similarity: float):
    def verify(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for portion in B.portions(batch, "text_one", PORTION_BYTES):
                sides = []
                for name in ("text_one", "text_other"):
                    row, code, weight = weighted(*shingles(portion.column(name))[:2])
                    edges = np.searchsorted(row, np.arange(portion.num_rows + 1))
                    sides.append((code, weight, edges))
                (code, weight, at), (code2, weight2, at2) = sides
                alike = [
                    probability_jaccard(code[a:b], weight[a:b], code2[c:d], weight2[c:d]) >= similarity - 1e-9
                    for a, b, c, d in zip(at[:-1], at[1:], at2[:-1], at2[1:])
                ]
                yield portion.select(["one", "other"]).filter(pa.array(alike, pa.bool_()))

    return verify


def probability_jaccard(code, weight, code2, weight2) -> float:
    """Chance that the earliest arrival of two weighted sets is the same element.

    For an element in both, one over the sum of every element's larger ratio to
    it.  Elements are sorted by the ratio of their two weights, so that running
    sums give all those sums at once.
    """
    every = np.union1d(code, code2)
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, code)] = weight
    y[np.searchsorted(every, code2)] = weight2
    with np.errstate(divide="ignore"):
        order = np.argsort(x / y)
    x, y = x[order], y[order]
    both = (x > 0) & (y > 0)
    above, below = x[::-1].cumsum()[::-1][both], (y.cumsum() - y)[both]
    return float((1 / (above / x[both] + below / y[both])).sum())
