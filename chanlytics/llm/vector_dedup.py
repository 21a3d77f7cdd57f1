"""Link vectors of high cosine similarity through spherical-cap filters.

Filters are directions put together from two random codes, one for each half of
the (randomly turned) space.  A vector belongs to every filter whose direction
it exceeds a threshold with; the product form lists those without trying all.
Similar vectors share filters, so a filter's members are compared with each
other, exactly.  A pair that shares several filters counts in the first alone.
Equal vectors take part once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm.components import connected_components
from chanlytics.llm.scratch import Scratch

#: Filters that most vectors belong to, at least.
MEMBERSHIPS = 32
#: Members of a filter compared at once; larger filters are dealt out in pairs of blocks.
BLOCK = 1024


class Filters:
    """All sums of one direction of each code, as filters of unit vectors."""

    def __init__(self, dimensions: int, directions: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.turn = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        self.half = dimensions // 2
        codes = [rng.standard_normal((directions, size)) for size in (self.half, dimensions - self.half)]
        self.codes = [c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12) for c in codes]
        # most vectors of a random sample exceed the threshold with MEMBERSHIPS filters
        sample = rng.standard_normal((512, dimensions))
        one, other = (np.sort(x, 1)[:, -MEMBERSHIPS:] for x in self._sums(sample / np.linalg.norm(sample, axis=1, keepdims=True)))
        sums = np.sort((one[:, :, None] + other[:, None, :]).reshape(len(sample), -1), 1)
        self.threshold = float(np.quantile(sums[:, -min(MEMBERSHIPS, sums.shape[1])], 0.2))

    def _sums(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = unit @ self.turn
        return turned[:, : self.half] @ self.codes[0].T, turned[:, self.half :] @ self.codes[1].T

    def exceeded(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, filter) for every filter that a vector exceeds the threshold with, in order."""
        one, other = self._sums(unit)
        vector, first = np.nonzero(one >= self.threshold - other.max(1, keepdims=True))
        rows, filters = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start in range(0, len(vector), 8192):
            v, f = vector[start : start + 8192], first[start : start + 8192]
            hit, second = np.nonzero(one[v, f][:, None] + other[v] >= self.threshold)
            rows.append(v[hit])
            filters.append(f[hit] * other.shape[1] + second)
        return np.concatenate(rows), np.concatenate(filters)


def link_vectors(
    vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Direct links and the connected component of every vector, as (id, n_links, component_id).

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine`` (which should be 0.9 or more for filters to find nearly all).
    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, nor do vectors of another length than the most common one.
    ``component_id`` is the smallest reachable id.  Ids should be unique.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vectors")
    found = vectors.select(F.col(id_column).cast("bigint").alias("vec"), F.col(vector_column).cast("array<double>").alias("numbers"))
    finite = F.forall("numbers", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = found.where(F.col("vec").isNotNull() & (F.size("numbers") > 0) & finite & F.exists("numbers", lambda x: x != 0))
    codes = F.xxhash64("numbers"), F.xxhash64(F.lit(1), "numbers")
    coded = usable.select("vec", "numbers", codes[0].alias("code"), codes[1].alias("code2"))
    distinct = coded.groupBy("code", "code2").agg(F.min("vec").alias("first"), F.count("*").alias("copies"), F.first("numbers").alias("numbers"))
    distinct = scratch.store(distinct, once=True)
    usable = distinct.select(F.col("first").alias("vec"), "copies", "numbers")
    lengths = usable.groupBy(F.size("numbers").alias("length")).count().orderBy(F.desc("count"), "length").first()
    none = found.select(F.col("vec").alias(id_column), F.lit(0).cast("bigint").alias("n_links"), F.col("vec").alias("component_id"))
    if lengths is None or lengths["length"] < 2:
        return none
    dimensions, count = lengths["length"], lengths["count"]

    # as many filters as vectors, so that their membership stays the same as data grows
    filters = Filters(dimensions, max(32, int(np.ceil(np.sqrt(count)))))
    members = usable.where(F.size("numbers") == dimensions).mapInArrow(
        _memberships(filters), "filter bigint, vec bigint, copies bigint, filters array<bigint>, numbers array<double>"
    )
    if vectors.schema[vector_column].dataType.simpleString() == "array<float>":
        members = members.withColumn("numbers", F.col("numbers").cast("array<float>"))  # exact, and half the size
    large = members.groupBy("filter").count().where(F.col("count") > BLOCK)
    large = scratch.store(large.select("filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    dealt = members.join(large, "filter", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("vec"), F.col("blocks")).cast("int"))
    # a row meets the rows of every block in one task each
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("filter", "low", "high"), F.lit(tasks))).drop("blocks", "with")
    links = scratch.store(dealt.groupBy("task").applyInArrow(_compare(cosine), "vec bigint, links bigint, least bigint"))

    totals = links.groupBy("vec").agg(F.sum("links").alias("links"))
    components = connected_components(links.where("vec <> least"), "vec", "least").toDF("vec", "component")
    same = distinct.where(F.size("numbers") == dimensions).select("code", "code2", F.col("first").alias("vec"), "copies")
    same = same.join(totals, "vec", "left").join(components, "vec", "left").select(
        "code", "code2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec").alias("component")
    )
    # unusable vectors find no partner: their codes are null
    fit = F.col("vec").isNotNull() & finite & (F.size("numbers") == dimensions)
    out = found.select("vec", *[F.when(fit, code).alias(name) for code, name in zip(codes, ("code", "code2"))])
    return out.join(same, ["code", "code2"], "left").select(
        F.col("vec").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec").alias("component_id")
    )


def _matrix(column, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _unit(numbers: np.ndarray) -> np.ndarray:
    # scaled first, so that squares of very large or small numbers stay in range
    numbers = numbers / np.abs(numbers).max(1, keepdims=True)
    return numbers / np.linalg.norm(numbers, axis=1, keepdims=True)


def _memberships(filters: Filters):
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                row, filter_ = filters.exceeded(_unit(_matrix(part.column("numbers"), len(filters.turn))))
                edges = np.searchsorted(row, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(filter_))
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filter_), part.column("vec").take(at), part.column("copies").take(at), lists.take(at), part.column("numbers").take(at)],
                    ["filter", "vec", "copies", "filters", "numbers"],
                )

    return run


def _compare(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("filter", "ascending"), ("low", "ascending"), ("high", "ascending"), ("vec", "ascending")])
        width = len(table["numbers"][0])
        group = np.stack([table[name].to_numpy() for name in ("filter", "low", "high")], 1)
        edges = np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1
        vec, copies, block = (table[name].to_numpy() for name in ("vec", "copies", "block"))
        lists = table["filters"].combine_chunks()
        out = [(np.zeros(0, np.int64),) * 3]
        for start, stop in zip([0, *edges], [*edges, len(vec)]):
            if stop - start > 1:
                part = slice(start, stop)
                unit = _unit(_matrix(table["numbers"].slice(start, stop - start), width))
                pairs = unit @ unit.T >= cosine
                np.fill_diagonal(pairs, False)
                if group[start, 1] != group[start, 2]:  # two blocks: pairs within one are compared elsewhere
                    pairs &= block[part][:, None] != block[part][None]
                if pairs.any():
                    out.append(_first_shared(pairs, vec[part], copies[part], lists.slice(start, stop - start), group[start, 0]))
        names = ["vec", "links", "least"]
        return pa.table({name: pa.array(np.concatenate(x), pa.int64()) for name, x in zip(names, zip(*out))})

    return run


def _first_shared(pairs: np.ndarray, vec: np.ndarray, copies: np.ndarray, lists: pa.Array, filter_: int):
    """Links of each vector that no smaller filter shows too, and the smallest id its links here lead to."""
    rows = np.flatnonzero(pairs.any(1))
    pairs, vec, lists = pairs[np.ix_(rows, rows)], vec[rows], lists.take(pa.array(rows))
    owner = np.repeat(np.arange(len(rows)), pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))
    other = lists.flatten().to_numpy(zero_copy_only=False)
    owner, other = owner[other < filter_], other[other < filter_]
    least = vec.copy()
    while True:
        now = np.minimum(least, np.where(pairs, least[None], np.iinfo(np.int64).max).min(1))
        if (now == least).all():
            break
        least = now
    if len(other):
        known, column = np.unique(other, return_inverse=True)
        held = np.zeros((len(rows), len(known)), np.float32)
        held[owner, column] = 1
        pairs = pairs & (held @ held.T == 0)
    return vec, pairs @ copies[rows], least
