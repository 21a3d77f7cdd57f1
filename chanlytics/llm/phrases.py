"""Find words that stand together more often than chance explains, by set-oriented mining.

The occurrences of phrases are kept as a sorted relation (position, phrase), packed
into one row for each portion of the corpus.  Each length takes the same steps.
The relation is merged with itself on adjacent positions of a piece of text, which
extends every phrase by the word after it.  Each portion counts its distinct
phrases and deals the counts to buckets, which add them up over the corpus.  The
phrases that are frequent enough go back to the portions that hold them, where a
semi-join drops all other occurrences before the next word is added.  So only
frequent phrases are ever extended, and what is shuffled are counts, not places.

Phrases travel as 64-bit codes; those of words depend on the language, too.  The
first portion of a bucket that holds a frequent phrase also says what it is made of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlytics.llm import batches as B
from chanlytics.llm.scratch import Scratch
from chanlytics.operators.ranking import top_k

PORTION_BYTES = 4 << 20
#: Counts that a bucket gets, about.
BUCKET_COUNTS = 1 << 20
#: Phrases end at these signs and at line ends; words end at blanks and tabs as well.
PIECE_END = np.zeros(256, bool)
PIECE_END[list(b".,;:!?\n\v\f\r")] = True
WORD_END = PIECE_END.copy()
WORD_END[list(b" \t")] = True
#: Rankings of so many parts are merged, so that no task gets all phrases of a language.
PARTS = 64
NO_LANGUAGE = "und"

#: Positions as steps from one to the next, and the phrase at each by its place among the sorted codes.
OCCURRENCES = "portion bigint, size int, steps binary, places binary, codes binary"
#: What this portion has to say about frequent phrases: what they are made of, and how often they occur in all.
MADE_OF = "phrases array<bigint>, heads array<bigint>, tails array<bigint>, totals array<bigint>"
WORDS = "langs array<string>, names array<string>"
#: How many words of each language a portion has.
SPOKEN = "spoken array<string>, amounts array<bigint>"


def _squeezed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.uint32).tobytes(), "zstd", asbytes=True)


def _restored(value: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(value.as_buffer(), size * 4, "zstd"), np.uint32).astype(np.int64)


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def _schema(**kinds: pa.DataType) -> pa.Schema:
    return pa.schema(list(kinds.items()))


LONGS, TEXTS = pa.list_(pa.int64()), pa.list_(pa.string())
PACKED = {"size": pa.int32(), "steps": pa.binary(), "places": pa.binary(), "codes": pa.binary()}


def word_occurrences(texts: DataFrame) -> DataFrame:
    """The sorted occurrences of all words of ``texts`` (lang, text); a portion's distinct words stand beside them."""
    schema = _schema(**PACKED, langs=TEXTS, names=TEXTS, spoken=TEXTS, amounts=LONGS)

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for portion in B.portions(batch, "text", PORTION_BYTES):
                data, starts = B.text_bytes(portion.column("text"))
                data = B.lower_case(data)
                begins, ends = B.runs(~WORD_END[data], starts)
                if not len(begins):
                    continue
                row = np.searchsorted(starts, begins, "right") - 1
                langs = portion.column("lang")
                names, lang_starts = B.text_bytes(langs)
                salt = B.mix(B.span_codes(names, lang_starts[:-1], lang_starts[1:]))
                codes = B.mix(B.span_codes(data, begins, ends) ^ salt[row])
                codes, first, places = np.unique(codes, return_index=True, return_inverse=True)
                # a new piece or text leaves a gap between positions
                at = np.arange(len(begins)) + np.cumsum(PIECE_END[data])[begins] + row
                raw = data.tobytes()
                words = [raw[a:b].decode() for a, b in zip(begins[first].tolist(), ends[first].tolist())]
                of_lang = langs.take(pa.array(row[first])).to_pylist()
                spoken = pa.table({"lang": langs, "n": np.bincount(row, minlength=len(langs))}).group_by("lang").aggregate([("n", "sum")])
                values = [_squeezed(np.diff(at, prepend=0)), _squeezed(places), codes.tobytes(), of_lang, words]
                yield _rows(schema, [(len(at), *values, *(spoken.column(name).to_pylist() for name in ("lang", "n_sum")))])

    return texts.mapInArrow(run, f"size int, steps binary, places binary, codes binary, {WORDS}, {SPOKEN}")


class Phrases:
    """A portion's occurrences of phrases of one length."""

    def __init__(self, batch: pa.RecordBatch, number: int):
        value = {name: batch.column(name)[number] for name in ("portion", "size", "steps", "places", "codes")}
        self.portion, size = value["portion"].as_py(), value["size"].as_py()
        self.at, self.places = np.cumsum(_restored(value["steps"], size)), _restored(value["places"], size)
        self.codes = np.frombuffer(value["codes"].as_py(), np.uint64)
        self.heads = self.tails = np.zeros(len(self.codes), np.uint64)

    def extend(self) -> None:
        """Merge phrases at adjacent positions, which share all words but the first and the last."""
        head = np.flatnonzero(np.diff(self.at) == 1)
        pairs = self.places[head] * len(self.codes) + self.places[head + 1]
        pairs, places = np.unique(pairs, return_inverse=True)
        one, other = np.divmod(pairs, max(len(self.codes), 1))
        heads, tails = self.codes[one], self.codes[other]
        codes = B.mix(heads * B.ROLL_BASE + tails)
        order = np.argsort(codes)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.at, self.places = self.at[head], rank[places]
        self.codes, self.heads, self.tails = codes[order], heads[order], tails[order]

    def keep(self, codes: np.ndarray) -> np.ndarray:
        """Drop all phrases but these; says which were kept."""
        kept = np.isin(self.codes, codes)
        among = kept[self.places]
        self.at, self.places = self.at[among], (np.cumsum(kept) - 1)[self.places[among]]
        self.codes, self.heads, self.tails = self.codes[kept], self.heads[kept], self.tails[kept]
        return kept

    def packed(self) -> tuple:
        return self.portion, len(self.at), _squeezed(np.diff(self.at, prepend=0)), _squeezed(self.places), self.codes.tobytes()


def _frequent(occurrences: DataFrame, extended: bool, buckets: int, least: int) -> DataFrame:
    """The frequent phrases of each portion, as lists of codes and, in one portion each, of total counts."""
    dealt_schema = _schema(bucket=pa.int32(), portion=pa.int64(), codes=pa.binary(), counts=pa.binary())

    def deal(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for number in range(batch.num_rows):
                phrases = Phrases(batch, number)
                if extended:
                    phrases.extend()
                counts = np.bincount(phrases.places, minlength=len(phrases.codes)).astype(np.uint32)
                bucket = (phrases.codes % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                codes, counts = phrases.codes[order], counts[order]
                parts = [(b, slice(edges[b], edges[b + 1])) for b in np.unique(bucket).tolist()]
                if parts:
                    yield _rows(dealt_schema, [(b, phrases.portion, codes[part].tobytes(), counts[part].tobytes()) for b, part in parts])

    def add_up(bucket: pa.Table) -> pa.Table:
        parts = [np.frombuffer(value.as_py(), np.uint64) for value in bucket.column("codes")]
        counts = np.concatenate([np.frombuffer(value.as_py(), np.uint32) for value in bucket.column("counts")])
        codes, first, places = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        totals = np.bincount(places, counts, len(codes)).astype(np.int64)
        kept = totals[places] >= least
        said = np.zeros(len(places), np.int64)
        said[first] = totals
        rows, start = [], 0
        for portion, part in zip(bucket.column("portion").to_pylist(), parts):
            here = slice(start, start + len(part))
            start += len(part)
            if kept[here].any():
                rows.append((portion, part[kept[here]].tobytes(), said[here][kept[here]].tobytes()))
        schema = _schema(portion=pa.int64(), frequent=pa.binary(), totals=pa.binary())
        return pa.Table.from_batches([_rows(schema, rows)] if rows else [], schema)

    dealt = occurrences.select(*PACKED, "portion").mapInArrow(deal, "bucket int, portion bigint, codes binary, counts binary")
    summed = dealt.groupBy("bucket").applyInArrow(add_up, "portion bigint, frequent binary, totals binary")
    return summed.groupBy("portion").agg(F.collect_list(F.struct("frequent", "totals")).alias("held")).select(
        "portion", "held.frequent", "held.totals"
    )


def keep_frequent(occurrences: DataFrame, extended: bool, buckets: int, least: int) -> DataFrame:
    """Occurrences of phrases found at least ``least`` times in all, one word longer than before if ``extended``."""
    columns = dict(portion=pa.int64(), **PACKED, phrases=LONGS, heads=LONGS, tails=LONGS, totals=LONGS)
    schema = _schema(**columns) if extended else _schema(**columns, langs=TEXTS, names=TEXTS)

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for number in range(batch.num_rows):
                phrases = Phrases(batch, number)
                if extended:
                    phrases.extend()
                frequent, totals = (np.frombuffer(b"".join(batch.column(name)[number].as_py()), np.uint64) for name in ("frequent", "totals"))
                kept = phrases.keep(frequent)
                said = totals[np.argsort(frequent)] > 0  # both in the order of codes
                parts = [part[said].view(np.int64) for part in (phrases.codes, phrases.heads, phrases.tails, totals[np.argsort(frequent)])]
                if not extended:
                    chosen = pa.array(np.flatnonzero(kept)[said])
                    parts += [batch.column(name)[number].values.take(chosen).to_pylist() for name in ("langs", "names")]
                yield _rows(schema, [(*phrases.packed(), *parts)])

    needed = occurrences.select("portion", *PACKED, *([] if extended else ["langs", "names"]))
    joined = needed.join(_frequent(occurrences, extended, buckets, least), "portion")
    return joined.mapInArrow(run, f"{OCCURRENCES}, {MADE_OF}" if extended else f"{OCCURRENCES}, {MADE_OF}, {WORDS}")


#: Decimals keep counts and their products exact up to counts of 10**16.
SCORE = """(cast(a as decimal(19,0)) * cast(a as decimal(19,0)) * cast(1000000 as decimal(7,0)))
           div (cast({l} as decimal(19,0)) * cast({r} as decimal(19,0)))"""


def find_phrases(documents: DataFrame, least: int = 10, share: int = 50, k: int = 2000, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The best phrases of two and three words per language, as (lang, rank, phrase, a, l, r, n, score).

    A phrase occurs ``a`` times, at least ``least``, within pieces of text.  Cut in
    two where that scores lowest, its parts occur ``l`` and ``r`` times, and its score
    is floor(1000000 a a / (l r)).  A pair is left out if some phrase of three words
    holds it and has at least ``share`` percent of its occurrences.  ``n`` counts all
    words of the language.  Equal scores rank by ``a``, then by phrase.

    A null language counts as "und"; null and blank texts have no words.  Repeated
    rows count each.  Other columns play no part, whatever their names.
    """
    scratch = Scratch(documents.sparkSession, "phrases", large_rows=True)
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit(NO_LANGUAGE))
    texts = documents.select(lang.alias("lang"), F.col(text_column).alias("text"))
    everything = scratch.store(word_occurrences(texts).withColumn("portion", F.monotonically_increasing_id()))
    buckets = 1 + (everything.agg(F.sum("size")).first()[0] or 0) // BUCKET_COUNTS
    spoken = everything.select(F.explode(F.arrays_zip("spoken", "amounts")).alias("s")).groupBy(F.col("s.spoken").alias("lang"))
    spoken = scratch.store(spoken.agg(F.sum("s.amounts").alias("n")))

    words = scratch.store(keep_frequent(everything, False, buckets, least), once=True)
    scratch.drop(1)
    pairs = scratch.store(keep_frequent(words, True, buckets, least), once=True)
    triples = scratch.store(keep_frequent(pairs, True, buckets, least), once=True)

    candidates = _with_scores(*(_said(phrases) for phrases in (words, pairs, triples)), share)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    parted = candidates.withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS)))
    best = top_k(top_k(parted, ["lang", "part"], order, k), ["lang"], order, k)
    return best.join(spoken, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def _said(occurrences: DataFrame) -> DataFrame:
    """One row for each frequent phrase: its code, what it is made of, and how often it occurs."""
    columns = [name for name in ("phrases", "heads", "tails", "totals", "langs", "names") if name in occurrences.columns]
    return occurrences.select(F.explode(F.arrays_zip(*columns)).alias("said")).select("said.*")


def _with_scores(words: DataFrame, pairs: DataFrame, triples: DataFrame, share: int) -> DataFrame:
    """All phrases with their scores, but for pairs that mostly stand in one phrase of three words."""
    one = words.select(F.col("phrases").alias("heads"), "langs", F.col("names").alias("first"), F.col("totals").alias("f_first"))
    two = words.select(F.col("phrases").alias("tails"), F.col("names").alias("second"), F.col("totals").alias("f_second"))
    named = pairs.join(one, "heads").join(two, "tails").drop("heads", "tails")
    within = triples.select(F.explode(F.array("heads", "tails")).alias("phrases"), "totals").groupBy("phrases").agg(F.max("totals").alias("longer"))
    apart = named.join(within, "phrases", "left").where(F.expr(f"longer is null or 100 * longer < {share} * totals"))
    of_two = apart.select(
        F.col("langs").alias("lang"), F.concat_ws(" ", "first", "second").alias("phrase"), F.col("totals").alias("a"),
        F.col("f_first").alias("l"), F.col("f_second").alias("r"),
    ).withColumn("score", F.expr(SCORE.format(l="l", r="r")))

    head = named.select(F.col("phrases").alias("heads"), "langs", "first", "second", F.col("totals").alias("f_head"), "f_first")
    tail = named.select(F.col("phrases").alias("tails"), F.col("second").alias("third"), F.col("totals").alias("f_tail"), F.col("f_second").alias("f_third"))
    cuts = [
        F.struct(F.expr(SCORE.format(l=left, r=right)).alias("score"), F.lit(number).alias("words"), F.col(left).alias("l"), F.col(right).alias("r"))
        for number, left, right in ((1, "f_first", "f_tail"), (2, "f_head", "f_third"))
    ]
    of_three = triples.withColumnRenamed("totals", "a").join(head, "heads").join(tail, "tails").select(
        F.col("langs").alias("lang"), F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", F.least(*cuts).alias("cut")
    )
    return of_two.union(of_three.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
