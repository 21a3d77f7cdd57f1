"""Find personal data in texts: fixed patterns, and spans that weak labellers vote on.

E-mail and IP addresses, card and phone numbers follow fixed patterns.  Other
groups of digits and long mixed tokens are only candidates.  A format labeller,
a word list and a look at the surroundings each vote on them or abstain;
expectation-maximisation over the counts of vote patterns estimates how reliable
each is, and the resulting labels train the classifier that decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlytics.llm.quality import estimate_reliability
from chanlytics.llm.scratch import Scratch

#: Kinds with a fixed pattern, in the order in which spans of one start are listed.
#: A match can only begin where a run of its characters does or the last match ended;
#: saying so, and never giving characters back, keeps the search linear in long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Kinds that are voted on: grouped digits, and long tokens that mix letters and digits.
CANDIDATES = {
    "number": r"(?<![\w.+-])\(?[0-9]{2,8}\)?(?:[ ./-][0-9]{2,8}){1,5}+(?!\w)",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
}
KINDS = [*PATTERNS, *CANDIDATES]

GAZETTEER = r"(?i)\b(?:phone|tel|call|mobile|fax|cell|ssn|account|iban|passport|licen[cs]e|member|token|key|secret|password|passwd|pwd|api|auth|bearer)\b"
HARMLESS = r"(?i)\b(?:page|pages|isbn|issn|version|order|chapter|table|figure|sha|commit|hash|digest|checksum|uuid|build)\b"
NUMBER_FORMAT = r"^(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}(?:[ -][0-9]{4}){3})$"
DATE_OR_SUM = r"^(?:[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{2,4}|[0-9]{1,3}\.[0-9]+)$"


def _matches(texts: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Every leftmost match of each kind: (doc, kind, start, stop, match, before, after), in code points."""
    parts = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("matches"),
            F.split("text", pattern, -1).alias("between"),
        )
        for kind, pattern in kinds.items()
    ]
    found = texts.select("doc", F.explode(F.array(*parts)).alias("found")).select("doc", "found.*").where(F.size("matches") > 0)
    rows = found.select("doc", "kind", F.posexplode(F.arrays_zip("matches", "between", F.slice("between", 2, F.size("matches")).alias("next"))).alias("at", "x"))
    rows = rows.where("x.matches is not null").select(
        "doc", "kind", "at", F.col("x.matches").alias("match"), F.length("x.between").alias("gap"),
        F.substring("x.between", -30, 30).alias("before"), F.substring("x.next", 1, 10).alias("after"),
    )
    upto = Window.partitionBy("doc", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap") + F.length("match")).over(upto)
    return rows.withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("match"))


def _is_valid() -> Column:
    digits = F.regexp_replace("match", "[^0-9]", "")
    small = F.forall(F.split("match", r"\."), lambda part: part.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    return (
        F.when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def _with_votes(candidates: DataFrame) -> DataFrame:
    number = F.col("kind") == "number"
    digits = F.length(F.regexp_replace("match", "[^0-9]", ""))
    share = digits / F.length("match")
    format_ = F.when(number, _vote(F.col("match").rlike(NUMBER_FORMAT), F.col("match").rlike(DATE_OR_SUM))).otherwise(
        _vote(share.between(0.15, 0.85) & (F.length("match") >= 24), F.col("match").rlike(r"^(?:[A-Za-z]+[-_]){2,}"))
    )
    words = _vote(F.col("before").rlike(GAZETTEER), F.col("before").rlike(HARMLESS))
    near = _vote(F.col("before").rlike(r"[:=\"'(]\s*$"), F.col("before").rlike(r"[0-9|/]\s*$") | F.col("after").rlike(r"^\s*[|/%]"))
    size = _vote(F.when(number, digits.between(9, 16)).otherwise(F.length("match") >= 32), F.when(number, digits < 7).otherwise(F.lit(False)))
    return candidates.withColumn("votes", F.array(format_, words, near, size)).withColumn(
        "features",
        F.concat(
            F.flatten(F.transform("votes", lambda v: F.array((v == 1).cast("double"), (v == 0).cast("double")))),
            F.array(number.cast("double"), share, F.log1p(F.length("match").cast("double"))),
        ),
    )


def _accepted(candidates: DataFrame, most_rows: int) -> DataFrame:
    """The candidates that the classifier trained on the labellers' votes takes for personal data."""
    counted = candidates.groupBy("votes").count().collect()  # at most 3 ** 4 rows
    if not counted:
        return candidates
    patterns = np.array([r.votes for r in counted])
    counts = np.array([r["count"] for r in counted], float)
    labels = estimate_reliability(patterns, counts).probability(patterns)
    known = candidates.sparkSession.createDataFrame([(r.votes, float(p)) for r, p in zip(counted, labels)], "votes array<int>, probability double")
    # a candidate counts as personal with its probability and as harmless with the rest
    drawn = candidates.where(F.pmod(F.xxhash64("doc", "start"), F.lit(1_000_000)) < int(min(1, most_rows / counts.sum()) * 1_000_000))
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("probability").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("probability")).alias("weight"))))
    rows = drawn.join(known, "votes").select(array_to_vector("features").alias("vector"), sides.alias("side")).select("vector", "side.*")
    rows = rows.where("weight > 0.001")
    if rows.select("label").distinct().count() < 2:
        return candidates.where(F.lit(bool(labels.mean() > 0.5)))
    model = LogisticRegression(featuresCol="vector", weightCol="weight", regParam=0.001, maxIter=50).fit(rows)
    judged = model.transform(candidates.withColumn("vector", array_to_vector("features")))
    return judged.where(vector_to_array("probability")[1] >= 0.5)


def find_personal_data(
    documents: DataFrame, most_rows: int = 100_000, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Spans of personal data as (id, spans), spans being (start, stop, kind, by_pattern) in order.

    Positions count code points, the stop being the first after the span.  Spans
    of fixed patterns may overlap between kinds; those found by vote never touch
    them.  Documents without any span, null texts and null ids give no row.  The
    classifier learns from at most about ``most_rows`` candidates, drawn by hash.
    Ids should be unique.  Other columns are ignored, whatever their names.
    """
    scratch = Scratch(documents.sparkSession, "personal-data")
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).where("doc is not null")
    texts = texts.where(F.col("text").rlike("[0-9@]"))  # every kind holds one of these
    found = _matches(texts, PATTERNS | CANDIDATES).where(_is_valid())
    fixed = F.col("kind").isin(*PATTERNS)
    upto = Window.rowsBetween(Window.unboundedPreceding, 0).partitionBy("doc")
    before = F.max(F.when(fixed, F.col("stop"))).over(upto.orderBy("start", ~fixed))
    after = F.min(F.when(fixed, F.col("start"))).over(upto.orderBy(F.desc("start"), ~fixed))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("stop")) >= F.col("stop"))
    spans = found.withColumn("apart", apart).where(fixed | F.col("apart"))
    spans = scratch.store(spans.select("doc", "kind", "start", "stop", "match", "before", "after"))
    voted = _accepted(_with_votes(spans.where(~fixed)), most_rows)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    every = spans.where(fixed).select("doc", "kind", "start", "stop").union(voted.select("doc", "kind", "start", "stop"))
    listed = F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "stop", "kind", fixed.alias("by_pattern"))))
    spans = F.transform(listed, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), s["by_pattern"].alias("by_pattern")))
    return every.groupBy("doc").agg(spans.alias("spans")).withColumnRenamed("doc", id_column)
