"""Drop lines that nearly repeat another line of the corpus.

A line is the set of its character shingles: the characters that follow each
word start and, in words longer than a shingle, each further place, so that every
character counts, also in addresses and in text without spaces.  Their hashes are
cut into ranges, and the smallest few of a range make one band of the line's
MinHash signature, so one sort gives all bands.  Equal lines count once, under a
number, and only bands that several lines share are kept.

Counts of hashes tell which lines of a band cannot be similar to any other of it;
these leave the band, so that their texts are never fetched.

Lines that still share a band are first compared with one of them and with one that
each band draws anew, which joins most near copies; crowded bands then draw a few
more.  Where a band still holds several components, its lines meet in blocks, which compare all pairs across
components on the spot and give back links only: lines of one template may be
unlike in very many pairs.  The exact Jaccard similarity of the shingles decides,
and distributed union-find joins the links.  The first line of each component
stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlytics.llm.components import connected_components
from chanlytics.llm.scratch import Scratch

#: Twelve characters from each word start and from each place with twelve more characters of its word, overlapping.
#: Each match takes all characters up to the next shingle, so that the search never stops elsewhere.
SHINGLES = r"(?s)(?=(\S.{0,11}))(?:\S{1,12}+(?!\S)\s*+|\S)"
BAND_BITS, ROWS = 3, 2
#: Lines of one band on each side of a block of pairs.
BLOCK = 1024
#: Lines from which a band draws more lines to compare with all of its own, and how many.
CROWDED, DRAWS = 64, 8
#: Longs in a line's bitmap of hashes.
WORDS = 4


def _hashes(line: Column) -> Column:
    return F.transform(F.regexp_extract_all(line, F.lit(SHINGLES), F.lit(1)), lambda s: F.xxhash64(s))


def shingle_codes(line: Column) -> Column:
    return F.array_distinct(_hashes(line))


def with_band_keys(lines: DataFrame) -> DataFrame:
    """Replace ``line`` by ``keys`` and ``counts``, of each range of hashes.

    The key is made of the range's smallest ``ROWS`` hashes and null if it has none.

    The ends of the ranges are sorted in among the hashes, so that a range's
    smallest hashes follow its lower end.  The places of the ends are columns of
    their own: written out at each use, they make code too long to be compiled.
    """
    ends = [F.lit(min(-(1 << 63) + (part << 64 - BAND_BITS), (1 << 63) - 1)).cast("long") for part in range((1 << BAND_BITS) + 1)]
    codes = F.sort_array(F.array_union(_hashes(F.col("line")), F.array(*ends)))
    others = [c for c in lines.columns if c != "line"]
    sorted_codes = lines.select(*others, codes.alias("codes"))
    found = sorted_codes.select(*others, "codes", *[F.array_position("codes", end).cast("int").alias(f"end{n}") for n, end in enumerate(ends)])

    def held(part: int) -> Column:
        return F.col(f"end{part + 1}") - F.col(f"end{part}") - 1

    def key(part: int) -> Column:
        return F.when(held(part) > 0, F.xxhash64(*[F.when(held(part) > k, F.get("codes", F.col(f"end{part}") + k)) for k in range(ROWS)]))

    parts = range(1 << BAND_BITS)
    return found.select(*others, F.array(*map(key, parts)).alias("keys"), F.array(*map(held, parts)).alias("counts"))


def with_possible_partners(members: DataFrame, similarity: float) -> DataFrame:
    """The (key, node) of lines whose band holds another line that may be similar, judged by ``counts`` alone.

    Two sets differ in at least as many hashes as their counts do, summed over
    all ranges, and similar sets differ in few.  So no similar pair is lost, and
    the texts of lines that merely share frequent shingles are never fetched.
    Large bands, by ``lines``, are dealt out in pairs of blocks.
    """
    blocks = F.ceil(F.col("lines") / BLOCK)
    total = sum((F.col("counts")[part] for part in range(1 << BAND_BITS)), F.lit(0))
    own = members.select("key", "node", "counts", total.alias("total"), F.pmod(F.xxhash64("node"), blocks).alias("own"), blocks.alias("blocks"))
    dealt = own.select("key", "node", "counts", "total", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with"))
    one, other = dealt.toDF("key", "node", "a", "size", "row", "column"), dealt.toDF("key", "partner", "b", "others", "column", "row")
    differing = sum((F.abs(F.col("a")[part] - F.col("b")[part]) for part in range(1 << BAND_BITS)), F.lit(0))
    possible = (F.col("node") != F.col("partner")) & (differing <= _most_differing(F.col("size") + F.col("others"), similarity))
    same = (one["key"] == other["key"]) & (one["row"] == other["row"]) & (one["column"] == other["column"])
    return one.join(other, same & possible, "left_semi").select("key", "node").distinct()


def _most_differing(sizes: Column, similarity: float) -> Column:
    """How many elements two sets of that similarity and summed size may hold that are in one of them only."""
    return (1 - similarity) / (1 + similarity) * sizes + 1e-6


def _similar(grams: Column, others: Column, similarity: float) -> Column:
    """Whether two sets have at least that Jaccard similarity."""
    least = similarity - 1e-9
    return F.size(F.array_intersect(grams, others)) * (1 + least) >= least * (F.size(grams) + F.size(others))


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingles have at least that Jaccard similarity."""
    both = pairs.join(texts, "node").join(texts.toDF("first", "others"), "first")
    return both.where(_similar(F.col("grams"), F.col("others"), similarity)).select("first", "node")


def _bitmap(grams: Column) -> Column:
    """For every possible value of a hash's last bits, whether a hash has it."""

    def word(number: int) -> Column:
        own = F.filter(grams, lambda g: F.shiftright(g, 6).bitwiseAND(F.lit(WORDS - 1)) == number)
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, g: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), g.bitwiseAND(F.lit(63)).cast("int"))))

    return F.array(*[word(number) for number in range(WORDS)])


def _mixed(members: DataFrame) -> DataFrame:
    """The members of bands that hold several components, with the number of lines in the band."""
    bands = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("lines"))
    return members.join(bands.where("low < high").select("key", "lines"), "key")


def _links_to_drawn(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links across components to the few lines that each crowded band draws."""
    crowded = _mixed(members).where(F.col("lines") > CROWDED)
    line = F.struct("node", "component")
    drawn = crowded.groupBy("key").agg(F.array(*[F.min_by(line, F.xxhash64("node", "key", F.lit(turn))) for turn in range(DRAWS)]).alias("drawn"))
    pairs = crowded.join(drawn.select("key", F.explode("drawn").alias("other")), "key").where(F.col("component") != F.col("other.component"))
    return _alike(pairs.select("node", F.col("other.node").alias("first")).distinct(), texts, similarity)


def _joined(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members, where each component takes the name of the smallest one that a link found ties it to."""
    named = members.select("node", "component").distinct()
    ties = found.join(named, "node").join(named.toDF("first", "other"), "first")
    ties = ties.select(F.greatest("component", "other").alias("component"), F.least("component", "other").alias("least"))
    ties = ties.groupBy("component").agg(F.min("least").alias("least"))
    return members.join(ties, "component", "left").select("key", "node", F.coalesce("least", "component").alias("component"))


def _links_across(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links between lines that share a band but no component; large bands are dealt out in pairs of blocks.

    Bitmaps differ in at most as many bits as the sets have elements that only
    one of them holds, and similar sets have few of those, so most pairs need no
    closer look.  A link shows in the first band that its lines share.
    """
    band = F.struct("key", F.ceil(F.col("lines") / BLOCK).alias("blocks"))
    apart = _mixed(members).groupBy("node", "component").agg(F.collect_list(band).alias("bands"))
    known = apart.join(texts, "node").select("node", "component", "grams", _bitmap(F.col("grams")).alias("bits"), "bands")
    # both sides of the comparison read these
    known = Scratch(members.sparkSession, "blocks").store(known, once=True)
    known = known.select("node", "component", "grams", "bits", F.col("bands.key").alias("keys"), F.explode("bands").alias("band"))
    line = F.struct("node", "component", F.size("grams").alias("size"), "bits", "grams", "keys")
    own = F.pmod(F.xxhash64("node"), F.col("band.blocks"))
    dealt = known.select("band.key", line.alias("line"), own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("band.blocks") - 1)).alias("with"))
    one, other = dealt.toDF("key", "a", "row", "column"), dealt.toDF("key", "b", "column", "row")
    a, b = F.col("a"), F.col("b")
    differing = sum((F.bit_count(a["bits"][k].bitwiseXOR(b["bits"][k])) for k in range(WORDS)), F.lit(0))
    most = _most_differing(a["size"] + b["size"], similarity)
    likely = (a["node"] < b["node"]) & (a["component"] != b["component"]) & (F.abs(a["size"] - b["size"]) <= most) & (differing <= most)
    alike = likely & _similar(a["grams"], b["grams"], similarity) & (one["key"] == F.array_min(F.array_intersect(a["keys"], b["keys"])))
    found = one.join(other, (one["key"] == other["key"]) & (one["row"] == other["row"]) & (one["column"] == other["column"]) & alike)
    return found.select(a["node"].alias("first"), b["node"].alias("node")).distinct()


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once, even if ``use`` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _texts(documents: DataFrame, places: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The lines at some places, as (node, line); whole documents are looked up, not each of their lines."""
    wanted = places.groupBy("place.doc").agg(F.collect_list(F.struct("node", "place.at")).alias("wanted"))
    found = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).join(wanted.hint("shuffle_hash"), "doc")
    taken = _once(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda w: F.struct(w["node"].alias("node"), F.get(lines, w["at"]).alias("line"))))
    return found.select(F.inline(taken)).where("line is not null").select("node", F.trim("line").alias("line"))


def _lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    split = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc"), F.posexplode(F.split(text_column, "\n")).alias("at", "line")
    )
    return split.where(F.col("line").rlike(r"\S")).select(F.struct("doc", "at").alias("place"), F.trim("line").alias("line"))


def compared_lines(documents: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The first place of every different line, as (doc, at, gone), and once more with ``gone`` if the line goes.

    A line goes unless it is the first of its component.  Lines at other places repeat one of these.
    """
    scratch = Scratch(documents.sparkSession, "lines")
    lines = _lines(documents, id_column, text_column)
    # of equal lines only the first takes part in the search
    coded = lines.select("place", "line", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    equal = with_band_keys(coded).groupBy("a", "b").agg(F.min(F.struct("place", "keys", "counts")).alias("first"))
    firsts = scratch.store(equal.select("first.*", F.monotonically_increasing_id().alias("node")), once=True)

    band, drawn = Window.partitionBy("key"), F.xxhash64("node", "key")
    keys = firsts.select("node", F.explode("keys").alias("key")).where("key is not null")
    shared = keys.withColumn("lines", F.count("*").over(band)).where("lines > 1")
    shared = scratch.store(shared.join(firsts.select("node", "counts"), "node"), once=True)
    firsts = firsts.select("place", "node")
    ends = {"low": F.min("node"), "any": F.min_by("node", drawn), "other": F.max_by("node", drawn), "lines": F.count("*")}
    shared = with_possible_partners(shared, similarity).select("key", "node", *[end.over(band).alias(name) for name, end in ends.items()])
    shared = scratch.store(shared.withColumn("any", F.when(F.col("any") == F.col("low"), F.col("other")).otherwise(F.col("any"))).drop("other"), once=True)
    pairs = shared.select("node", F.explode(F.array("low", "any")).alias("first")).where("node <> first")
    pairs = pairs.select(F.least("first", "node").alias("first"), F.greatest("first", "node").alias("node")).distinct()
    involved = firsts.join(shared.select("node").distinct(), "node")
    texts = _texts(documents, involved, id_column, text_column)
    texts = scratch.store(texts.select("node", shingle_codes(F.col("line")).alias("grams")), once=True)

    near = scratch.store(_alike(pairs, texts, similarity), once=True)
    links = connected_components(near, "first", "node")
    # in smaller bands every pair has been compared
    members = shared.where("lines > 3").select("key", "node").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    drawn = scratch.store(_links_to_drawn(members, texts, similarity), once=True)
    more = scratch.store(_links_across(_joined(members, drawn), texts, similarity), once=True)
    near = links.select(F.col("component").alias("first"), "node").union(drawn).union(more)
    links = connected_components(near, "first", "node")
    members = links.union(links.select("component", "component").distinct()).join(firsts, "node")
    kept = members.groupBy("component").agg(F.min("place").alias("place"))
    gone = members.select("place").join(kept, "place", "left_anti")
    return firsts.select("place.*", F.lit(False).alias("gone")).union(gone.select("place.*", F.lit(True)))


def drop_repeated_lines(documents: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with their columns, without lines that nearly repeat an earlier one.

    Lines end at line feeds and are compared without outer spaces.  Two lines are
    linked if the Jaccard similarity of their character shingles is at least
    ``similarity``; of everything reachable by links, the line of the smallest
    id, and there the first, stays.  Blank lines stay.  A null text stays null,
    and rows with a null id stay whole.  Ids should be unique; rows that share an
    id lose the same line numbers.
    """
    found = compared_lines(documents, similarity, id_column, text_column)
    found = found.groupBy("doc").agg(F.collect_set(F.when(~F.col("gone"), F.col("at"))).alias("firsts"), F.collect_set(F.when(F.col("gone"), F.col("at"))).alias("gone"))
    row = documents.select(F.struct(*documents.columns).alias("row"), F.col(id_column).alias("doc"))
    joined = row.join(found.hint("shuffle_hash"), "doc", "left")
    none = F.array().cast("array<int>")

    def without_gone(lines: Column) -> Column:
        # blank lines are not compared and stay
        others = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("firsts", none))
        repeats = F.filter(others, lambda at: F.get(lines, at).rlike(r"\S"))
        gone = F.array_union(repeats, F.coalesce("gone", none))
        return _once(gone, lambda gone: F.array_join(F.filter(lines, lambda line, at: ~F.array_contains(gone, at)), "\n"))

    kept = _once(F.split(F.col("row")[text_column], "\n"), without_gone)
    text = F.when(F.col("doc").isNull(), F.col("row")[text_column]).otherwise(kept)
    return joined.select(*[text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns])
