"""Platform attribution and clean channel names for raw sales labels.

A raw label such as ``"TT Ánh"`` or ``"douyin_Bảo"`` carries a platform tag.
The platform is decided by a tag at the very start (no word boundary needed
after it), otherwise by the earliest tag that stands as a whole word.  The
clean name drops one leading tag and the separators after it, then applies
the configured aliases.  All of it is regular expressions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chanlytics import config
from chanlytics.functions.text import WHITE, strip_unicode

_WORD = r"[\p{L}\p{N}_]"


def _alt(tags) -> str:
    return "(?:" + "|".join(tags) + ")"


def _leading(tags) -> str:
    return "(?U)(?i)^" + _alt(tags)


def _whole_word(tags) -> str:
    return f"(?U)(?i)(?<!{_WORD}){_alt(tags)}(?!{_WORD})"


def _apply_aliases(name: Column, aliases) -> Column:
    lowered = F.lower(name)
    out = None
    for key, value in aliases:
        out = (F.when if out is None else out.when)(lowered == key, F.lit(value))
    return name if out is None else out.otherwise(name)


def with_labels(df, raw: str, raw_out: str = "channel_raw", platform_out: str = "platform",
                name_out: str = "channel_name", known_platforms=config.KNOWN_PLATFORMS,
                tiktok_tags=config.TIKTOK_TAGS, instagram_tags=config.INSTAGRAM_TAGS,
                aliases=config.NAME_ALIASES):
    """Add (channel_raw, platform, channel_name) for the label column ``raw``.

    Built as staged projections: every regular expression runs once per row
    and the generated code stays small.
    """
    lead = _leading(tuple(tiktok_tags) + tuple(instagram_tags)) + rf"[\s\-_.:|\x1c-\x1f]*"
    s = F.col("_lbl_s")
    staged = df.withColumn(raw_out, F.coalesce(F.col(raw), F.lit(""))).withColumn(
        "_lbl_s", strip_unicode(F.col(raw_out))
    )
    staged = staged.select(
        "*",
        s.rlike(_leading(tiktok_tags)).alias("_lbl_lead_tt"),
        s.rlike(_leading(instagram_tags)).alias("_lbl_lead_ig"),
    )
    # Whole-word tags are searched only when no leading tag decided.
    undecided = ~F.col("_lbl_lead_tt") & ~F.col("_lbl_lead_ig")
    staged = staged.select(
        "*",
        F.when(undecided, F.regexp_instr(s, F.lit(_whole_word(tiktok_tags)))).alias("_lbl_tt"),
        F.when(undecided, F.regexp_instr(s, F.lit(_whole_word(instagram_tags)))).alias("_lbl_ig"),
        F.when(undecided, s).otherwise(strip_unicode(F.regexp_replace(s, lead, ""))).alias("_lbl_rest"),
    )
    staged = staged.withColumn(
        "_lbl_name0", F.when(F.col("_lbl_rest") == "", s).otherwise(F.col("_lbl_rest"))
    ).withColumn(name_out, _apply_aliases(F.col("_lbl_name0"), aliases))
    tt, ig = F.col("_lbl_tt"), F.col("_lbl_ig")
    platform = (
        F.when(F.col("_lbl_lead_tt"), F.lit("tiktok"))
        .when(F.col("_lbl_lead_ig"), F.lit("instagram"))
        .when((tt > 0) & ((ig == 0) | (tt <= ig)), F.lit("tiktok"))
        .when(ig > 0, F.lit("instagram"))
        .otherwise(F.lit("unknown"))
    )
    staged = staged.withColumn("_lbl_platform", platform).withColumn("_lbl_lower", F.lower(F.col(name_out)))
    out = F.col("_lbl_platform")
    for key, value in known_platforms:
        out = F.when((F.col("_lbl_platform") == "unknown") & (F.col("_lbl_lower") == key), F.lit(value)).otherwise(out)
    staged = staged.withColumn(platform_out, out)
    return staged.drop(*[c for c in staged.columns if c.startswith("_lbl_")])


__all__ = ["with_labels", "WHITE"]
