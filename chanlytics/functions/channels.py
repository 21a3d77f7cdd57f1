"""Channel keys that connect sales names, scraped accounts and targets.

Three different rules exist, kept apart on purpose:

* ``stats_handle`` turns a scraped account cell (profile URL, ``@handle``,
  nickname) into a TikTok handle;
* ``sales_channel_key`` maps a TikTok sales name onto that handle so daily
  engagement and sales meet;
* ``dimension_target`` maps a sales display name to the name used in targets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chanlytics import config

# First match only: either a profile-URL prefix or an '@' at the very start.
_HANDLE_PREFIX = r"(?s)^(.*?)(?:https?://(?:www\.)?tiktok\.com/@?|^@)"


def stats_handle(raw: Column, aliases=config.HANDLE_ALIASES) -> Column:
    """Normalised TikTok handle of a scraped account cell; NULL stays NULL.

    The prefix removal is case-sensitive and happens before trimming spaces and
    lowercasing, so trailing URL paths and inner spaces survive.
    """
    key = F.lower(F.trim(F.regexp_replace(raw, _HANDLE_PREFIX, "$1")))
    out = None
    for spelling, handle in aliases:
        out = (F.when if out is None else out.when)(key == spelling, F.lit(handle))
    return key if out is None else out.otherwise(key)


def sales_channel_key(name: Column, platform: str, rules=config.SALES_KEY_RULES) -> Column:
    """Channel key of a sales row: TikTok names go through the substring rules."""
    if platform != "tiktok":
        return F.trim(name)
    n = F.lower(F.trim(name))
    out = None
    for needles, handle in rules:
        cond = None
        for needle in needles:
            c = n.contains(needle)
            cond = c if cond is None else (cond | c)
        out = (F.when if out is None else out.when)(cond, F.lit(handle))
    return n if out is None else out.otherwise(n)


def _dimension_match(name: Column, rule: config.DimensionRule) -> Column:
    cond = name.ilike(rule.pattern)
    if rule.exclude_like is not None:
        cond = cond & ~name.like(rule.exclude_like)
    return cond


def dimension_target(name: Column, rules=config.DIMENSION_RULES) -> Column:
    """Target name of a display name: the first matching rule's handle, else the name."""
    out = None
    for rule in rules:
        out = (F.when if out is None else out.when)(_dimension_match(name, rule), F.lit(rule.handle))
    return name if out is None else out.otherwise(name)


def dimension_stats_name(name: Column, rules=config.DIMENSION_RULES) -> Column:
    """'@' plus the matching rule's handle, else the display name unchanged."""
    out = None
    for rule in rules:
        out = (F.when if out is None else out.when)(_dimension_match(name, rule), F.lit("@" + rule.handle))
    return name if out is None else out.otherwise(name)
