"""Text helpers shared by the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.strip() understands it (it also strips
# the ASCII separators 0x1C-0x1F).  Used inside (?U) patterns.
WHITE = r"[\s\x1c-\x1f]"

_STRIP = rf"(?U)^{WHITE}+|{WHITE}+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(c, _STRIP, "")


def blank_to_null(c: Column) -> Column:
    """NULL for NULL or the empty string, the value otherwise."""
    return F.when(c != "", c)
