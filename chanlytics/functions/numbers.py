"""Lenient numbers for amounts and device counts.

A value is readable only when, stripped of white space, it is a plain decimal
number: optional sign, digits with at most one '.', optional exponent.  Thousand
separators (``1,000``, ``1.500.000``), suffixes such as ``12d`` and words are
unreadable and count as zero, as do infinities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chanlytics.functions.text import strip_unicode

PLAIN_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def is_plain_number(stripped: Column) -> Column:
    return stripped.rlike(PLAIN_NUMBER)


def with_order_numbers(df, amount: str = "amount", boxes: str = "boxes", routers: str = "routers"):
    """Add revenue, device_count and amount_zeroed, reading each raw value once."""
    staged = df.select(
        "*",
        strip_unicode(F.col(amount)).alias("_num_a"),
        strip_unicode(F.col(boxes)).alias("_num_b"),
        strip_unicode(F.col(routers)).alias("_num_r"),
    )

    def value(c: str) -> Column:
        v = F.when(is_plain_number(F.col(c)), F.col(c).try_cast("double"))
        return v

    staged = staged.select(
        "*",
        value("_num_a").alias("_num_av"),
        value("_num_b").alias("_num_bv"),
        value("_num_r").alias("_num_rv"),
        is_plain_number(F.col("_num_a")).alias("_num_a_ok"),
    )

    def finite_or_zero(c: str) -> Column:
        v = F.col(c)
        return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v).otherwise(F.lit(0.0))

    staged = staged.withColumns({
        "revenue": finite_or_zero("_num_av"),
        "device_count": (finite_or_zero("_num_bv") + finite_or_zero("_num_rv")).try_cast("int"),
        "amount_zeroed": F.col(amount).isNotNull() & (F.col(amount) != "") & ~F.col("_num_a_ok"),
    })
    return staged.drop(*[c for c in staged.columns if c.startswith("_num_")])


def finite_number(raw: Column) -> Column:
    """The number that a raw amount reads as; NULL if it is missing, unreadable or not finite."""
    text = strip_unicode(raw)
    value = F.when(is_plain_number(text), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
