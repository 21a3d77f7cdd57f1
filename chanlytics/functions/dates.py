"""Sale dates in any of the encodings the feeds use.

Epoch milliseconds (above 10^12) and epoch seconds (above 10^9) are numbers;
text starting ``yyyy-MM-dd`` is ISO with its offset honoured; other text is
day-first ``d/M/yyyy[ H:mm[:ss]]`` with '/', '-' or '.' as separators.  Text
without an offset is UTC.  Impossible dates and instants past the nanosecond
limit of 2262-04-11 read as NULL.  Jobs run with the session time zone set to
UTC (see ``chanlytics.session``), so parsed instants are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chanlytics import config
from chanlytics.functions.numbers import is_plain_number
from chanlytics.functions.text import strip_unicode

# Latest representable instant in nanoseconds since the epoch, in microseconds.
MAX_EPOCH_MICROS = 9223372036854775

_ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST = (
    r"^([0-9]{1,2})[/.\-]([0-9]{1,2})[/.\-]([0-9]{4})"
    r"(?:\s+([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
)


def with_business_date(df, raw: str, out: str = "log_date", zone: str = config.BUSINESS_TIME_ZONE):
    """Add ``out``: the business date of the raw sale-date column ``raw``.

    Staged so that each regular expression and cast runs once per row.
    """
    s = F.col("_sd_s")
    staged = df.withColumn("_sd_s", strip_unicode(F.col(raw)))
    staged = staged.select("*", is_plain_number(s).alias("_sd_is_num"))
    staged = staged.select(
        "*",
        F.when(F.col("_sd_is_num"), s.try_cast("double")).alias("_sd_num"),
        (~F.col("_sd_is_num") & s.rlike(_ISO_PREFIX)).alias("_sd_iso"),
    )
    staged = staged.select("*", (~F.col("_sd_is_num") & ~F.col("_sd_iso") & s.rlike(_DAY_FIRST)).alias("_sd_dm"))
    # The day-first parts are extracted only for day-first text.
    staged = staged.select(
        "*", *[F.when(F.col("_sd_dm"), F.regexp_extract(s, _DAY_FIRST, i)).alias(f"_sd_p{i}") for i in range(1, 7)]
    )
    v = F.col("_sd_num")
    micros = F.when(v > 1e12, v * 1000.0).when(v > 1e9, v * 1000000.0)

    def padded(i: int, default: str) -> Column:
        p = F.col(f"_sd_p{i}")
        return F.when(p == "", F.lit(default)).otherwise(F.lpad(p, 2, "0"))

    canonical = F.concat(
        F.col("_sd_p3"), F.lit("-"), padded(2, "00"), F.lit("-"), padded(1, "00"), F.lit(" "),
        padded(4, "00"), F.lit(":"), padded(5, "00"), F.lit(":"), padded(6, "00"),
    )
    staged = staged.withColumn("_sd_micros", micros)
    instant = (
        F.when(F.col("_sd_is_num"),
               F.when(F.col("_sd_micros") <= float(MAX_EPOCH_MICROS), F.timestamp_micros(F.col("_sd_micros").cast("long"))))
        .when(F.col("_sd_iso"), s.try_cast("timestamp"))
        .when(F.col("_sd_dm"), F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss")))
    )
    staged = staged.withColumn("_sd_instant", instant)
    in_range = F.unix_micros("_sd_instant") <= MAX_EPOCH_MICROS
    staged = staged.withColumn(out, F.when(in_range, business_date(F.col("_sd_instant"), zone)))
    return staged.drop(*[c for c in staged.columns if c.startswith("_sd_")])


def business_date(instant: Column, zone: str = config.BUSINESS_TIME_ZONE) -> Column:
    """Calendar date of a UTC instant in the business time zone."""
    return F.to_date(F.from_utc_timestamp(instant, zone))


def month_label(day: Column) -> Column:
    """A date's month the way sales staff label it, such as T4/2026."""
    return F.concat(F.lit("T"), F.month(day).cast("string"), F.lit("/"), F.lpad(F.year(day).cast("string"), 4, "0"))
