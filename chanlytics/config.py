"""Rule sets and load settings.

Everything a deployment tunes lives here as plain values: header keywords,
platform tags, name aliases, channel-key rules, publishing goals and the
business time zone.  The column builders in ``chanlytics.functions`` compile
these values into native Spark expressions, so no rule runs as Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

# Feeds in the order their records are read; earlier feeds win ties on position.
FEED_ORDER = ("old", "package", "cloudphone")

# Product line stamped on every record of a feed; other feeds get "Unknown".
PRODUCT_TYPES = {"old": "Farmbox", "package": "Package", "cloudphone": "Cloudphone"}
UNKNOWN_PRODUCT = "Unknown"

# Header renames applied to one feed before its headers are aligned with the others.
HEADER_RENAMES = {
    "package": {
        "Số tiền": "Tổng tiền bán",
        "Tuần": "Tuần ttrong tháng",
        "Ngày thanh toán": "Ngày mua",
    }
}

# Logical order fields and the keywords a lowercase header must contain to feed them.
ORDER_FIELD_KEYWORDS = (
    ("channel", ("nguồn khách", "nguon khach", "channel")),
    ("amount", ("tổng tiền bán", "revenue", "số tiền")),
    ("boxes", ("số box", "so box")),
    ("routers", ("số router", "so router")),
    ("sale_date", ("ngày mua", "log_date", "ngày thanh toán")),
    ("week", ("tuần",)),
    ("month", ("tháng", "month")),
    ("order_code", ("mã đơn hàng", "bill id")),
)

# Platform tags as regular-expression fragments, matched ignoring case.
# "tik" and "tok" may be separated by one white space, '-', '_' or '.'.
TIKTOK_TAGS = (r"tik[\s\-_.]?tok", "tt", "douyin")
# Longer spellings come first so that the longest leading tag is removed.
INSTAGRAM_TAGS = ("instagram", "insta", "ig", "reels", "reel")

# Channel-name aliases, keyed by the lowercase name.
NAME_ALIASES = (("rik", "Quân Võ"), ("mai", "Mai"), ("instgaram mai", "Mai"))

# Platform of channels whose label carries no tag, keyed by lowercase name.
KNOWN_PLATFORMS = (("mai", "instagram"),)

# Scraped account spellings that map to one TikTok handle (after normalising).
HANDLE_ALIASES = (("tiktok bảo", "bao.tech"), ("bảo", "bao.tech"))

# Sales channel-key rules on lower(trim(name)), first match wins: substrings -> handle.
SALES_KEY_RULES = (
    (("bảo",), "bao.tech"),
    (("ánh",), "anh.shop"),
    (("việt", "viet"), "viet.lab"),
)


@dataclass(frozen=True)
class DimensionRule:
    """One channel-dimension rule: ILIKE pattern, optional case-sensitive exclusion."""

    pattern: str
    handle: str
    exclude_like: str | None = None


# Channel-dimension rules on the display name, first match wins.
DIMENSION_RULES = (
    DimensionRule("%Ánh%", "anh.shop"),
    DimensionRule("%Bảo%", "bao.tech"),
    DimensionRule("Tiktok %t", "viet.lab", exclude_like="%Bảo%"),
)

# Publishing goals per channel and editor.
WEEKLY_VIDEO_GOAL = 4
MONTHLY_VIDEO_GOAL = 16

# Weight of engagement in the viral score: views + weight * engagement.
VIRAL_ENGAGEMENT_WEIGHT = 5

# Last day whose snapshots teach the forecast of video views; later videos are forecast.
FORECAST_LEARN_UNTIL = date(2026, 3, 31)

# Time zone in which sale instants become business dates.
BUSINESS_TIME_ZONE = "Asia/Ho_Chi_Minh"

# Column defaults for order tables created by older loads.
ORDER_COLUMN_DEFAULTS = (("device_count", 0), ("order_count", 1))


@dataclass(frozen=True)
class LoadSettings:
    """Parameters of one scheduled load.

    ``run_ts`` stamps ``created_at`` on every order so that a rerun on the same
    input writes the same rows; ``allow_partial`` lets a load go ahead when some
    feed pages failed.  ``report_start``/``report_end`` bound a backfill of the
    daily report.
    """

    run_ts: datetime = datetime(2026, 7, 1, 8, 0, 0)
    allow_partial: bool = True
    report_start: date = date(2026, 3, 1)
    report_end: date = date(2026, 3, 31)
    feed_order: tuple = field(default=FEED_ORDER)


DEFAULT_SETTINGS = LoadSettings()
