"""Channel dimension, sales staging and the published reports.

Aggregation happens before every join, on the grain the report needs, so the
joins meet one row per key on the small side.  No join is hinted: the small
sides (per channel-day sales, the dimension, the targets) are sized at run time
by adaptive query execution, which broadcasts them only when their measured
size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise
keeps the shuffle join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlytics import config
from chanlytics.functions.channels import dimension_stats_name, dimension_target, sales_channel_key
from chanlytics.functions.dates import month_label
from chanlytics.functions.text import strip_unicode
from chanlytics.operators.ranking import top_k
from chanlytics.plans.snapshots import (
    engagement,
    strict_cast,
    video_daily_deltas,
    WITHIN_DAY_ORDER,
    STAT_COLUMNS,
)
from chanlytics.operators.windows import last_row_per_group

DAILY_COLUMNS = [
    "log_date", "channel_key", "editor_name", "total_views", "total_engagement", "total_likes",
    "total_comments", "total_shares", "total_saves", "viral_score", "new_videos", "revenue", "leads",
]


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def week_start(c: Column) -> Column:
    return F.trunc(c, "week")


# ------------------------------------------------------------ dimension, sales


def channel_dimension(tiktok_orders: DataFrame, rules=config.DIMENSION_RULES) -> DataFrame:
    """One row per distinct TikTok sales name: MD5 key, target name and stats handle."""
    names = tiktok_orders.select(F.col("channel_name").alias("display_name")).distinct()
    return names.select(
        F.md5(F.col("display_name")).alias("channel_key"),
        "display_name",
        dimension_target(F.col("display_name"), rules).alias("target_name"),
        dimension_stats_name(F.col("display_name"), rules).alias("tiktok_stats_name"),
    )


def stage_sales(tiktok_orders: DataFrame, instagram_orders: DataFrame) -> DataFrame:
    """Both platforms' orders in one frame keyed like the engagement reports."""

    def side(df: DataFrame, platform: str) -> DataFrame:
        return df.select(
            F.lit(platform).alias("platform"),
            sales_channel_key(F.col("channel_name"), platform).alias("channel_key"),
            F.col("revenue").cast("double").alias("revenue"),
            F.lit(0).alias("lead_count"),
            F.col("order_count").cast("int").alias("orders"),
            F.col("device_count").cast("int").alias("device_count"),
            F.col("log_date").cast("date").alias("log_date"),
        )

    return side(tiktok_orders, "tiktok").unionByName(side(instagram_orders, "instagram"))


def instagram_order_report(instagram_orders: DataFrame) -> DataFrame:
    """Every Instagram order with a trimmed channel name."""
    return instagram_orders.select(
        "log_date",
        F.trim(F.col("channel_name")).alias("channel_name"),
        F.lit("instagram").alias("platform"),
        "revenue",
        F.col("order_count").alias("orders"),
        "device_count",
        "week_label",
        "month_label",
    )


# ------------------------------------------------------------------ daily


def _engagement_aggs() -> list[Column]:
    return [
        F.sum("daily_views").alias("total_views"),
        F.sum(engagement()).alias("total_engagement"),
        F.sum("daily_likes").alias("total_likes"),
        F.sum("daily_comments").alias("total_comments"),
        F.sum("daily_shares").alias("total_shares"),
        F.sum("daily_saves").alias("total_saves"),
        F.count_distinct(F.when(F.col("log_date") == F.col("published_date"), F.col("video_id"))).alias("new_videos"),
    ]


def daily_sales(sales: DataFrame) -> DataFrame:
    """Revenue and leads per date and channel key (this grain adds up)."""
    return sales.groupBy("log_date", "channel_key").agg(
        F.sum("revenue").alias("revenue"), F.sum("lead_count").cast("bigint").alias("leads")
    )


def daily_engagement(deltas: DataFrame) -> DataFrame:
    """Engagement gains and new videos per date, channel and editor."""
    return deltas.groupBy("log_date", "channel_key", "editor_name").agg(*_engagement_aggs())


def daily_performance(deltas: DataFrame, sales: DataFrame, weight: int = config.VIRAL_ENGAGEMENT_WEIGHT) -> DataFrame:
    """Engagement gains, viral score and new videos per date, channel and editor,
    beside the channel's revenue that day.

    Revenue is per channel-day and repeats for every editor of that day, so it
    is not additive over editors; ``daily_channel_sales`` is.
    """
    joined = daily_engagement(deltas).join(daily_sales(sales), ["log_date", "channel_key"], "left")
    return joined.select(
        "log_date", "channel_key", "editor_name", "total_views", "total_engagement", "total_likes",
        "total_comments", "total_shares", "total_saves",
        (F.col("total_views") + F.lit(weight) * F.col("total_engagement")).alias("viral_score"),
        "new_videos",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("leads"), F.lit(0).cast("bigint")).alias("leads"),
    )


def deltas_for_range(stats: DataFrame, start: date, end: date) -> DataFrame:
    """Daily gains of the snapshots dated within [start, end], equal to a full build.

    Only the range's snapshots and, per video, the last snapshot before the
    range are read into the window, so a backfill costs the range, not history.
    """
    d = F.col("log_date")
    in_range = stats.filter((d >= F.lit(start)) & (d <= F.lit(end))).select(*STAT_COLUMNS)
    before = stats.filter(d < F.lit(start))
    last_before = last_row_per_group(
        before, ["video_id"], ["log_date", *WITHIN_DAY_ORDER], [c for c in STAT_COLUMNS if c != "video_id"]
    ).select(*STAT_COLUMNS)
    deltas = video_daily_deltas(in_range.unionByName(last_before))
    return deltas.filter((d >= F.lit(start)) & (d <= F.lit(end)))


def daily_performance_for_range(stats: DataFrame, sales: DataFrame, start: date, end: date,
                                weight: int = config.VIRAL_ENGAGEMENT_WEIGHT) -> DataFrame:
    """The daily report restricted to [start, end], with the full build's values."""
    d = F.col("log_date")
    sales_in_range = sales.filter((d >= F.lit(start)) & (d <= F.lit(end)))
    return daily_performance(deltas_for_range(stats, start, end), sales_in_range, weight)


# -------------------------------------------------------------------- KPI


def kpi_progress(stats: DataFrame, weekly_goal: int = config.WEEKLY_VIDEO_GOAL,
                 monthly_goal: int = config.MONTHLY_VIDEO_GOAL) -> DataFrame:
    """Published videos per channel, editor and week or month against fixed goals."""
    videos = stats.filter(F.col("published_date").isNotNull()).select(
        "video_id", "channel_key", "editor_name", "published_date"
    ).distinct()
    periods = F.array(
        F.struct(F.lit("WEEKLY").alias("period_type"), week_start(F.col("published_date")).alias("period_start"),
                 F.lit(weekly_goal).alias("target_videos")),
        F.struct(F.lit("MONTHLY").alias("period_type"), month_start(F.col("published_date")).alias("period_start"),
                 F.lit(monthly_goal).alias("target_videos")),
    )
    exploded = videos.select("channel_key", "editor_name", F.explode(periods).alias("p")).select(
        "channel_key", "editor_name", "p.*"
    )
    counted = exploded.groupBy("channel_key", "editor_name", "period_type", "period_start", "target_videos").agg(
        F.count(F.lit(1)).alias("actual_videos")
    )
    return counted.select(
        "channel_key", "editor_name", "period_start", "period_type", "actual_videos",
        F.col("target_videos").cast("int").alias("target_videos"),
        F.when(F.col("actual_videos") >= F.col("target_videos"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def editor_weekly_output(stats: DataFrame, weekly_goal: int = config.WEEKLY_VIDEO_GOAL) -> DataFrame:
    """Videos each editor published per week on all channels together, beside the weekly goal.

    A video counts once for an editor and week, however many channels or snapshots show it.
    """
    published = stats.filter(F.col("published_date").isNotNull())
    weekly = published.groupBy("editor_name", week_start(F.col("published_date")).alias("week_start"))
    return weekly.agg(F.count_distinct("video_id").alias("videos")).withColumn("target_videos", F.lit(weekly_goal))


def kpi_pass_rates(kpi: DataFrame) -> DataFrame:
    grouped = kpi.groupBy("channel_key", "editor_name", "period_type").agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(F.col("status") == "PASS").alias("passes")
    )
    return grouped.withColumn("pass_rate", F.col("passes") / F.col("periods") * 100.0)


# ---------------------------------------------------------------- monthly


def monthly_sales_groups(tiktok_orders: DataFrame) -> DataFrame:
    return tiktok_orders.groupBy(
        F.replace(F.col("month_label"), F.lit("Tháng "), F.lit("T")).alias("month_label"), "channel_name"
    ).agg(
        F.sum("revenue").alias("actual_revenue"), F.sum("order_count").cast("bigint").alias("actual_orders")
    )


def monthly_performance(tiktok_orders: DataFrame, dim: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly TikTok revenue per sales name against its revenue target.

    Targets join on the typed month label and the dimension's target name; two
    targets for one key give two rows, targets without sales do not appear.
    """
    sales = monthly_sales_groups(tiktok_orders)
    dims = dim.select("channel_key", "display_name", "target_name").distinct()
    with_dim = sales.join(dims, sales["channel_name"] == dims["display_name"], "inner")
    t = targets.select(
        F.col("month_label").alias("_t_month"),
        F.col("channel_name").alias("_t_channel"),
        strict_cast(F.col("target_revenue"), "decimal(28,4)", "target_revenue").alias("target_revenue"),
        strict_cast(F.col("target_leads"), "decimal(28,4)", "target_leads").alias("target_leads"),
    )
    joined = with_dim.join(
        t, (with_dim["month_label"] == t["_t_month"]) & (with_dim["target_name"] == t["_t_channel"]), "left"
    )
    rate = F.when(
        F.col("target_revenue") > 0, F.col("actual_revenue") / F.col("target_revenue").cast("double") * 100.0
    ).otherwise(F.lit(0.0))
    return joined.select(
        with_dim["month_label"],
        F.col("channel_key"),
        F.col("channel_name").alias("sales_display_name"),
        "actual_revenue",
        "target_revenue",
        rate.alias("revenue_achievement_rate"),
        "actual_orders",
        "target_leads",
    )


def unmatched_targets(tiktok_orders: DataFrame, dim: DataFrame, targets: DataFrame) -> DataFrame:
    """Target rows no monthly sales group picks up (wrong label or name)."""
    sales = monthly_sales_groups(tiktok_orders)
    dims = dim.select("display_name", "target_name").distinct()
    keys = sales.join(dims, sales["channel_name"] == dims["display_name"], "inner").select(
        F.col("month_label").alias("_m"), F.col("target_name").alias("_n")
    ).distinct()
    cols = ["month_label", "channel_name", "target_revenue", "target_leads"]
    return targets.join(
        keys, (targets["month_label"] == keys["_m"]) & (targets["channel_name"] == keys["_n"]), "left_anti"
    ).select(*cols)


def channel_rule_conflicts(dim: DataFrame) -> DataFrame:
    """TikTok sales names that the sales-key rules and dimension rules map differently."""
    keyed = dim.select("display_name", sales_channel_key(F.col("display_name"), "tiktok").alias("sales_key"), "target_name")
    return keyed.filter(F.lower("sales_key") != F.lower("target_name"))


# ---------------------------------------------------------- sales reports


def daily_channel_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("log_date", "channel_key").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("lead_count").cast("bigint").alias("leads"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("device_count").cast("bigint").alias("devices"),
    )


def unmatched_sales_days(sales: DataFrame, deltas: DataFrame) -> DataFrame:
    """Channel-days with sales but no snapshot, which the daily report cannot place."""
    groups = sales.groupBy("log_date", "channel_key").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.count_distinct("platform").cast("int").alias("platforms"),
    )
    seen = deltas.select("log_date", "channel_key").distinct()
    return groups.join(seen, ["log_date", "channel_key"], "left_anti")


def monthly_revenue_by_platform(orders: DataFrame) -> DataFrame:
    return orders.groupBy(month_start(F.col("log_date")).alias("month_start"), "platform", "product_type").agg(
        F.sum("order_count").cast("bigint").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("device_count").cast("bigint").alias("devices"),
    )


def month_label_mismatches(orders: DataFrame) -> DataFrame:
    """Orders whose month label disagrees with the month of their sale date."""
    dated = orders.filter(F.col("log_date").isNotNull())
    expected = month_label(F.col("log_date"))
    label = strip_unicode(F.col("month_label"))
    flagged = dated.select("month_label", expected.alias("expected_label"), "platform", "revenue", label.alias("_label"))
    return flagged.filter(F.col("_label").isNull() | (F.col("_label") != F.col("expected_label"))).groupBy(
        "month_label", "expected_label", "platform"
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))


def instagram_monthly_sales(instagram_report: DataFrame) -> DataFrame:
    return instagram_report.groupBy("month_label", "channel_name").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("device_count").cast("bigint").alias("devices"),
        F.count_distinct("log_date").cast("int").alias("days"),
    )


def top_channels_monthly(sales: DataFrame, k: int = 5) -> DataFrame:
    """Top channel keys by revenue per platform and month, with their revenue share."""
    per_channel = sales.filter(F.col("log_date").isNotNull() & F.col("channel_key").isNotNull()).groupBy(
        "platform", month_start(F.col("log_date")).alias("month_start"), "channel_key"
    ).agg(
        # doubles summed in another order differ in their last digits; decimals rank equal revenue by name
        F.sum(F.col("revenue").cast("decimal(28,8)")).alias("_exact"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
    )
    totals = per_channel.groupBy("platform", "month_start").agg(F.sum("revenue").alias("_total"))
    with_share = per_channel.join(totals, ["platform", "month_start"]).withColumn(
        "share", F.when(F.col("_total") != 0, F.col("revenue") / F.col("_total") * 100.0)
    )
    ranked = top_k(with_share, ["platform", "month_start"], [F.col("_exact").desc(), F.col("channel_key").asc()], k)
    return ranked.select("platform", "month_start", F.col("rank").cast("int"), "channel_key", "revenue", "orders", "share")


def month_over_month_revenue(sales: DataFrame) -> DataFrame:
    """Monthly revenue per channel key and its change against the previous calendar month."""
    monthly = sales.filter(F.col("log_date").isNotNull()).groupBy(
        "channel_key", month_start(F.col("log_date")).alias("month_start")
    ).agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("channel_key").orderBy("month_start")
    prev = F.when(
        F.lag("month_start").over(w) == F.add_months(F.col("month_start"), -1), F.lag("revenue").over(w)
    ).otherwise(F.lit(0.0))
    with_prev = monthly.withColumn("previous_revenue", prev)
    return with_prev.withColumn(
        "change_pct",
        F.when(
            F.col("previous_revenue") > 0,
            (F.col("revenue") - F.col("previous_revenue")) / F.col("previous_revenue") * 100.0,
        ),
    )


def revenue_alerts(daily_sales: DataFrame, last_day: date) -> DataFrame:
    """Episodes in which a channel's weekly revenue fell below half, or rose above twice, its usual level.

    A day's week is its own seven days; the usual level is a quarter of the 28 days
    before them.  Days without sales count as zero, also after a channel's last sale.
    A day is judged from the 35th day of its channel on, if at least 14 of those 28 days
    had revenue.  Neighbouring days with the same alert form one episode, which
    shows the figures of its last day.  ``daily_sales`` has one row per channel and
    day, so windows run over a channel's calendar, not over its orders.
    """
    known = daily_sales.filter(F.col("log_date") <= F.lit(last_day)).select(
        "channel_key", "log_date", F.col("revenue").cast("decimal(28,8)").alias("_revenue")
    )
    by_day = Window.partitionBy("channel_key").orderBy("log_date")
    next_day = F.coalesce(F.lead("log_date").over(by_day), F.date_add(F.lit(last_day), 1))
    spans = known.select("*", next_day.alias("_next"), F.min("log_date").over(Window.partitionBy("channel_key")).alias("_first"))
    days = spans.select("channel_key", "_first", "_revenue", "log_date", F.explode(F.sequence("log_date", F.date_sub("_next", 1))).alias("day"))
    revenue = F.when(F.col("day") == F.col("log_date"), F.coalesce("_revenue", F.lit(0))).otherwise(F.lit(0)).cast("decimal(28,8)")
    calendar = Window.partitionBy("channel_key").orderBy("day")
    month_before = calendar.rowsBetween(-34, -7)
    judged = days.select("channel_key", "_first", "day", revenue.alias("_revenue")).select(
        "channel_key", "day", (F.date_diff("day", "_first") >= 34).alias("_old"),
        F.sum("_revenue").over(calendar.rowsBetween(-6, 0)).alias("_week"),
        F.sum("_revenue").over(month_before).alias("_month"),
        F.count(F.when(F.col("_revenue") > 0, 1)).over(month_before).alias("_active"),
    ).filter(F.col("_old") & (F.col("_active") >= 14))
    direction = F.when(F.col("_week") * 8 < F.col("_month"), "drop").when(F.col("_week") * 2 > F.col("_month"), "surge")
    alerts = judged.withColumn("direction", direction).filter(F.col("direction").isNotNull())
    place = F.row_number().over(Window.partitionBy("channel_key", "direction").orderBy("day"))
    return alerts.withColumn("_episode", F.date_sub("day", place)).groupBy("channel_key", "direction", "_episode").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.max_by("_week", "day").cast("double").alias("week_revenue"),
        (F.max_by("_month", "day").cast("double") / 4).alias("usual_revenue"),
    ).drop("_episode")


# ----------------------------------------------------- engagement reports


def weekly_channel_engagement(deltas: DataFrame) -> DataFrame:
    dated = deltas.filter(F.col("log_date").isNotNull())
    return dated.groupBy("channel_key", week_start(F.col("log_date")).alias("week_start")).agg(
        F.sum("daily_views").alias("views"),
        F.sum(engagement()).alias("engagement"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct(F.when(F.col("log_date") == F.col("published_date"), F.col("video_id"))).alias("new_videos"),
    )


def monthly_channel_scorecard(deltas: DataFrame, sales: DataFrame) -> DataFrame:
    """Monthly gains, new videos, revenue and orders per channel key."""
    engaged = deltas.filter(F.col("log_date").isNotNull() & F.col("channel_key").isNotNull()).groupBy(
        "channel_key", month_start(F.col("log_date")).alias("month_start")
    ).agg(
        F.sum("daily_views").alias("views"),
        F.sum(engagement()).alias("engagement"),
        F.count_distinct(F.when(F.col("log_date") == F.col("published_date"), F.col("video_id"))).alias("new_videos"),
    )
    sold = sales.filter(F.col("log_date").isNotNull() & F.col("channel_key").isNotNull()).groupBy(
        "channel_key", month_start(F.col("log_date")).alias("month_start")
    ).agg(F.sum("revenue").alias("revenue"), F.sum("orders").cast("bigint").alias("orders"))
    joined = engaged.join(sold, ["channel_key", "month_start"], "left")
    return joined.select(
        "channel_key", "month_start", "views", "engagement", "new_videos",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
    )


def top_videos_monthly(deltas: DataFrame, k: int = 10) -> DataFrame:
    per_video = deltas.filter(
        F.col("log_date").isNotNull() & F.col("channel_key").isNotNull() & F.col("daily_views").isNotNull()
    ).groupBy("channel_key", month_start(F.col("log_date")).alias("month_start"), "video_id").agg(
        F.sum("daily_views").alias("views")
    )
    ranked = top_k(per_video, ["channel_key", "month_start"], [F.col("views").desc(), F.col("video_id").asc()], k)
    return ranked.select("channel_key", "month_start", F.col("rank").cast("int"), "video_id", "views")


def editor_leaderboard(daily: DataFrame, k: int = 5) -> DataFrame:
    per_editor = daily.filter(
        F.col("log_date").isNotNull() & F.col("editor_name").isNotNull() & F.col("viral_score").isNotNull()
    ).groupBy(month_start(F.col("log_date")).alias("month_start"), "editor_name").agg(
        F.sum("viral_score").alias("viral_score"), F.sum("new_videos").alias("new_videos")
    )
    ranked = top_k(per_editor, ["month_start"], [F.col("viral_score").desc(), F.col("editor_name").asc()], k)
    return ranked.select("month_start", F.col("rank").cast("int"), "editor_name", "viral_score", "new_videos")


def channel_daily_funnel(deltas: DataFrame, sales: DataFrame) -> DataFrame:
    """Per channel key and day: engagement gains beside sales, additive on both sides.

    Unlike the daily report, revenue is not repeated per editor, and sales on
    days without snapshots are kept (their engagement columns are NULL).  Rows
    with a NULL date or key never match the other side and stay separate.
    """
    engaged = deltas.groupBy("log_date", "channel_key").agg(
        F.sum("daily_views").alias("views"),
        F.sum(engagement()).alias("engagement"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct(F.when(F.col("log_date") == F.col("published_date"), F.col("video_id"))).alias("new_videos"),
    ).withColumn("_engaged", F.lit(True))
    sold = sales.groupBy("log_date", "channel_key").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )
    cond = (engaged["log_date"] == sold["log_date"]) & (engaged["channel_key"] == sold["channel_key"])
    joined = engaged.join(sold, cond, "full_outer")
    return joined.select(
        F.when(F.col("_engaged"), engaged["log_date"]).otherwise(sold["log_date"]).alias("log_date"),
        F.when(F.col("_engaged"), engaged["channel_key"]).otherwise(sold["channel_key"]).alias("channel_key"),
        "views", "engagement", "videos", "new_videos",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
    )


def editor_revenue(daily: DataFrame) -> DataFrame:
    """Monthly revenue and views per editor, with each channel-day's revenue divided among its editors.

    Shares follow the views that the editors' videos gained that day; losses
    and unknown gains count as none, and without any gains all share alike.
    So the revenue adds up, unlike that of the daily report.
    """
    day = Window.partitionBy("log_date", "channel_key")
    gained = F.greatest(F.coalesce("total_views", F.lit(0)), F.lit(0)).cast("double")
    weighed = daily.filter(F.col("log_date").isNotNull()).select(
        "*", gained.alias("_gain"), F.sum(gained).over(day).alias("_gains"), F.count(F.lit(1)).over(day).alias("_editors")
    )
    share = F.when(F.col("_gains") > 0, F.col("_gain") / F.col("_gains")).otherwise(1 / F.col("_editors"))
    return weighed.groupBy(month_start(F.col("log_date")).alias("month_start"), "editor_name").agg(
        F.sum(F.col("revenue") * share).alias("revenue"), F.sum("total_views").alias("views")
    )


def target_pacing(tiktok_orders: DataFrame, targets: DataFrame, rules=config.DIMENSION_RULES) -> DataFrame:
    """How far each monthly revenue target is reached on every day with sales, beside the part of the month gone by.

    Sales belong to the month of their date and to the target name of their
    channel.  Each target of a month and channel gives rows of its own.
    """
    named = tiktok_orders.filter(F.col("log_date").isNotNull()).select(
        month_label(F.col("log_date")).alias("month_label"), dimension_target(F.col("channel_name"), rules).alias("channel_name"),
        "log_date", "revenue",
    )
    daily = named.groupBy("month_label", "channel_name", "log_date").agg(F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("month_label", "channel_name").orderBy("log_date").rowsBetween(Window.unboundedPreceding, 0)
    wanted = targets.select(
        "month_label", "channel_name", strict_cast(F.col("target_revenue"), "decimal(28,4)", "target_revenue").alias("target_revenue")
    )
    paced = daily.withColumn("month_revenue", F.sum("revenue").over(so_far)).join(wanted, ["month_label", "channel_name"])
    target = F.col("target_revenue")
    return paced.select(
        "month_label", "channel_name", "log_date", "revenue", "month_revenue", "target_revenue",
        F.when(target > 0, F.col("month_revenue") / target.cast("double") * 100.0).otherwise(F.lit(0.0)).alias("achieved_pct"),
        (F.dayofmonth("log_date") / F.dayofmonth(F.last_day("log_date")) * 100.0).alias("elapsed_pct"),
    )
