"""Scraped video snapshots: typing, daily gains and snapshot diagnostics.

Snapshots are cumulative counters per video and day.  Daily gains come from
the previous snapshot of the same video, ordered by date (NULL dates last) and
then by the counters and remaining columns, so ties have one defined order.
The lookup of the previous snapshot is split by day (see
``chanlytics.operators.windows``) so that a video polled all day long never
lands in a single task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlytics.functions.channels import stats_handle
from chanlytics.operators.windows import lag_within_days, last_row_per_group

COUNTERS = ("views", "likes", "comments", "shares", "saves")
TOTALS = [f"total_{c}" for c in COUNTERS]
RAW_COUNTERS = ("view_count", "like_count", "comment_count", "share_count", "save_count")
STAT_COLUMNS = [
    "video_id", "channel_key", "editor_name", *TOTALS, "follower_count", "log_date", "published_date",
]
# Order of a video's snapshots after the date: counters, then the remaining
# columns; follower_count last, so rows differing only there have one order.
WITHIN_DAY_ORDER = [*TOTALS, "channel_key", "editor_name", "published_date", "follower_count"]
SEQUENCE_ORDER = ["log_date", *WITHIN_DAY_ORDER]
# Columns of the merged one-row-per-video-and-day table.
MERGED_COLUMNS = [
    "video_id", "log_date", "channel_key", "editor_name", *TOTALS, "follower_count", "published_date", "scraped_at",
]


def strict_cast(c: Column, to: str, what: str) -> Column:
    """Cast that fails the job on malformed text; NULL stays NULL.

    Fails regardless of the session's ANSI setting.  A date needs all its parts
    and nothing else: Spark's own cast also takes ``2026-04`` or trailing text.
    """
    value = c.try_cast(to)
    if to == "date":
        value = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), value)
    return F.when(c.isNotNull() & value.isNull(), F.raise_error(F.concat(F.lit(f"malformed {what}: "), c))).otherwise(value)


def stage_video_stats(snapshots: DataFrame, keep_scraped_at: bool = False) -> DataFrame:
    """Typed snapshots with the account cell normalised to a TikTok handle."""
    cols = [
        F.col("video_id"),
        stats_handle(F.col("channel_name")).alias("channel_key"),
        F.col("editor_name"),
        *[strict_cast(F.col(raw), "bigint", raw).alias(t) for raw, t in zip(RAW_COUNTERS, TOTALS)],
        strict_cast(F.col("follower_count"), "bigint", "follower_count").alias("follower_count"),
        strict_cast(F.col("log_date"), "date", "log_date").alias("log_date"),
        strict_cast(F.col("published_date"), "date", "published_date").alias("published_date"),
    ]
    if keep_scraped_at:
        cols.append(F.col("scraped_at"))
    return snapshots.select(*cols)


def video_daily_deltas(stats: DataFrame) -> DataFrame:
    """Each snapshot plus the previous snapshot's counters and the gains since then.

    A first snapshot reports its whole total, drops stay negative and gaps
    accrue to the later day.  Followers are not differenced.
    """
    lagged = lag_within_days(stats.select(*STAT_COLUMNS), "video_id", "log_date", WITHIN_DAY_ORDER, TOTALS, prefix="_prev_")
    prev = [F.col(f"_prev_total_{c}").alias(f"prev_{c}") for c in COUNTERS]
    daily = [
        F.coalesce(F.col(f"total_{c}") - F.col(f"_prev_total_{c}"), F.col(f"total_{c}")).alias(f"daily_{c}")
        for c in COUNTERS
    ]
    return lagged.select(*STAT_COLUMNS, *prev, *daily)


def engagement(prefix: str = "daily_") -> Column:
    """Likes + comments + shares + saves of one row; NULL if any part is NULL."""
    return F.col(f"{prefix}likes") + F.col(f"{prefix}comments") + F.col(f"{prefix}shares") + F.col(f"{prefix}saves")


# ---------------------------------------------------------------- diagnostics


def late_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date: rows, rows landing more than a day late, and the worst delay."""
    dated = snapshots.filter(F.col("log_date").isNotNull()).select(
        strict_cast(F.col("log_date"), "date", "log_date").alias("log_date"),
        F.datediff(F.to_date("scraped_at"), strict_cast(F.col("log_date"), "date", "log_date")).alias("delay"),
    )
    return dated.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > 1).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def handle_variants(snapshots: DataFrame) -> DataFrame:
    """Every raw account spelling with its normalised handle, rows and videos."""
    per_spelling = snapshots.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos")
    )
    return per_spelling.select(
        stats_handle(F.col("channel_name")).alias("channel_key"), "channel_name", "rows", "videos"
    )


def videos_with_editor_changes(stats: DataFrame) -> DataFrame:
    """Videos credited to more than one editor (names compared exactly)."""
    pairs = stats.filter(F.col("editor_name").isNotNull()).select("video_id", "editor_name").distinct()
    per_video = pairs.groupBy("video_id").agg(
        F.count(F.lit(1)).cast("int").alias("editors"),
        F.array_sort(F.collect_list("editor_name")).alias("editor_names"),
    )
    return per_video.filter(F.col("editors") > 1)


def snapshot_null_checks(snapshots: DataFrame) -> DataFrame:
    """Missing values per snapshot column, beside the table's row count."""
    cols = snapshots.columns
    counts = snapshots.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(cols)])
    )
    return counts.select(stacked.alias("s"), "_total").select(
        "s.column_name", "s.null_rows", F.col("_total").alias("total_rows")
    )


def conflicting_snapshots(stats: DataFrame) -> DataFrame:
    """Videos with several snapshots on one date: exact repeats versus different scrapes."""
    dated = stats.filter(F.col("log_date").isNotNull())
    grouped = dated.groupBy("video_id", "log_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in STAT_COLUMNS])).alias("distinct_rows"),
        F.max("total_views").alias("max_views"),
    )
    return grouped.filter(F.col("rows") > 1).select(
        "video_id", "log_date", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"), "max_views",
    )


def snapshot_gaps(stats: DataFrame) -> DataFrame:
    """Runs of missing days between consecutive snapshot dates of each video."""
    days = stats.filter(F.col("log_date").isNotNull()).select("video_id", "log_date").distinct()
    w = Window.partitionBy("video_id").orderBy("log_date")
    with_prev = days.select("video_id", "log_date", F.lag("log_date").over(w).alias("prev"))
    gaps = with_prev.filter(F.datediff("log_date", "prev") > 1)
    return gaps.select(
        "video_id",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("log_date", 1).alias("gap_end"),
        (F.datediff("log_date", "prev") - 1).cast("int").alias("missing_days"),
    )


def video_counter_drops(deltas: DataFrame) -> DataFrame:
    """One row per snapshot and counter whose cumulative value went down."""
    any_drop = None
    for c in COUNTERS:
        d = F.col(f"daily_{c}") < 0
        any_drop = d if any_drop is None else (any_drop | d)
    drops = deltas.filter(any_drop)
    exploded = drops.select(
        "video_id", "channel_key", "log_date",
        F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("counter"),
                F.col(f"daily_{c}").alias("delta"),
                F.col(f"prev_{c}").alias("previous"),
                F.col(f"total_{c}").alias("current"),
            )
            for c in COUNTERS
        ])).alias("d"),
    )
    return exploded.filter(F.col("d.delta") < 0).select("video_id", "channel_key", "log_date", "d.*")


def video_lifetime_totals(stats: DataFrame) -> DataFrame:
    """Latest counters of every video, with its first and last snapshot date."""
    dated = stats.filter(F.col("log_date").isNotNull())
    latest = last_row_per_group(
        dated, ["video_id"], SEQUENCE_ORDER, ["channel_key", "editor_name", "published_date", *TOTALS]
    )
    span = dated.groupBy("video_id").agg(
        F.min("log_date").alias("first_log_date"),
        F.max("log_date").alias("last_log_date"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return latest.join(span, "video_id").select(
        "video_id", "channel_key", "editor_name", "published_date", "first_log_date", "last_log_date",
        "snapshots", *TOTALS,
    )


def daily_follower_change(stats: DataFrame) -> DataFrame:
    """Followers per account and day, and the change since the account's previous day."""
    daily = (
        stats.filter(F.col("channel_key").isNotNull() & F.col("log_date").isNotNull() & F.col("follower_count").isNotNull())
        .groupBy("channel_key", "log_date")
        .agg(F.max("follower_count").alias("followers"))
    )
    w = Window.partitionBy("channel_key").orderBy("log_date")
    prev_followers = F.lag("followers").over(w)
    prev_date = F.lag("log_date").over(w)
    return daily.select(
        "channel_key", "log_date", "followers",
        prev_followers.alias("previous_followers"),
        (F.col("followers") - prev_followers).alias("change"),
        F.datediff("log_date", prev_date).cast("int").alias("days_since"),
    )


def channel_snapshot_freshness(snapshots: DataFrame) -> DataFrame:
    """Per account: last scrape, last snapshot date, videos and rows."""
    keyed = snapshots.select(
        stats_handle(F.col("channel_name")).alias("channel_key"),
        "video_id",
        "scraped_at",
        strict_cast(F.col("log_date"), "date", "log_date").alias("log_date"),
    )
    return keyed.groupBy("channel_key").agg(
        F.max("scraped_at").alias("last_scraped_at"),
        F.max("log_date").alias("last_log_date"),
        F.count_distinct("video_id").alias("videos"),
        F.count(F.lit(1)).alias("rows"),
    )


def latest_per_video_day(stats_with_scrape: DataFrame) -> DataFrame:
    """One snapshot per (video_id, log_date): the latest scrape, ties broken by the delta order."""
    dated = stats_with_scrape.filter(F.col("log_date").isNotNull())
    winner_order = ["scraped_at", *WITHIN_DAY_ORDER]
    return last_row_per_group(
        dated, ["video_id", "log_date"], winner_order,
        ["channel_key", "editor_name", *TOTALS, "follower_count", "published_date", "scraped_at"],
    ).select(*MERGED_COLUMNS)


def approx_monthly_active_videos(stats: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct videos per account and month, from an HLL sketch.

    Sketches merge on the map side, so each partition ships one compact sketch
    per group.  Small groups stay in the sketch's coupon list, whose count is
    exact; large groups have a relative standard error near 1.04 / 2^(k/2).
    """
    dated = stats.filter(F.col("channel_key").isNotNull() & F.col("log_date").isNotNull())
    return dated.groupBy("channel_key", F.trunc("log_date", "month").alias("month_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("video_id", lg_config_k)).cast("double").alias("active_videos")
    )


def approx_view_gain_percentiles(deltas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily view gains per account and month."""
    rows = deltas.filter(
        F.col("channel_key").isNotNull() & F.col("log_date").isNotNull() & F.col("daily_views").isNotNull()
    )
    return rows.groupBy("channel_key", F.trunc("log_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("daily_views", 0.5, accuracy).cast("double").alias("p50_views"),
        F.percentile_approx("daily_views", 0.9, accuracy).cast("double").alias("p90_views"),
    )


def _views_by_age(stats_with_scrape: DataFrame, ages: tuple[int, ...]) -> DataFrame:
    """One row per video with a column ``_<age>`` for each age in days; NULL where the video does not count.

    A video counts at an age if it was still seen then or later; its views are the
    latest known up to that day.  One grouped aggregate answers all ages: no join
    of days to days.
    """
    published = video_lifetime_totals(stats_with_scrape).select("video_id", "channel_key", "published_date").dropna()
    seen = latest_per_video_day(stats_with_scrape).select("video_id", "log_date", "total_views").join(published, "video_id")

    def at(age: int) -> Column:
        due = F.date_add("published_date", age)
        known = F.when(F.col("total_views").isNotNull() & (F.col("log_date") <= due), F.col("log_date"))
        views = F.max_by("total_views", known)
        return F.when(F.max(F.col("log_date") >= due) & F.max(known).isNotNull(), views).alias(f"_{age}")

    return seen.groupBy("video_id", "channel_key", "published_date").agg(*[at(age) for age in ages])


def views_at_ages(stats_with_scrape: DataFrame, ages: tuple[int, ...]) -> DataFrame:
    """Views of each video at given ages in days, as (video_id, channel_key, published_date, age_days, views)."""
    by_video = _views_by_age(stats_with_scrape, ages)
    each = F.array(*[F.struct(F.lit(age).alias("age_days"), F.col(f"_{age}").alias("views")) for age in ages])
    return by_video.select("video_id", "channel_key", "published_date", F.inline(each)).filter(F.col("views").isNotNull())


def views_by_video_age(stats_with_scrape: DataFrame, ages: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Average and median views that a channel's videos of a month had at given ages."""
    reached = views_at_ages(stats_with_scrape, ages)
    return reached.groupBy("channel_key", F.trunc("published_date", "month").alias("published_month"), "age_days").agg(
        F.count(F.lit(1)).alias("videos"), F.avg("views").alias("average_views"), F.median("views").alias("median_views")
    )


def forecast_video_views(stats_with_scrape: DataFrame, learn_until: date, least_videos: int = 5) -> DataFrame:
    """Views that videos published after ``learn_until`` will have after 28 days, told from their first week.

    Videos whose views had nearly settled by the middle of the week grow little
    afterwards.  So videos are classed by the share of their day-7 views that they
    had on days 3 and 4, and a class's median growth from day 7 to day 28 is the
    forecast.  It is learnt from snapshots up to ``learn_until``; classes with fewer
    than ``least_videos`` use the growth of all.  Medians come from mergeable
    sketches, and the learnt table has one row per class, whatever the input's size.
    """
    early = F.coalesce("_3", "_7") + F.coalesce("_4", "_7")
    # twentieths; counters that fell back count as settled
    pace = F.when(F.col("_7") > 0, F.least(F.floor(early * 10 / F.col("_7")), F.lit(20))).cast("int")
    taught = _views_by_age(stats_with_scrape.filter(F.col("log_date") <= F.lit(learn_until)), (3, 4, 7, 28))
    taught = taught.filter((F.col("_7") > 0) & F.col("_28").isNotNull())
    growth = taught.select(F.explode(F.array(pace, F.lit(-1))).alias("pace"), (F.col("_28") / F.col("_7")).alias("growth"))
    growth = growth.groupBy("pace").agg(F.percentile_approx("growth", 0.5, 10000).alias("growth"), F.count(F.lit(1)).alias("videos"))
    own = growth.filter((F.col("pace") >= 0) & (F.col("videos") >= least_videos)).select("pace", F.col("growth").alias("_own"))
    overall = growth.filter(F.col("pace") == -1).select(F.col("pace").alias("_all"), F.col("growth").alias("_overall"))

    videos = _views_by_age(stats_with_scrape, (3, 4, 7)).filter(F.col("_7").isNotNull() & (F.col("published_date") > F.lit(learn_until)))
    known = videos.withColumn("pace", pace).withColumn("_all", F.lit(-1)).join(own, "pace", "left").join(overall, "_all", "left")
    factor = F.greatest(F.coalesce("_own", "_overall", F.lit(1.0)), F.lit(1.0))
    return known.select("video_id", "channel_key", "published_date", F.col("_7").alias("day7_views"), (F.col("_7") * factor).alias("forecast_views"))


def complete_snapshots(stats_with_scrape: DataFrame) -> DataFrame:
    """One row per video and day from its first snapshot to its last, with missing counters filled in.

    A missing counter lies on the straight line between the nearest days that have
    it, rounded down; before the first and after the last such day it stays NULL.
    Every snapshot row brings forth the missing days that follow it, so days are
    never joined to days.  Windows run over one row per day of a video.
    """
    by_day = Window.partitionBy("video_id").orderBy("log_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = by_day.rowsBetween(1, Window.unboundedFollowing)

    def known(total: str) -> Column:
        return F.when(F.col(total).isNotNull(), F.struct(F.col("log_date").alias("day"), F.col(total).alias("value")))

    around = [
        column for total in TOTALS
        for column in (F.last(known(total), True).over(so_far).alias(f"_before_{total}"), F.first(known(total), True).over(later).alias(f"_after_{total}"))
    ]
    next_day = F.coalesce(F.lead("log_date").over(by_day), F.date_add("log_date", 1))
    rows = latest_per_video_day(stats_with_scrape).select(
        "video_id", F.col("log_date").alias("_seen"), "channel_key", "editor_name", "published_date", next_day.alias("_next"), *around
    )
    days = rows.withColumn("log_date", F.explode(F.sequence("_seen", F.date_sub("_next", 1))))

    def filled(total: str) -> Column:
        before, after = F.col(f"_before_{total}"), F.col(f"_after_{total}")
        passed, span = F.date_diff("log_date", before["day"]).cast("bigint"), F.date_diff(after["day"], before["day"]).cast("bigint")
        rise = after["value"] - before["value"]
        # whole steps and their remainder apart: exact for any counter
        rest = F.pmod(rise, span)
        line = before["value"] + F.call_function("div", rise - rest, span) * passed + F.call_function("div", rest * passed, span)
        return F.when(before["day"] == F.col("log_date"), before["value"]).otherwise(line).alias(total)

    return days.select(
        "video_id", "log_date", "channel_key", "editor_name", "published_date",
        *[filled(total) for total in TOTALS], (F.col("log_date") != F.col("_seen")).alias("missing_day"),
    )
