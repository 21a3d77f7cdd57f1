"""Filled snapshot days, forecasts, alerts and suggested names against plain Python."""

import os
import random
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from chanlytics import jobs
from chanlytics.plans import reports as R
from chanlytics.plans import snapshots as S
from chanlytics.plans.suggestions import suggest_channel_names
from tests.test_reports_by_brute_force import made_up_stats, rows

DAY = timedelta(1)


def test_missing_days_lie_between_their_neighbours(spark):
    df, _ = made_up_stats(spark)
    df = df.withColumn("total_likes", F.when(F.col("total_views") % 3 > 0, F.lit(1 << 61) - F.col("total_views")))
    videos = defaultdict(dict)
    for r in S.latest_per_video_day(df).collect():
        videos[r.video_id][r.log_date] = r
    expected = []
    for video, seen in videos.items():
        day = min(seen)
        while day <= max(seen):
            latest = seen[max(d for d in seen if d <= day)]
            totals = []
            for total in S.TOTALS:
                known = {d: r[total] for d, r in seen.items() if r[total] is not None}
                before, after = [d for d in known if d <= day], [d for d in known if d >= day]
                value = None
                if before and after:
                    a, b = max(before), min(after)
                    value = known[a] if a == b else known[a] + (known[b] - known[a]) * (day - a).days // (b - a).days
                totals.append(value)
            expected.append((video, day, latest.channel_key, latest.editor_name, latest.published_date, *totals, day not in seen))
            day += DAY
    found = S.complete_snapshots(df)
    assert rows(found) == sorted(expected, key=repr)
    assert any(r[-1] for r in expected) and rows(S.complete_snapshots(df.union(df))) == rows(found)
    assert S.complete_snapshots(df.limit(0)).count() == 0


def test_forecasts_come_near_later_views_and_use_the_first_week_only(spark, data_root):
    until = date(2026, 3, 31)
    stats = jobs._stats(spark, os.path.join(data_root, "sf0.1"), keep_scraped_at=True)
    found = {r.video_id: r for r in S.forecast_video_views(stats, until).collect()}
    reached = {(r.video_id, r.age_days): r.views for r in S.views_at_ages(stats, (7, 28)).filter(F.col("published_date") > F.lit(until)).collect()}
    assert {video: r.day7_views for video, r in found.items()} == {video: views for (video, age), views in reached.items() if age == 7}
    assert all(r.forecast_views >= r.day7_views for r in found.values())
    errors = [abs(found[video].forecast_views / views - 1) for (video, age), views in reached.items() if age == 28 and views and video in found]
    assert len(errors) > 200 and statistics.median(errors) <= 0.13
    later = (F.col("published_date") > F.lit(until)) & (F.date_diff("log_date", "published_date") > 7)
    changed = stats.withColumn("total_views", F.when(later, 7).otherwise(F.col("total_views")))
    assert rows(S.forecast_video_views(changed, until)) == rows(spark.createDataFrame(list(found.values())))


def test_without_past_videos_views_stay_as_they_are(spark):
    df, _ = made_up_stats(spark)
    found = S.forecast_video_views(df, date(2025, 1, 1)).collect()
    assert found and all(r.forecast_views == r.day7_views for r in found)


def test_alerts_equal_brute_force(spark):
    rng, end, data = random.Random(4), date(2026, 6, 30), {}
    for channel in ("a", "b", "c", None):
        level, day = 100, date(2026, 1, 3)
        while day <= end + 3 * DAY:
            level = rng.choice([10, 100, 100, 400]) if rng.random() < 0.04 else level
            if rng.random() < 0.7 and not (channel == "c" and day > date(2026, 5, 1)):
                data[channel, day] = float(level * rng.choice([0, 1, 1, 1]))
            day += DAY
    expected = []
    for channel in {c for c, _ in data}:
        first = min(d for c, d in data if c == channel)
        days = [first + n * DAY for n in range((end - first).days + 1)]
        last = None
        for day in days[34:]:
            week = sum(data.get((channel, day - n * DAY), 0) for n in range(7))
            before = [data.get((channel, day - n * DAY), 0) for n in range(7, 35)]
            usual = sum(before) / 4
            direction = "drop" if week < usual / 2 else "surge" if week > usual * 2 else None
            if sum(x > 0 for x in before) < 14 or direction is None:
                last = None
                continue
            if last and last[1] == direction:
                last[3:] = [day, week, usual]
            else:
                expected.append(last := [channel, direction, day, day, week, usual])
    sales = spark.createDataFrame([(d, c, r) for (c, d), r in data.items()] + [(None, "a", 9.0)], "log_date date, channel_key string, revenue double")
    assert rows(R.revenue_alerts(sales, end)) == sorted(map(tuple, expected), key=repr)
    assert len({row[1] for row in expected}) == 2


def plain(name):
    letters = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in letters if not unicodedata.combining(c)).replace("đ", "d").split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_suggested_names_equal_brute_force(spark):
    rng = random.Random(9)
    names = ["Ánh", "anh", "Bảo Tech", "Bao  tech", "Đức Việt", "Mai", "Lan", "Quân Võ", "Hoa Mai Store", "", "😀 shop", None]
    orders = [(rng.choice(["tiktok", "instagram"]), rng.choice(names)) for _ in range(150)] + [("tiktok", "Tie"), ("instagram", "tie")]
    labels = ["", " ", None, "An", "Anhh", "bao tec", "hoa  mái stor", "duc viet", "Tíe", "L", "zzzzzz", "😁 shop", "uan vo"]
    for _ in range(60):
        letters = list(rng.choice([n for n in names if n]))
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a", " "])
        labels.append("".join(letters))
    known = defaultdict(Counter)
    for platform, name in orders:
        if name is not None:
            known[plain(name)][platform, name] += 1
    expected = []
    for i, label in enumerate(labels):
        own, best = plain(label or ""), None
        near = [(edits(own, name), -sum(c.values()), name) for name, c in known.items()]
        if own and min(near)[0] * 3 <= len(own):
            distance, total, name = min(near)
            share = Counter()
            for (platform, _), n in known[name].items():
                share[platform] += n
            platform = max(share, key=lambda p: (share[p], p == "tiktok"))
            exact = min((-n, x) for (p, x), n in known[name].items() if p == platform)[1]
            best = (platform, exact, distance, share[platform] / -total)
        expected.append((f"raw{i}", 2, 5.0, *(best or (None,) * 4)))
    quarantine = spark.createDataFrame([(f"raw{i}", x, 2, 5.0) for i, x in enumerate(labels)], "channel_raw string, channel_name string, orders long, revenue double")
    found = suggest_channel_names(quarantine, spark.createDataFrame(orders, "platform string, channel_name string"))
    assert rows(found) == sorted(expected, key=repr)
    assert 20 < sum(r[3] is not None for r in expected) < len(expected) - 5


@pytest.mark.parametrize("name", ["complete_snapshots", "forecast_video_views", "suggest_channel_names", "revenue_alerts"])
def test_jobs_run_on_odd_tables(spark, data_root, name):
    assert getattr(jobs, name)(spark, os.path.join(data_root, "odd")).count() > 0
