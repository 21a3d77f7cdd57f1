"""Reports on made-up or small inputs against plain Python."""

import os
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chanlytics.operators.checks import check_keys
from chanlytics.plans import diagnostics as D
from chanlytics.plans import month_close as M
from chanlytics.plans import pipeline as P
from chanlytics.plans import reports as R
from chanlytics.plans import snapshots as S
from chanlytics.sinks.store import TableStore
from chanlytics.sources.tables import read_video_snapshots


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_revenue_is_divided_by_gains_and_adds_up(spark):
    rng = random.Random(3)
    data = []
    for day in range(40):
        for channel in ("a", "b", None):
            revenue = rng.choice([0.0, 100.0, 1e6])
            for editor in rng.sample(["Vy", "Vy ", "Hà", None], rng.randint(0, 4)):
                data.append((date(2026, 1, 20) + timedelta(day), channel, editor, rng.choice([None, -5, 0, 0, 10, 990]), revenue))
    data.append((None, "a", "Vy", 10, 5.0))
    df = spark.createDataFrame(data, "log_date date, channel_key string, editor_name string, total_views long, revenue double")
    groups, expected, views = defaultdict(list), defaultdict(float), defaultdict(list)
    for row in data:
        if row[0]:
            groups[row[:2]].append(row)
    for members in groups.values():
        gains = [max(row[3] or 0, 0) for row in members]
        for row, gain in zip(members, gains):
            key = (row[0].replace(day=1), row[2])
            expected[key] += row[4] * (gain / sum(gains) if sum(gains) else 1 / len(members))
            views[key] += [row[3]] if row[3] is not None else []
    found = {(r.month_start, r.editor_name): r for r in R.editor_revenue(df).collect()}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        assert row.revenue == pytest.approx(expected[key]) and row.views == (sum(views[key]) if views[key] else None)
    assert sum(r.revenue for r in found.values()) == pytest.approx(sum(members[0][4] for members in groups.values()))


def test_targets_are_followed_by_day(spark):
    orders = spark.createDataFrame(
        [("Tiktok Ánh", date(2026, 4, 30), 60.0), ("Ánh shop", date(2026, 4, 3), 10.0), ("Ánh shop", date(2026, 4, 3), 20.0),
         ("Ánh shop", date(2026, 5, 1), 7.0), ("Lan", date(2026, 4, 15), 5.0), ("Lan", None, 9.0), ("Hoa", date(2026, 4, 1), 1.0)],
        "channel_name string, log_date date, revenue double",
    )
    schema = "month_label string, channel_name string, target_revenue string"
    targets = [("T4/2026", "anh.shop", "300"), ("T4/2026", "anh.shop", "0"), ("T4/2026", "Lan", None), ("Tháng 4/2026", "Hoa", "1"), ("T6/2026", "Lan", "5")]
    found = [
        (r.channel_name, r.log_date.day, r.revenue, r.month_revenue, None if r.target_revenue is None else int(r.target_revenue), r.achieved_pct, r.elapsed_pct)
        for r in R.target_pacing(orders, spark.createDataFrame(targets, schema)).collect()
    ]
    assert sorted(found, key=repr) == sorted([
        ("anh.shop", 3, 30.0, 30.0, 300, 10.0, 10.0), ("anh.shop", 3, 30.0, 30.0, 0, 0.0, 10.0),
        ("anh.shop", 30, 60.0, 90.0, 300, 30.0, 100.0), ("anh.shop", 30, 60.0, 90.0, 0, 0.0, 100.0),
        ("Lan", 15, 5.0, 5.0, None, 0.0, 50.0),
    ], key=repr)
    with pytest.raises(Exception, match="malformed target_revenue"):
        R.target_pacing(orders, spark.createDataFrame([("T4/2026", "Lan", "5k")], schema)).collect()


def made_up_stats(spark, seed=5):
    """Typed snapshots with gaps, nulls and days scraped twice."""
    rng, data, landed = random.Random(seed), [], datetime(2026, 1, 1)
    for video in range(60):
        published = rng.choice([None, *[date(2026, 1, 5) + timedelta(rng.randint(0, 60))] * 5])
        for day in range(rng.randint(1, 45)):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                landed += timedelta(seconds=1)
                seen = (published or date(2026, 1, 9)) + timedelta(day)
                views = rng.choice([None, *[rng.randint(0, 900)] * 6])
                data.append((f"v{video}", rng.choice(["a", "a", "b"]), "Vy", views, 1, 1, 1, 1, 1, rng.choice([None, *[seen] * 9]), published, landed))
    totals = ", ".join(f"{total} long" for total in S.TOTALS)
    schema = f"video_id string, channel_key string, editor_name string, {totals}, follower_count long, log_date date, published_date date, scraped_at timestamp_ntz"
    return spark.createDataFrame(data, schema), data


def test_views_by_age_equal_brute_force(spark):
    df, _ = made_up_stats(spark)
    lifetime = {r.video_id: r for r in S.video_lifetime_totals(df).collect()}
    seen = defaultdict(dict)
    for r in S.latest_per_video_day(df).collect():
        seen[r.video_id][r.log_date] = r.total_views
    groups = defaultdict(list)
    for video, days in seen.items():
        channel, published = lifetime[video].channel_key, lifetime[video].published_date
        for age in (1, 7, 28):
            if channel and published:
                due = published + timedelta(age)
                known = [day for day, views in days.items() if day <= due and views is not None]
                if known and max(days) >= due:
                    groups[channel, published.replace(day=1), age].append(days[max(known)])
    expected = [(*key, len(v), statistics.fmean(v), float(statistics.median(v))) for key, v in groups.items()]
    found = [(*r[:4], pytest.approx(r[4]), r[5]) for r in S.views_by_video_age(df).collect()]
    assert len(found) == len(expected) > 5
    assert sorted(found, key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])


def test_closed_months_keep_what_was_known(spark, data_root, tmp_path):
    stats = S.stage_video_stats(read_video_snapshots(spark, os.path.join(data_root, "odd")), keep_scraped_at=True)
    stats = P.materialize(stats)
    store = TableStore(spark, str(tmp_path / "store"))
    assert len(M.close_months(store, stats, datetime(2025, 12, 1, 7, 59))) == 4
    early = rows(store.read(M.CLOSED_TABLE))
    assert [str(month) for month in M.close_months(store, stats, datetime(2026, 2, 1, 8))] == ["2025-11-01", "2025-12-01", "2026-01-01"]
    assert M.close_months(store, stats, datetime(2026, 2, 1, 8)) == []
    closed = store.read(M.CLOSED_TABLE)
    assert rows(closed.filter("log_date < '2025-11-01'")) == early
    current = {tuple(r[:3]): r for r in R.daily_engagement(S.video_daily_deltas(stats)).collect()}
    expected = []
    for month, close in (("2025-07-01", "2025-08-01 08:00:00"), ("2025-11-01", "2025-12-01 08:00:00"), ("2026-01-01", "2026-02-01 08:00:00")):
        known = stats.filter(F.col("scraped_at") < F.lit(close).cast("timestamp_ntz"))
        report = R.daily_engagement(S.video_daily_deltas(known)).filter(F.trunc("log_date", "month") == month)
        assert rows(report) == rows(closed.filter(F.trunc("log_date", "month") == month))
        before = {tuple(r[:3]): r for r in report.collect()}
        assert before.keys() <= current.keys()
        for key, now in current.items():
            if key[0] and str(key[0])[:7] == month[:7]:
                old = before.get(key)
                pairs = [(old and old[c], now[c]) for c in ("total_views", "total_engagement", "new_videos")]
                if old is None or any(a != b for a, b in pairs):
                    expected.append((*key, "revised" if old else "added", *pairs[0], *pairs[1], *pairs[2]))
    found = M.month_close_revisions(store, stats).filter(F.trunc("log_date", "month").isin("2025-07-01", "2025-11-01", "2026-01-01"))
    assert rows(found) == sorted(expected, key=repr) and expected


def test_each_fault_of_an_order_is_named(spark):
    good = dict(channel="TT Ánh", amount="1500000", sale_date="05/04/2026", month="Tháng 4/2026", order_code="c")
    changes = [
        ({}, []), ({"amount": "0"}, []), ({"amount": None}, ["amount"]), ({"amount": " "}, ["amount"]), ({"amount": "ten"}, ["amount"]),
        ({"sale_date": "31/02/2026"}, ["date"]), ({"month": None}, ["month"]), ({"month": " T4/2026\t"}, []), ({"month": "T5/2026"}, ["month"]),
        ({"order_code": " same"}, ["order_code"]), ({"order_code": "same"}, ["order_code"]), ({"order_code": None}, []), ({"order_code": " "}, []),
        ({"channel": "Ánh"}, ["platform"]), ({"channel": None, "sale_date": None, "month": "x", "amount": ""}, ["amount", "date", "platform"]),
        ({"channel": "", "month": "", "amount": "x", "order_code": "same"}, ["amount", "month", "order_code", "platform"]),
    ]
    columns = ["channel", "amount", "sale_date", "month", "order_code"]
    data = [(1, 0, i, "old", None, *({**good, "order_code": f"c{i}", **change}[c] for c in columns)) for i, (change, _) in enumerate(changes)]
    schema = "payload_no long, region_rank int, item_index int, feed string, record_id string, " + ", ".join(f"{c} string" for c in columns)
    found = {r.item_index: r.faults for r in D.faulty_orders(spark.createDataFrame(data, schema)).collect()}
    assert found == {i: faults for i, (_, faults) in enumerate(changes) if faults}


def test_changes_between_two_loads(spark):
    schema = "log_date date, channel_name string, revenue double"
    day = date(2026, 4, 1)
    old = [(day, "Lan ", 5.0), (day, "Hoa", None), (day, "Mai", 1.0), (None, None, 2.0), (day, "\tX", 1.0)]
    new = [(day, " Lan", 5.004), (day, "Hoa", 3.0), (day, "Mai", 0.5), (day, "Mai", 0.5), (None, None, 2.0), (day, "X", 1.0)]
    found = P.order_load_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {(r.channel_name, *r[2:]) for r in found} == {
        ("Hoa", 1, 1, 0.0, 3.0, 3.0), ("Mai", 1, 2, 1.0, 1.0, 0.0), ("\tX", 1, 0, 1.0, 0.0, -1.0), ("X", 0, 1, 0.0, 1.0, 1.0)
    }
    assert sum(r.new_orders - r.old_orders for r in found) == len(new) - len(old)


def test_planted_key_faults_are_found(spark):
    data = [(1, "a"), (1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "b"), (3, None), (4, "c")]
    df = spark.createDataFrame(data, "id int, v string")
    found = {(r.rule, r.column_names): (r.failures, r.example) for r in check_keys(df, "t", ["id", "v"]).collect()}
    assert found == {
        ("not_null", "id"): (2, '{"id":null,"v":"b"}'), ("not_null", "v"): (1, '{"id":3,"v":null}'), ("unique", "id, v"): (2, '{"id":1,"v":"a"}')
    }
    assert {(r.failures, r.example) for r in check_keys(df.limit(0), "t", ["id"]).collect()} == {(0, None)}


def test_channels_rank_by_exact_revenue(spark):
    schema = "platform string, channel_key string, revenue double, lead_count int, orders int, device_count int, log_date date"
    sales = [("tiktok", name, revenue, 0, 1, 0, date(2026, 4, 1)) for name, revenue in (("a", 1.0001), ("b", 1.0004), ("d", 0.3), ("c", 0.1), ("c", 0.2))]
    found = {r.channel_key: r["rank"] for r in R.top_channels_monthly(spark.createDataFrame(sales, schema)).collect()}
    assert found == {"b": 1, "a": 2, "c": 3, "d": 4}
