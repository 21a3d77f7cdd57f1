"""Releases are seen whole or not at all."""

import pytest

from chanlytics.sinks.store import ConcurrentRelease, TableStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_tables_are_switched_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert not store.exists("a")
    with pytest.raises(LookupError):
        store.read("a")
    release = store.begin()
    release.write("a", spark.createDataFrame([(1, "x")], "id int, v string"))
    release.write("b", spark.createDataFrame([(2,)], "id int"))
    assert rows(release.read("a")) == [(1, "x")] and not store.exists("a")
    release.notes["upto"] = 7
    release.publish()
    old = store.read("a")
    release = store.begin()
    assert release.notes == {"upto": 7}
    release.write("a", spark.createDataFrame([(3, 0.5)], "id int, w double"))
    assert rows(store.read("a")) == [(1, "x")]  # a run that stops here changes nothing
    release.publish()
    assert rows(store.read("a")) == [(3, 0.5)] and rows(store.read("b")) == [(2,)]
    assert rows(old) == [(1, "x")]
    assert TableStore(spark, str(tmp_path / "store")).latest().number == 2


def test_of_two_runs_at_once_one_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    one, other = store.begin(), store.begin()
    one.write("a", spark.range(1))
    other.write("a", spark.range(5))
    one.publish()
    with pytest.raises(ConcurrentRelease):
        other.publish()
    assert store.read("a").count() == 1


def test_parts_are_replaced_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    release = store.begin()
    schema = "day string, n int"
    release.write_parts("t", spark.createDataFrame([("d1", 1), ("d2", 2), ("d/3", 3), (None, 4)], schema), "day")
    release.publish()
    assert rows(store.read("t")) == [("d/3", 3), ("d1", 1), ("d2", 2), (None, 4)]
    release = store.begin()
    release.write_parts("t", spark.createDataFrame([("d1", 10)], schema), "day", replaced={"d1", "d2"})
    assert rows(release.read("t", parts={"d1"})) == [("d1", 10)]
    release.publish()
    assert rows(store.read("t")) == [("d/3", 3), ("d1", 10), (None, 4)]
    release = store.begin()
    release.write_parts("t", spark.createDataFrame([], schema), "day")
    release.publish()
    assert store.read("t").count() == 0 and store.read("t").columns == ["day", "n"]


def test_no_rows_keep_the_old_table(spark, tmp_path):
    release = TableStore(spark, str(tmp_path / "store")).begin()
    empty = spark.range(0)
    assert release.write_rows("t", empty) is False and release.read("t").count() == 0
    assert release.write_rows("t", spark.range(2)) is True
    assert release.write_rows("t", empty) is False and release.read("t").count() == 2
