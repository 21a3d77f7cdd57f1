from chanlytics.operators.checks import check_not_null, check_unique


def test_check_unique_and_not_null(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c"), (None, "d")], "k int, v string")
    assert [tuple(r) for r in check_unique(df, ["k"]).collect()] == [(1, 2)]
    assert check_unique(df, ["k", "v"]).count() == 0
    assert sorted(r["k"] for r in check_not_null(df, "v").collect()) == [2]
