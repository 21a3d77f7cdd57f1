"""Each query with reference SQL must return the same rows as DuckDB, at sf0.01 and on odd data."""

import os

import pytest

from chanlytics import jobs
from chanlytics.oracle import ORACLE_SQL
from tests.oracle_compare import diff, duck, rows_of_duck, rows_of_spark

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    df = getattr(jobs, name)(spark, data_dir)
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(duck(data_dir), ORACLE_SQL[name], columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"spark-only {only_spark}\nsql-only {only_sql}"
