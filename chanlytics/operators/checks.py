"""Generic table checks that return the offending rows.

Both are single aggregates or filters over the whole table, so they scale with
it; an empty result means the check passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Values of ``cols`` (none NULL) that occur more than once, with their count."""
    keyed = df
    for c in cols:
        keyed = keyed.filter(F.col(c).isNotNull())
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_keys(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Test a table's key: one row for each column that must not be NULL, and one for the key being unique.

    ``failures`` counts rows with NULL in the column, or distinct keys without
    any NULL that several rows carry; ``example`` shows one of them as JSON.
    One aggregation by key answers all rules, so a table is read once.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    shown = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    complete = F.lit(True)
    for key in keys:
        complete = complete & F.col(key).isNotNull()
    rules = [("not_null", key, F.col(key).isNull(), F.col("_rows")) for key in keys]
    rules.append(("unique", ", ".join(keys), complete & (F.col("_rows") > 1), F.lit(1)))
    totals = groups.agg(
        *[F.coalesce(F.sum(F.when(fails, weight)), F.lit(0)).cast("bigint").alias(f"_n{i}") for i, (_, _, fails, weight) in enumerate(rules)],
        *[F.min(F.when(fails, shown)).alias(f"_e{i}") for i, (_, _, fails, _) in enumerate(rules)],
    )
    results = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(columns).alias("column_names"),
            F.col(f"_n{i}").alias("failures"), F.col(f"_e{i}").alias("example"),
        )
        for i, (rule, columns, _, _) in enumerate(rules)
    ]
    return totals.select(F.explode(F.array(*results)).alias("r")).select("r.*")
