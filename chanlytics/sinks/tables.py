"""Table sinks: schema evolution, full-refresh row replacement and merges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return repr(value)


class Warehouse:
    """A catalog database whose tables are stored under one shared folder."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION {_sql_literal(self.location)}")

    def table(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def staging_path(self, label: str) -> str:
        return f"{self.location}/_staging/{label}-{uuid.uuid4().hex[:12]}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def create(self, name: str, schema_ddl: str, partition_by: list[str] | None = None) -> None:
        parts = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({schema_ddl}) USING parquet{parts} "
            f"LOCATION {_sql_literal(self.path(name))}"
        )

    def create_from(self, name: str, df: DataFrame) -> None:
        """Create ``name`` with ``df``'s schema and rows, if it does not exist yet."""
        if self.exists(name):
            return
        ddl = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
        self.create(name, ddl)
        df.write.insertInto(self.table(name), overwrite=True)


def create_table_like(wh: Warehouse, name: str, template: str) -> None:
    """Create ``name`` with ``template``'s columns, empty, unless it exists."""
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.table(name)} LIKE {wh.table(template)} USING parquet "
        f"LOCATION {_sql_literal(wh.path(name))}"
    )


def add_missing_columns(wh: Warehouse, name: str, schema_ddl: str, defaults: dict | None = None) -> list[str]:
    """Add the columns of ``schema_ddl`` that ``name`` lacks; old rows read the default.

    Columns already present are left as they are.  Returns the added names;
    a second call adds nothing.
    """
    defaults = defaults or {}
    wanted = _parse_datatype_string(schema_ddl)
    present = {c.lower() for c in wh.read(name).columns}
    missing = [f for f in wanted.fields if f.name.lower() not in present]
    if missing:
        specs = []
        for f in missing:
            spec = f"{_quote(f.name)} {f.dataType.simpleString()}"
            if f.name in defaults:
                spec += f" DEFAULT {_sql_literal(defaults[f.name])}"
            specs.append(spec)
        wh.spark.sql(f"ALTER TABLE {wh.table(name)} ADD COLUMNS ({', '.join(specs)})")
        wh.spark.catalog.refreshTable(wh.table(name))
    return [f.name for f in missing]


def _stage(wh: Warehouse, df: DataFrame, label: str) -> DataFrame:
    path = wh.staging_path(label)
    df.write.mode("errorifexists").parquet(path)
    return wh.spark.read.parquet(path)


def replace_rows(wh: Warehouse, name: str, df: DataFrame) -> bool:
    """Replace all rows of ``name`` with ``df``, keeping the table definition.

    The new rows are written completely, in the table's columns and types, to
    a new folder; the table is then pointed at it.  When ``df`` has no rows the
    table is left untouched and False is returned.  Previous files are kept.
    """
    table = wh.read(name)
    typed = df.select(*[F.col(_quote(f.name)).cast(f.dataType).alias(f.name) for f in table.schema.fields])
    path = wh.staging_path(name)
    typed.write.mode("errorifexists").parquet(path)
    if wh.spark.read.parquet(path).isEmpty():
        return False
    wh.spark.sql(f"ALTER TABLE {wh.table(name)} SET LOCATION {_sql_literal(path)}")
    wh.spark.catalog.refreshTable(wh.table(name))
    return True


def replace_table(wh: Warehouse, name: str, df: DataFrame) -> None:
    """Replace data and schema of ``name``: write a new folder, then repoint the table."""
    path = wh.path(name) + "-" + uuid.uuid4().hex[:12]
    df.write.mode("errorifexists").parquet(path)
    schema = wh.spark.read.parquet(path).schema
    ddl = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    if wh.exists(name):
        wh.spark.sql(f"DROP TABLE {wh.table(name)}")
    wh.spark.sql(f"CREATE TABLE {wh.table(name)} ({ddl}) USING parquet LOCATION {_sql_literal(path)}")


def overwrite_partitions(wh: Warehouse, name: str, df: DataFrame, partition_col: str) -> None:
    """Overwrite only the partitions of ``name`` that ``df`` has rows for.

    ``df`` is written out completely first (it may read the table being
    overwritten), then swapped in.  Rows are rebalanced on the partition
    column, so each partition is written by few tasks (adaptive execution
    splits a skewed one).
    """
    source = _stage(wh, df.hint("rebalance", partition_col), name)
    columns = wh.read(name).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = wh.spark.conf.get(key, None)
    wh.spark.conf.set(key, "dynamic")
    try:
        source.select(*[F.col(_quote(c)) for c in columns]).hint("rebalance", partition_col).write.insertInto(
            wh.table(name), overwrite=True
        )
    finally:
        if previous is None:
            wh.spark.conf.unset(key)
        else:
            wh.spark.conf.set(key, previous)
    wh.spark.catalog.refreshTable(wh.table(name))


def merge_latest(wh: Warehouse, name: str, batch: DataFrame, key: list[str], partition_col: str,
                 pick_latest) -> None:
    """Merge ``batch`` into the partitioned table ``name`` by ``key``.

    Only partitions the batch touches are read and rewritten: existing rows of
    those partitions and the batch are reduced to one row per key with
    ``pick_latest`` (a function from DataFrame to DataFrame), staged, and then
    replace exactly those partitions.  Replaying a batch changes nothing.
    """
    existing = wh.read(name)
    touched = batch.select(partition_col).distinct()
    current = existing.join(touched, partition_col, "left_semi")
    merged = pick_latest(current.unionByName(batch.select(*existing.columns)))
    overwrite_partitions(wh, name, merged.select(*existing.columns), partition_col)
