"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlytics.session import fresh_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Parquet looks at the size of pages and row groups only every hundred rows, and keeps them in memory until then.
LARGE_ROWS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size.row.check.min": 1,
    "parquet.block.size": 32 << 20,
}


class Scratch:
    """Tables of one run, written once and read back, so that later steps do not compute them again.

    Executors may be lost at any time: what is written here stays readable.  Tables
    whose rows take megabytes each need ``large_rows``, or a task would hold all of
    its rows in memory.
    """

    def __init__(self, spark: SparkSession, label: str, large_rows: bool = False):
        self.spark = spark
        self.folder = fresh_dir(spark, label)
        self.count = 0
        self.options = LARGE_ROWS if large_rows else {}

    def store(self, df: DataFrame, once: bool = False) -> DataFrame:
        """Write a table and read it back.

        ``once`` says that nothing else will run the plan of ``df``: then Spark
        removes its shuffle files as soon as the table is written.
        """
        self.count += 1
        path = f"{self.folder}/{self.count}"
        before = self.spark.conf.get(FREE_SHUFFLES, None)
        if once:
            self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.options(**self.options).parquet(path)
        finally:
            if once and before is None:
                self.spark.conf.unset(FREE_SHUFFLES)
            elif once:
                self.spark.conf.set(FREE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, number: int) -> None:
        """Remove this run's table of that number, once nothing reads it any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
