import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chanlytics.llm.scratch import Scratch


def test_large_rows_are_written_in_small_groups(spark):
    scratch = Scratch(spark, "large-rows", large_rows=True)
    digits = "array_join(transform(sequence(1, 40000), n -> sha2(concat_ws('-', id, n), 256)), '')"
    rows = spark.range(0, 40, 1, 1).select("id", F.expr(digits).alias("packed"))
    stored = scratch.store(rows)
    assert stored.where(F.length("packed") == 64 * 40000).count() == 40
    (file,) = glob.glob(f"{scratch.folder.removeprefix('file:')}/1/*.parquet")
    found = pq.ParquetFile(file).metadata
    assert max(found.row_group(n).total_byte_size for n in range(found.num_row_groups)) < 48 << 20
