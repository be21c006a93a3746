"""Stored tables hold what the transforms return, also when merged in pieces."""

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from roadpulse.streaming.tables import BatchFolders


def test_a_batch_has_one_small_file_for_each_date(spark, scratch):
    rows = spark.range(0, 400, 1, 40).select("id", F.timestamp_seconds(F.col("id") % 3 * 86400).alias("at"))
    table = BatchFolders(f"{scratch}/table", rows.schema, "at")
    table.write(rows, 0)
    assert len(spark.read.parquet(table.path).inputFiles()) == 3
    assert rows_of(table.read(spark)) == rows_of(rows)
