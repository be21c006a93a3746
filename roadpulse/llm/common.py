"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import run_folder

#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

UNKNOWN_SIZE = 1 << 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it (a plain reference would be inlined into every lambda)."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The white-space separated words of a text; none for null or blank text."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)),
               lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACE_RUN)))


def input_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate: the file sizes for a table read from storage."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def pieces(df: DataFrame, megabytes: float) -> int:
    """How many pieces of about so many (stored) megabytes the input makes."""
    size = input_bytes(df)
    if size >= UNKNOWN_SIZE:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-size // int(megabytes * (1 << 20))))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once to the shared checkpoint folder and read
    it back: lost executors cost nothing, and its size is known to the planner."""
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
