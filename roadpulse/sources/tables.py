"""Batch and streaming readers of the landed tables, Parquet or JSON lines.

Tables live as ``<root>/<name>.parquet``. Every read names its schema, so a
drifting file fails loudly instead of silently changing types, and Spark can
push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadpulse.functions import jsontext
from roadpulse.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, read with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table read as a file stream, oldest files first.

    The pattern covers a table that is one file, a folder of part files, or a
    growing set of files ``<name>*.parquet`` in a shared landing folder.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def _parsed_lines(lines: DataFrame, name: str) -> DataFrame:
    """Landed JSON lines with the table's columns, and ``line_ok``: whether the
    line is one complete JSON object."""
    row, ok = jsontext.parse_checked(F.col("value"), TABLES[name])
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"), row.alias("_row"),
                        (ok & jsontext.nothing_after_object(F.col("value"))).alias("line_ok"))


def read_json_lines(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """A landed table kept as JSON-lines files: its rows, and the lines that are
    not one complete JSON object as ``file_name, line``. Keys are column names;
    times without a zone are UTC; keys left out are null."""
    parsed = _parsed_lines(spark.read.option("lineSep", "\n").text(folder), name)
    bad = parsed.where(~F.col("line_ok") & (F.trim("line") != "")).select("file_name", "line")
    return parsed.where("line_ok").select("_row.*").select(*TABLES[name].fieldNames()), bad


def stream_json_lines(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The rows of landed JSON-lines files as a stream; bad lines are left to
    ``read_json_lines``."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _parsed_lines(reader.text(folder), name).where("line_ok").select("_row.*").select(*TABLES[name].fieldNames())


class Tables:
    """Lazy access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
