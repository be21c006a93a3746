"""Micro-batch sinks that survive replays, and their readers.

``BatchFolders`` writes each micro-batch to ``<path>/batch=<id>`` with
overwrite, so a batch replayed after a failure replaces its own output and
nothing else. ``KeyedTable`` is a table updated in place per key: readers
keep, per key, the row that wins by an ordering (the latest batch, the newest
reading, the highest revision).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

BATCH_COL = "batch"
DATE_COL = "date"


def _folder(spark: SparkSession, path: str):
    """The file system of a path, and the path, as Spark sees them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _folder(spark, path)
    return fs.exists(p)


class BatchFolders:
    """With ``date_of``, each batch is also partitioned by the UTC date of that
    column, so that ``dates`` limits which files a read lists and opens."""

    def __init__(self, path: str, schema: StructType, date_of: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.date_of = date_of

    def batches(self, spark: SparkSession) -> list[int]:
        """The batches written so far, empty ones included."""
        fs, p = _folder(spark, self.path)
        names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH_COL}="))

    def written(self, spark: SparkSession, batch_id: int) -> bool:
        return _exists(spark, f"{self.path}/{BATCH_COL}={batch_id}/_SUCCESS")

    def write(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(*self.schema.fieldNames())
        if self.date_of:
            # dates are gathered first: else every task writes a small file for each of them
            dated = rows.withColumn(DATE_COL, F.to_date(self.date_of)).hint("rebalance", F.col(DATE_COL))
            writer = dated.write.partitionBy(DATE_COL)
        else:
            writer = rows.write
        writer.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def _rows(self, spark: SparkSession, dates: list | None = None) -> DataFrame:
        """All stored rows with their batch."""
        schema = StructType(list(self.schema.fields)).add(BATCH_COL, "long")
        if self.date_of:
            schema = schema.add(DATE_COL, "date")
        rows = spark.read.schema(schema).parquet(self.path) if self.batches(spark) else spark.createDataFrame([], schema)
        if dates is not None:
            rows = rows.where(F.col(DATE_COL).isin(dates))
        return rows.drop(DATE_COL) if self.date_of else rows

    def read(self, spark: SparkSession, with_batch: bool = False, dates: list | None = None) -> DataFrame:
        rows = self._rows(spark, dates)
        return rows if with_batch else rows.drop(BATCH_COL)

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._rows(spark).where(F.col(BATCH_COL) < batch_id).drop(BATCH_COL)

    def read_batch(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """The rows of one batch; none if there is no such batch."""
        if batch_id is None or not self.written(spark, batch_id):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH_COL}={batch_id}").select(*self.schema.fieldNames())

    def stream(self, spark: SparkSession) -> DataFrame:
        """The folders as a file stream: new batches become new input."""
        return (spark.readStream.schema(self.schema).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").parquet(self.path))


class KeyedTable(BatchFolders):
    """Rows are replaced by their key; ``order`` names what decides between two
    versions before the batch does. Rows given to ``withdraw`` disappear."""

    def __init__(self, path: str, schema: StructType, keys: list[str], order: list[str] | None = None,
                 date_of: str | None = None):
        super().__init__(path, schema, date_of)
        self.keys = keys
        self.order = order  # None: the latest batch wins
        self.withdrawn = BatchFolders(f"{path.rstrip('/')}_withdrawn", StructType([schema[k] for k in keys]))

    def withdraw(self, keys: DataFrame, batch_id: int) -> None:
        """Remove the rows with these keys as of a batch."""
        self.withdrawn.write(keys, batch_id)

    def read(self, spark: SparkSession, with_batch: bool = False, dates: list | None = None) -> DataFrame:
        rows = self._rows(spark, dates)
        order = [*(self.order or []), BATCH_COL]
        cols = [*self.schema.fieldNames(), BATCH_COL]
        best = F.max_by(F.struct(*cols), F.struct(*order))
        rows = rows.groupBy(*self.keys).agg(best.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])
        if self.withdrawn.batches(spark):
            gone = self.withdrawn.read(spark, with_batch=True).groupBy(*self.keys).agg(F.max(BATCH_COL).alias("_gone"))
            rows = rows.join(gone, self.keys, "left").where(F.col("_gone").isNull() | (F.col("_gone") < F.col(BATCH_COL)))
            rows = rows.select(*cols)
        return rows if with_batch else rows.drop(BATCH_COL)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
