"""Per-key sequences without putting a hot key into one task.

``Window.partitionBy(key)`` sends every row of a key to one task, and one
road may hold a third of all readings. These operators partition by
``(key, bucket)`` instead, where the bucket is a coarse time slice (an hour
by default), and carry values across bucket edges through a small
per-bucket summary table: one row per non-empty (key, bucket). The results
are exact for any bucket size; the bucket only sets the task granularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_BUCKET = "1 hour"


def time_bucket(ts: str | Column, bucket: str = DEFAULT_BUCKET) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts, bucket).getField("start")


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  bucket_of: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each value: the values of the row just before in
    ``order`` among rows of the same ``keys`` (null for the first row).

    ``order`` must be unique within a key for the result to be deterministic.
    """
    b = "_bucket"
    df = df.withColumn(b, bucket_of)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    order_struct = F.struct(*[F.col(c) for c in order])
    value_struct = F.struct(*[F.col(v).alias(v) for v in values])
    local = (df.withColumn("_pos", F.row_number().over(inner))
             .select("*", *[F.lag(v).over(inner).alias(prefix + v) for v in values]))
    last = (df.groupBy(*keys, b)
            .agg(F.max_by(value_struct, order_struct).alias("_last")))
    carried = (last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(b)))
               .select(*keys, b, "_carry"))
    out = local.join(carried, [*keys, b], "left")
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("_pos") == 1, F.col("_carry").getField(v))
                             .otherwise(F.col(prefix + v)))
    return out.drop(b, "_pos", "_carry")


def fill_forward(df: DataFrame, keys: list[str], order: list[str], value: str,
                 bucket_of: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row in
    ``order`` among rows of the same ``keys``."""
    b = "_bucket"
    df = df.withColumn(b, bucket_of)
    inner = (Window.partitionBy(*keys, b).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    order_struct = F.struct(*[F.col(c) for c in order])
    local = df.withColumn(out, F.last(value, ignorenulls=True).over(inner))
    last = (df.where(F.col(value).isNotNull()).groupBy(*keys, b)
            .agg(F.max_by(F.col(value), order_struct).alias("_last")))
    per_bucket = df.select(*keys, b).distinct().join(last, [*keys, b], "left")
    running = (Window.partitionBy(*keys).orderBy(b)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.withColumn("_carry", F.last("_last", ignorenulls=True).over(running)) \
                        .select(*keys, b, "_carry")
    return (local.join(carried, [*keys, b], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
            .drop(b, "_carry"))
