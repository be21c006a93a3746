"""Travel-time reliability from daily summaries that can be merged.

A summary is a quantile sketch of a road's travel times in one hour of one day.
Merging sketches keeps their error, so any period is answered from a few small
rows per day, and the readings are never read again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

#: Keeps ranks within 0.4 % of the readings, up to 36 KB a sketch.
SKETCH_SIZE = 1500


def store_summaries(readings: DataFrame, folder: str) -> None:
    """Summarise the dates that occur in ``readings`` and replace just these."""
    (readings.where(F.col("travel_time").isNotNull())
     .groupBy("location_id", F.hour("poll_ts").alias("hour"), F.to_date("poll_ts").alias("date"))
     .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("travel_time", SKETCH_SIZE).alias("times"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(folder))


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("location_id long, hour int, n long, times binary, date date").parquet(folder)


def travel_time_reliability(summaries: DataFrame, first_date: datetime.date | None = None,
                            last_date: datetime.date | None = None) -> DataFrame:
    """Median and 95th percentile per road and hour of day over a period (both
    dates included), and the extra share of time that covers 95 % of trips."""
    if first_date is not None:
        summaries = summaries.where(F.col("date") >= F.lit(first_date))
    if last_date is not None:
        summaries = summaries.where(F.col("date") <= F.lit(last_date))
    merged = summaries.groupBy("location_id", "hour").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("times", SKETCH_SIZE).alias("times"))
    at = [F.kll_sketch_get_quantile_bigint("times", F.lit(q)).alias(c) for q, c in ((0.5, "p50_s"), (0.95, "p95_s"))]
    extra = F.when(F.col("p50_s") > 0, (F.col("p95_s") - F.col("p50_s")) / F.col("p50_s"))
    return merged.select("location_id", "hour", "n", *at).withColumn("buffer_index", extra)
