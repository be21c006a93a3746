"""Plans of the response transform and the window reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadpulse.operators import responses as resp, standin, windows
from roadpulse.plans.common import classified, readings, rejects, tables


def enrich_responses(spark: SparkSession, root: str) -> DataFrame:
    """Validated, enriched readings: one per distinct message that passes."""
    return readings(spark, root)


def response_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct message without a reading, with the first failing reason."""
    return rejects(spark, root)


def windowed_speed(spark: SparkSession, root: str) -> DataFrame:
    """Average speed per road and 5-minute window."""
    return windows.speed_windows(readings(spark, root))


def sliding_window_speed(spark: SparkSession, root: str) -> DataFrame:
    """15-minute windows sliding every 5 minutes."""
    return windows.sliding_speed(readings(spark, root))


def hourly_profile(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return windows.hourly_profile(readings(spark, root), tz)


def heatmap(spark: SparkSession, root: str) -> DataFrame:
    return windows.heatmap(readings(spark, root))


def events_derived_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in responses built from the shared events table."""
    return standin.derived_responses(tables(spark, root).events)


def events_classified(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    # Events may reuse an id for different rows; only identical copies of a
    # derived response count once.
    landed = standin.as_landed(standin.derived_responses(t.events)).dropDuplicates()
    return resp.classify(landed, standin.default_locations(spark), deduplicate=False)


def events_windowed_speed(spark: SparkSession, root: str) -> DataFrame:
    return windows.speed_windows(resp.readings(events_classified(spark, root)))


def events_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of the stand-in transform, one row per quantity."""
    c = events_classified(spark, root)
    is_reading = F.col("reason").isNull()
    totals = c.agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(is_reading, 1)).alias("readings"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r)
          for r in (resp.HTTP_STATUS, resp.TRANSPORT_ERROR, resp.MALFORMED_JSON, resp.BAD_FIELD)],
        F.count(F.when(is_reading & (F.col("speed") == 0), 1)).alias("speed_zero"),
        F.coalesce(F.sum(F.when(is_reading, F.col("speed"))), F.lit(0)).alias("sum_speed"),
        F.coalesce(F.sum(F.when(is_reading, F.col("vehicle_count"))), F.lit(0)).alias("sum_vehicle_count"),
    )
    n_windows = windows.speed_windows(resp.readings(c)).agg(F.count(F.lit(1)).alias("windows"))
    names = ["responses", "readings", resp.HTTP_STATUS, resp.TRANSPORT_ERROR, resp.MALFORMED_JSON,
             resp.BAD_FIELD, "speed_zero", "sum_speed", "sum_vehicle_count", "windows"]
    both = totals.withColumn("_one", F.lit(1)).join(n_windows.withColumn("_one", F.lit(1)), "_one")
    stack = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return both.selectExpr(f"stack({len(names)}, {stack}) as (quantity, value)")
