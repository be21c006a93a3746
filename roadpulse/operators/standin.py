"""Stand-in API responses derived from the shared ``events`` table.

Clusters without traffic data can still run the whole transform end to end:
each event becomes one response of one of five stand-in roads, polled once a
minute, with a fault mix that exercises every reject reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# The five default monitored road points (name, lat, lon), in order;
# location_id is the position in this list.
DEFAULT_LOCATIONS = [
    ("Ring Road - Maadi", 29.9544, 31.2858),
    ("October Bridge", 30.0526, 31.2372),
    ("26th July Corridor", 30.0381, 31.0264),
    ("Abbas El Akkad", 30.0631, 31.3341),
    ("Galaa Square", 30.0398, 31.2188),
]

STANDIN_ROADS = 5
STANDIN_EPOCH = "2024-01-01 00:00:00"  # UTC start of the stand-in poll clock


def default_locations(spark: SparkSession) -> DataFrame:
    """The default monitored road points as a registry-shaped table."""
    rows = [(i, n, la, lo) for i, (n, la, lo) in enumerate(DEFAULT_LOCATIONS)]
    base = spark.createDataFrame(rows, "location_id bigint, name string, lat double, lon double")
    return base.select("location_id", "name", "lat", "lon",
                       F.lit(None).cast("string").alias("district"))


def derived_responses(events: DataFrame) -> DataFrame:
    """``event_id, location_id, poll_ts, status_code, body`` per event."""
    k = F.from_json("props", "k BIGINT").getField("k")
    free_flow = F.lit(50) + F.lit(10) * F.col("location_id")
    speed = F.greatest(F.lit(0).cast("long"), free_flow - F.floor(F.col("value") / 2))
    full = F.format_string(
        '{"flowSegmentData":{"currentSpeed":%d,"freeFlowSpeed":%d,"currentTravelTime":%d,"confidence":0.%02d}}',
        F.col("_s"), F.col("_f"), F.lit(100) + F.col("_k"), F.col("_k"))
    fault = F.when(F.col("event_type") == "error", F.pmod(F.col("_k"), F.lit(5)))
    missing = F.col("value").isNull() | F.col("_k").isNull()
    status = (F.when(missing, F.lit(None))
              .when(F.col("_fault") == 0, F.lit(503))
              .when(F.col("_fault") == 1, F.lit(429))
              .when(F.col("_fault") == 2, F.lit(None))
              .otherwise(F.lit(200))).cast("int")
    body = (F.when(missing, F.lit(None))
            .when(F.col("_fault").isNull(), F.col("_full"))
            .when(F.col("_fault") == 3, F.substring(F.col("_full"), 1, 30))
            .when(F.col("_fault") == 4, F.format_string('{"flowSegmentData":{"currentSpeed":%d}}', F.col("_s"))))
    epoch = F.unix_micros(F.to_timestamp(F.lit(STANDIN_EPOCH)))
    return (events
            .select("event_id", "event_type", "value", "props")
            .withColumn("location_id", F.pmod(F.col("event_id"), F.lit(STANDIN_ROADS)))
            .withColumn("poll_ts", F.timestamp_micros(
                epoch + F.floor(F.col("event_id") / STANDIN_ROADS) * F.lit(60_000_000)))
            .withColumn("_k", k)
            .withColumn("_f", free_flow)
            .withColumn("_s", speed)
            .withColumn("_full", full)
            .withColumn("_fault", fault)
            .select("event_id", "location_id", "poll_ts", status.alias("status_code"),
                    body.cast("string").alias("body")))


def as_landed(derived: DataFrame) -> DataFrame:
    """Shape stand-in responses like landed ones (one cycle per poll minute)."""
    return derived.select(
        F.col("event_id").alias("msg_id"), "location_id", "poll_ts", "status_code", "body",
        F.lit("events").alias("collector_id"),
        F.floor(F.col("event_id") / STANDIN_ROADS).cast("long").alias("cycle_seq"),
        F.col("poll_ts").alias("landed_ts"))
