"""One reading history from the three sources, without double counting.

Rows of the API, the hub and the legacy files that describe the same road at
the same instant collapse to one, preferring the API, then the hub, then the
legacy files. Legacy rows name their road only by text, so they get a
location id only when exactly one registry point has that name and those
formatted coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadpulse.operators.dims import join_dimension
from roadpulse.operators.responses import road_dimension

SOURCE_RANK = {"api": 0, "hub": 1, "legacy": 2}


def legacy_locations(legacy: DataFrame, road_points: DataFrame) -> DataFrame:
    dim = road_dimension(road_points).groupBy("location_name", "coordinates").agg(
        F.count(F.lit(1)).alias("_c"), F.min("location_id").alias("_id"))
    unique = dim.where(F.col("_c") == 1).select(
        F.col("location_name").alias("_name"), F.col("coordinates").alias("_coords"), "_id")
    cond = (F.col("location_name") == F.col("_name")) & (F.col("coordinates") == F.col("_coords"))
    return join_dimension(legacy, unique, cond, "left").withColumnRenamed("_id", "location_id")


def unified_history(api: DataFrame, hub: DataFrame, legacy: DataFrame, road_points: DataFrame) -> DataFrame:
    cols = ["source", "location_id", "ts", "location_name", "speed", "vehicle_count"]
    a = api.select(F.lit("api").alias("source"), "location_id", F.col("poll_ts").alias("ts"), "location_name",
                   "speed", "vehicle_count", F.lit(0).alias("_rank"), F.col("msg_id").alias("_id"),
                   F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("_line"))
    h = hub.select(F.lit("hub").alias("source"), "location_id", F.col("reading_ts").alias("ts"), "location_name",
                   "speed", "vehicle_count", F.lit(1).alias("_rank"), F.col("sequence_number").alias("_id"),
                   F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("_line"))
    lg = legacy_locations(legacy, road_points).select(
        F.lit("legacy").alias("source"), "location_id", F.col("timestamp").alias("ts"), "location_name",
        "speed", "vehicle_count", F.lit(2).alias("_rank"), F.lit(None).cast("long").alias("_id"),
        F.col("file_name").alias("_file"), F.col("line_no").alias("_line"))
    rows = a.unionByName(h).unionByName(lg)
    keyed = rows.where(F.col("location_id").isNotNull())
    best = F.min_by(F.struct(*cols), F.struct("_rank", "_id", "_file", "_line"))
    picked = keyed.groupBy("location_id", "ts").agg(best.alias("_b")).select(*[F.col(f"_b.{c}").alias(c) for c in cols])
    orphans = rows.where(F.col("location_id").isNull()).select(*cols)
    return picked.unionByName(orphans)
