"""The dashboard's star schema: traffic facts with road, date and time-of-day
dimensions, as Parquet tables in one folder.

Keys are derived from what they stand for (the registry change that made a road
version, the date, the slot of the day), so a later run, also one over more
data, gives them the same meaning. Runs replace the dimensions and the dates
that they load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadpulse.operators.registry import in_force

UNKNOWN_ROAD = "unknown"
SLOT_SECONDS = 300


def road_key() -> F.Column:
    return F.concat_ws("-", F.col("location_id").cast("string"), F.coalesce(F.col("change_id").cast("string"), F.lit("snapshot")))


def load_star_schema(spark: SparkSession, windows: DataFrame, versions: DataFrame, folder: str) -> None:
    """Write ``dim_road``, ``dim_date``, ``dim_slot`` and ``fact_traffic``."""
    roads = versions.select(road_key().alias("road_key"), "location_id", "version", "name", "district", "valid_from", "valid_to").checkpoint()
    unknown = spark.range(1).select(F.lit(UNKNOWN_ROAD).alias("road_key"), *[F.lit(None).cast(t).alias(c) for c, t in roads.dtypes[1:]])
    facts = windows.withColumn("date_key", F.date_format("window_start", "yyyyMMdd").cast("int")).withColumn(
        "slot_key", F.floor(F.pmod(F.unix_seconds("window_start"), F.lit(86400)) / SLOT_SECONDS).cast("int")).checkpoint()
    span = facts.agg(F.to_date(F.min("window_start")).alias("a"), F.to_date(F.max("window_start")).alias("b")).where("a is not null")
    dates = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 day"))).alias("date")).select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "date", F.weekday("date").alias("weekday"))
    slots = spark.range(86400 // SLOT_SECONDS).select(
        F.col("id").cast("int").alias("slot_key"), F.expr(f"id * {SLOT_SECONDS} div 3600").cast("int").alias("hour"),
        F.expr(f"id * {SLOT_SECONDS} % 3600 div 60").cast("int").alias("minute"))
    for name, rows in (("dim_road", roads.union(unknown)), ("dim_date", dates), ("dim_slot", slots)):
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
    keyed = in_force(facts, roads, "window_start", {"road_key": "road_key"}).withColumn("road_key", F.coalesce("road_key", F.lit(UNKNOWN_ROAD)))
    (keyed.select("road_key", "date_key", "slot_key", "location_id", "window_start", "n", "avg_speed", "sum_speed", "sum_free_flow")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_key").parquet(f"{folder}/fact_traffic"))


def read_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The facts joined to their dimensions by key."""
    fact, road, date, slot = (spark.read.parquet(f"{folder}/{t}") for t in ("fact_traffic", "dim_road", "dim_date", "dim_slot"))
    return (fact.join(road.select("road_key", "version", "name", "district"), "road_key").join(date, "date_key").join(slot, "slot_key")
            .select("location_id", "window_start", "version", "name", "district", "date", F.col("slot_key").alias("slot"),
                    "n", "avg_speed", "sum_speed", "sum_free_flow"))
