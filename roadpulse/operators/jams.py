"""Congestion on neighbouring roads joined into jams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadpulse.operators.alerts import WINDOW_MICROS
from roadpulse.operators.components import components
from roadpulse.operators.network import nearby_roads


def network_jams(alerts: DataFrame, road_points: DataFrame, within_km: float = 3.0) -> DataFrame:
    """Congestion alerts linked over time (at most one window apart) and space
    (the same road, or roads at most ``within_km`` apart), one row per jam.

    Unbroken runs of one road's alerts are linked anyway, so runs are the nodes
    of the graph, named by their start and road. Runs of nearby roads meet by
    road and hour.
    """
    start = F.unix_micros("window_start")
    turn = F.row_number().over(Window.partitionBy("location_id").orderBy("window_start")).cast("long")
    rows = alerts.select("location_id", "window_start", "window_end", "speed_ratio", (start - turn * WINDOW_MICROS).alias("_run")).checkpoint()
    runs = (rows.groupBy("location_id", "_run").agg(F.min(start).alias("first"), F.max(start).alias("last"))
            .withColumn("node", F.struct("first", "location_id")).checkpoint())

    def by_hour(low: F.Column, high: F.Column) -> F.Column:
        return F.explode(F.sequence(*[F.floor(x / 3_600_000_000) for x in (low, high)])).alias("hour")

    reach = [F.col("first") - WINDOW_MICROS, F.col("last") + WINDOW_MICROS]
    near = nearby_roads(road_points, within_km).where("from_id < to_id").select("from_id", "to_id")
    own = runs.select(F.col("location_id").alias("from_id"), F.col("node").alias("a"), reach[0].alias("low"), reach[1].alias("high"), by_hour(*reach))
    other = runs.select(F.col("location_id").alias("to_id"), F.col("node").alias("b"), "first", "last", by_hour(F.col("first"), F.col("last")))
    links = near.join(own, "from_id").join(other, ["to_id", "hour"]).where("first <= high and last >= low").select("a", "b")

    jam = F.coalesce("component", "node").alias("jam")
    named = runs.join(components(links), "node", "left").select("location_id", "_run", jam)
    of_jam = rows.join(named, ["location_id", "_run"])
    # one row per jam and window first, which bounds what a large jam gathers
    windows = of_jam.groupBy("jam", "window_start").agg(
        F.count(F.lit(1)).alias("roads"), F.max("window_end").alias("window_end"), F.min("speed_ratio").alias("speed_ratio"))
    peak = F.max_by(F.struct("window_start", "roads"), F.struct("roads", -start))
    totals = windows.groupBy("jam").agg(F.max("window_end").alias("jam_end"), F.sum("roads").alias("windows"), peak.alias("peak"),
                                        F.min("speed_ratio").alias("min_speed_ratio"))
    roads = named.groupBy("jam").agg(F.array_sort(F.collect_set("location_id")).alias("location_ids"))
    return totals.join(roads, "jam").select(
        F.timestamp_micros("jam.first").alias("jam_start"), F.col("jam.location_id").alias("first_location_id"), "jam_end", "windows",
        "location_ids", F.col("peak.window_start").alias("peak_start"), F.col("peak.roads").alias("peak_roads"), "min_speed_ratio")
