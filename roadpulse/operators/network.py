"""Reports that look across roads and sources: class averages, closures, the
operators' alert feed and the spread of congestion between nearby roads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadpulse.operators.dims import join_dimension
from roadpulse.operators.sequence import fill_forward, time_bucket, with_previous

EARTH_KM = 6371.0


def speed_by_class(windows: DataFrame, road_points: DataFrame) -> DataFrame:
    """Average speed per road class and window. A road weighs by its length,
    however often it is polled; roads without a positive length are left out."""
    roads = road_points.where("segment_m > 0").select("location_id", "frc", F.col("segment_m").cast("long").alias("segment_m"))
    return (join_dimension(windows, roads, "location_id", "inner").groupBy("frc", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("roads"), F.sum("n").alias("n"), F.sum("segment_m").alias("total_m"),
                 F.sum(F.col("segment_m") * F.col("avg_speed")).alias("_weighted"))
            .select("frc", "window_start", "window_end", "roads", "n", "total_m",
                    (F.col("_weighted") / F.col("total_m")).alias("avg_speed")))


def closure_periods(readings: DataFrame) -> DataFrame:
    """Maximal runs of readings with ``road_closed``, and the reading that ends
    each; a road that is still closed has no end."""
    order, hour = ["poll_ts", "msg_id"], time_bucket("poll_ts")
    rows = readings.select("location_id", "road_closed", *order).checkpoint()
    known = with_previous(rows, ["location_id"], order, ["road_closed"], hour)
    was_closed = F.coalesce("prev_road_closed", F.lit(False))
    start = F.when(F.col("road_closed") & ~was_closed, F.struct(*order))
    # only closed readings and the first open one after each run
    edges = known.where(F.col("road_closed") | was_closed).withColumn("_start", start).checkpoint()
    runs = fill_forward(edges, ["location_id"], order, "_start", hour, "_run").groupBy("location_id", "_run").agg(
        F.max(F.when(F.col("road_closed"), F.col("poll_ts"))).alias("last_closed_ts"),
        F.max(F.when(~F.col("road_closed"), F.col("poll_ts"))).alias("closure_end"),
        F.count_if("road_closed").alias("readings"))
    minutes = (F.unix_micros("closure_end") - F.unix_micros("closure_start")) / F.lit(60_000_000.0)
    return runs.withColumns({"first_msg_id": F.col("_run.msg_id"), "closure_start": F.col("_run.poll_ts")}).select(
        "location_id", "first_msg_id", "closure_start", "last_closed_ts", "closure_end", minutes.alias("duration_min"), "readings")


def alert_feed(congestion: DataFrame, accidents: DataFrame, readings: DataFrame, timeline: DataFrame,
               road_points: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Alerts of a road at most ``gap_minutes`` apart merged into events, with
    the lowest speed and the incidents reported meanwhile."""
    spans = congestion.select("location_id", F.col("window_start").alias("s"), F.col("window_end").alias("e"), F.lit(1).alias("c")).union(
        accidents.select("location_id", "prev_poll_ts", "poll_ts", F.lit(0)))
    # Alerts that start in the same 5 minutes always belong together, which
    # leaves one row per road and 5 minutes to order.
    slots = spans.groupBy("location_id", F.window("s", "5 minutes").alias("_slot")).agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.sum("c").alias("c"), F.sum(1 - F.col("c")).alias("a"))
    road = Window.partitionBy("location_id").orderBy("s")
    reach = F.unix_micros(F.max("e").over(road.rowsBetween(Window.unboundedPreceding, -1))) + F.lit(gap_minutes * 60_000_000)
    opens = F.coalesce(F.unix_micros("s") > reach, F.lit(True)).cast("int")
    events = (slots.withColumn("_opens", opens).withColumn("_event", F.sum("_opens").over(road))
              .groupBy("location_id", "_event").agg(
                  F.min("s").alias("event_start"), F.max("e").alias("event_end"),
                  F.sum("c").alias("congestion_count"), F.sum("a").alias("accident_count")).drop("_event"))
    hours = F.sequence(F.date_trunc("hour", "event_start"), F.date_trunc("hour", "event_end"), F.expr("INTERVAL 1 HOUR"))
    listed = events.withColumn("_hour", F.explode(hours)).withColumnRenamed("location_id", "_loc")
    facts = readings.select("location_id", F.col("poll_ts").alias("ts"), "speed", F.lit(None).cast("long").alias("incident_id")).union(
        timeline.select("location_id", "reported_ts", F.lit(None).cast("long"), "incident_id"))
    during = ((F.col("location_id") == F.col("_loc")) & (F.date_trunc("hour", "ts") == F.col("_hour"))
              & F.col("ts").between(F.col("event_start"), F.col("event_end")))
    found = facts.join(listed, during).groupBy(
        "location_id", "event_start", "event_end", "congestion_count", "accident_count").agg(
        F.min("speed").alias("min_speed"), F.array_sort(F.collect_list("incident_id")).alias("incident_ids"))
    names = road_points.select("location_id", F.col("name").alias("location_name"))
    return join_dimension(found, names, "location_id").select(
        "location_id", "location_name", "event_start", "event_end", "congestion_count", "accident_count", "min_speed", "incident_ids")


def nearby_roads(road_points: DataFrame, within_km: float) -> DataFrame:
    """Ordered pairs of different roads at most so far apart (great circle).
    Points meet in cubes of that edge length, so no road is compared with all
    others, and the date line and the poles need no special case."""
    lat, lon = F.radians("lat"), F.radians("lon")
    at = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    points = road_points.where("lat is not null and lon is not null").select(
        "location_id", lat.alias("lat"), lon.alias("lon"),
        *[F.floor(EARTH_KM * x / within_km).alias(n) for x, n in zip(at, "xyz")])
    near = points.select(F.col("location_id").alias("to_id"), F.col("lat").alias("lat_"), F.col("lon").alias("lon_"), "x", "y", "z")
    for axis in "xyz":
        near = near.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    half = (F.pow(F.sin((F.col("lat_") - F.col("lat")) / 2), 2)
            + F.cos("lat") * F.cos("lat_") * F.pow(F.sin((F.col("lon_") - F.col("lon")) / 2), 2))
    km = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return points.join(near, ["x", "y", "z"]).where(F.col("location_id") != F.col("to_id")).select(
        F.col("location_id").alias("from_id"), "to_id", km.alias("distance_km")).where(F.col("distance_km") <= within_km)


def congestion_spillover(episodes: DataFrame, road_points: DataFrame, within_km: float = 5.0, within_minutes: int = 30) -> DataFrame:
    """How often, and how soon, a nearby road's congestion follows a road's own."""
    starts = episodes.select("location_id", F.unix_micros("episode_start").alias("at")).checkpoint()
    counts = starts.groupBy(F.col("location_id").alias("from_id")).agg(F.count(F.lit(1)).alias("episodes"))
    pairs = nearby_roads(road_points, within_km).join(counts, "from_id").checkpoint()
    span = within_minutes * 60_000_000
    slot = F.floor(F.col("at") / span)
    own = starts.select(F.col("location_id").alias("from_id"), "at", F.explode(F.array(slot, slot + 1)).alias("slot"))
    other = starts.select(F.col("location_id").alias("to_id"), F.col("at").alias("next"), slot.alias("slot"))
    delay = F.col("next") - F.col("at")
    spread = (pairs.select("from_id", "to_id").join(own, "from_id").join(other, ["to_id", "slot"])
              .where((delay > 0) & (delay <= span)).groupBy("from_id", "to_id", "at").agg(F.min(delay).alias("delay"))
              .groupBy("from_id", "to_id").agg(F.count(F.lit(1)).alias("spread"), (F.avg("delay") / 60_000_000).alias("avg_delay_min")))
    return pairs.join(spread, ["from_id", "to_id"], "left").withColumn("spread", F.coalesce("spread", F.lit(0).cast("long"))).select(
        "from_id", "to_id", "distance_km", "episodes", "spread", (F.col("spread") / F.col("episodes")).alias("spread_share"), "avg_delay_min")
