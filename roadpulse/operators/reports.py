"""Historical reports over the readings table.

Each report is one or two aggregations; joins are against small derived
tables (per road and slot baselines, per road totals) that are broadcast only
when proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadpulse.operators.dims import join_dimension
from roadpulse.operators.quantiles import lower_quantile
from roadpulse.operators.sequence import time_bucket, with_previous
from roadpulse.operators.windows import grid_cell

MINUTES_PER_DAY = 1440


def road_availability_daily(readings: DataFrame, road_points: DataFrame) -> DataFrame:
    """Share of the day's minutes with at least one reading, for every
    registered road and every date between the first and last reading."""
    minutes = (readings.groupBy("location_id", F.to_date("poll_ts").alias("date"))
               .agg(F.countDistinct(F.date_trunc("minute", "poll_ts")).alias("minutes_with_reading")))
    span = readings.agg(F.min(F.to_date("poll_ts")).alias("_lo"), F.max(F.to_date("poll_ts")).alias("_hi")) \
        .withColumn("_one", F.lit(1))
    roads = road_points.select("location_id").distinct().withColumn("_one", F.lit(1))
    # Each registered road gets every date of the reading span: the one-row
    # span is looked up by a constant key, then expanded per road.
    grid = (join_dimension(roads, span, "_one", "inner")
            .select("location_id", F.explode(F.sequence("_lo", "_hi")).alias("date")))
    return (grid.join(minutes, ["location_id", "date"], "left")
            .withColumn("minutes_with_reading", F.coalesce("minutes_with_reading", F.lit(0)).cast("long"))
            .withColumn("availability", F.col("minutes_with_reading") / F.lit(float(MINUTES_PER_DAY))))


def free_flow_changes(readings: DataFrame) -> DataFrame:
    rows = readings.where(F.col("free_flow_speed").isNotNull()) \
        .select("msg_id", "location_id", "poll_ts", "free_flow_speed")
    prev = with_previous(rows, ["location_id"], ["poll_ts", "msg_id"], ["free_flow_speed"],
                         time_bucket("poll_ts"))
    return (prev.where(F.col("prev_free_flow_speed").isNotNull()
                       & (F.col("prev_free_flow_speed") != F.col("free_flow_speed")))
            .select("msg_id", "location_id", "poll_ts",
                    F.col("prev_free_flow_speed").alias("old_free_flow"),
                    F.col("free_flow_speed").alias("new_free_flow")))


QUANTILE_ACCURACY = 1000  # rank error at most n / 1000


def approx_speed_quantiles(readings: DataFrame) -> DataFrame:
    q = F.percentile_approx("speed", [0.5, 0.9], QUANTILE_ACCURACY)
    return (readings.groupBy("location_id", F.to_date("poll_ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("location_id", "date", "n", F.col("_q")[0].cast("long").alias("p50_speed"),
                    F.col("_q")[1].cast("long").alias("p90_speed")))


def approx_roads_reporting(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (readings.groupBy(F.date_trunc("hour", "poll_ts").alias("hour_start"))
            .agg(F.approx_count_distinct("location_id", rsd).cast("long").alias("roads")))


def low_confidence_share(readings: DataFrame, threshold: float = 0.5) -> DataFrame:
    rated = readings.where(F.col("confidence").isNotNull())
    return (rated.groupBy("location_id", F.to_date("poll_ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("rated"),
                 F.count(F.when(F.col("confidence") < threshold, 1)).alias("low"))
            .withColumn("share", F.col("low") / F.col("rated")))


def travel_time_daily(readings: DataFrame) -> DataFrame:
    rows = readings.where(F.col("travel_time").isNotNull()) \
        .withColumn("date", F.to_date("poll_ts"))
    keys = ["location_id", "date"]
    p95 = lower_quantile(rows, keys, "travel_time", 95, 100, "p95_travel_time",
                         extra=[F.avg("_v").alias("avg_travel_time"), F.max("_v").alias("max_travel_time")])
    return p95.select(*keys, "n", "avg_travel_time", "p95_travel_time", "max_travel_time")


def heatmap_daily(readings: DataFrame) -> DataFrame:
    located = readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (located.groupBy(grid_cell(F.col("lat")).alias("cell_lat"), grid_cell(F.col("lon")).alias("cell_lon"),
                            F.to_date("poll_ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("location_id").alias("roads"),
                 F.avg("speed").alias("avg_speed")))


def speed_anomalies(readings: DataFrame, min_readings: int = 10, z_limit: float = 3.0) -> DataFrame:
    slot = [F.dayofweek("poll_ts").alias("_dow"), F.hour("poll_ts").alias("_hour")]
    # two passes (baseline, then the flagging join): materialize the narrow rows once
    rows = readings.select("msg_id", "location_id", "poll_ts", "speed", *slot).checkpoint(eager=True)
    base = (rows.groupBy("location_id", "_dow", "_hour")
            .agg(F.count(F.lit(1)).alias("_n"), F.avg("speed").alias("baseline_mean"),
                 F.stddev_pop("speed").alias("baseline_sd"))
            .where((F.col("_n") >= min_readings) & (F.col("baseline_sd") > 0)))
    joined = join_dimension(rows, base, ["location_id", "_dow", "_hour"], "inner")
    z = (F.col("speed") - F.col("baseline_mean")) / F.col("baseline_sd")
    return (joined.where(F.abs(F.col("speed") - F.col("baseline_mean")) > z_limit * F.col("baseline_sd"))
            .select("msg_id", "location_id", "poll_ts", "speed", "baseline_mean", "baseline_sd", z.alias("z")))


def daily_road_summary(readings: DataFrame, congestion: DataFrame) -> DataFrame:
    keys = ["location_id", "date"]
    daily = (readings.groupBy("location_id", F.to_date("poll_ts").alias("date"))
             .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"),
                  F.min("speed").alias("min_speed"), F.max("speed").alias("max_speed"),
                  F.avg("vehicle_count").alias("avg_vehicle_count")))
    alerts = (congestion.groupBy("location_id", F.to_date("window_start").alias("date"))
              .agg(F.count(F.lit(1)).alias("congested_windows")))
    return (daily.join(alerts, keys, "left")
            .withColumn("congested_windows", F.coalesce("congested_windows", F.lit(0)).cast("long")))


def tidy_district(col) -> F.Column:
    d = F.lower(F.trim(col))
    return F.when(d.isNull() | (d == ""), F.lit("unknown")).otherwise(d)


def district_daily_rollup(readings: DataFrame, road_points: DataFrame) -> DataFrame:
    dims = road_points.select("location_id", F.col("district").alias("_district"))
    rows = (join_dimension(readings.select("location_id", "poll_ts", "speed"), dims, "location_id", "left")
            .select(tidy_district(F.col("_district")).alias("district"),
                    F.to_date("poll_ts").alias("date"), "speed"))
    rolled = (rows.rollup("district", "date")
              .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("district_date"))
             .when(F.col("_gid") == 1, F.lit("district")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "district", "date", "readings", "avg_speed")


def slowest_roads_daily(readings: DataFrame, top: int = 10, min_readings: int = 30) -> DataFrame:
    rows = readings.where(F.col("free_flow_speed").isNotNull())
    per = (rows.groupBy("location_id", F.to_date("poll_ts").alias("date"))
           .agg(F.count(F.lit(1)).alias("readings"), F.sum("speed").alias("_s"),
                F.sum("free_flow_speed").alias("_f"))
           .where((F.col("readings") >= min_readings) & (F.col("_f") > 0))
           .withColumn("speed_ratio", F.col("_s") / F.col("_f")))
    w = Window.partitionBy("date").orderBy("speed_ratio", "location_id")
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("date", "rank", "location_id", "speed_ratio", "readings"))


def peak_hour_per_road(hourly: DataFrame) -> DataFrame:
    best = F.min_by(F.struct("hour", "avg_speed", "n"), F.struct("avg_speed", "hour"))
    return (hourly.groupBy("location_id").agg(best.alias("_b"))
            .select("location_id", F.col("_b.hour").alias("peak_hour"),
                    F.col("_b.avg_speed").alias("avg_speed"), F.col("_b.n").alias("n")))


def speed_histogram(readings: DataFrame, width: int = 10) -> DataFrame:
    bucket = (F.floor(F.col("speed") / F.lit(width)) * F.lit(width)).cast("long")
    counts = readings.groupBy("location_id", bucket.alias("bucket_start")) \
        .agg(F.count(F.lit(1)).alias("readings"))
    road_total = F.sum("readings").over(Window.partitionBy("location_id"))
    return counts.withColumn("share", F.col("readings") / road_total)


def weekday_weekend_profile(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    local = F.from_utc_timestamp("poll_ts", tz)
    day_type = F.when(F.dayofweek(local).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return (readings.groupBy("location_id", day_type.alias("day_type"), F.hour(local).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("speed").alias("avg_speed")))


def source_speed_agreement(api_windows: DataFrame, hub_windows: DataFrame, limit: float = 15.0) -> DataFrame:
    a = api_windows.select("location_id", "window_start", F.col("n").alias("api_n"),
                           F.col("avg_speed").alias("api_avg_speed"))
    h = hub_windows.select("location_id", "window_start", F.col("n").alias("hub_n"),
                           F.col("avg_speed").alias("hub_avg_speed"))
    diff = F.abs(F.col("api_avg_speed") - F.col("hub_avg_speed"))
    return (a.join(h, ["location_id", "window_start"], "inner")
            .withColumn("abs_diff", diff).withColumn("disagree", F.col("abs_diff") > limit))


def travel_time_index_daily(readings: DataFrame) -> DataFrame:
    """Per road and UTC date: readings with both travel times and a positive
    free-flow time, and the mean and worst ratio of current to free-flow
    travel time (1.0 is free flow, 2.0 takes twice as long)."""
    ok = readings.where(F.col("travel_time").isNotNull() & (F.col("free_flow_travel_time") > 0))
    ratio = F.col("travel_time") / F.col("free_flow_travel_time")
    return (ok.groupBy("location_id", F.to_date("poll_ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(ratio).alias("avg_travel_time_index"),
                 F.max(ratio).alias("max_travel_time_index")))
