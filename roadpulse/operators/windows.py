"""Time-window aggregations over readings.

Windows are epoch-aligned and half-open, ``[window_start, window_end)``.
Every aggregation here is a single ``groupBy`` whose partial aggregation runs
map-side, so a road that holds a large share of all readings only adds rows
to the map-side combine, never to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WINDOW = "5 minutes"
GRID_CELLS_PER_DEGREE = 10


def _window_cols(win: str = "window") -> list[Column]:
    return [F.col(f"{win}.start").alias("window_start"), F.col(f"{win}.end").alias("window_end")]


def free_flow_sums() -> list[Column]:
    """Speed and free-flow sums over readings that have a free-flow speed, so
    a stopped reading without one does not bias the ratio."""
    has_ff = F.col("free_flow_speed").isNotNull()
    return [F.sum(F.when(has_ff, F.col("speed"))).alias("sum_speed"),
            F.sum(F.when(has_ff, F.col("free_flow_speed"))).alias("sum_free_flow")]


def speed_windows(readings: DataFrame, size: str = WINDOW, time_col: str = "poll_ts") -> DataFrame:
    """Per road and tumbling window: n, avg_speed, sum_speed, sum_free_flow."""
    return (readings.groupBy("location_id", F.window(time_col, size).alias("window"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("speed").alias("avg_speed"), *free_flow_sums())
            .select("location_id", *_window_cols(), "n", "avg_speed", "sum_speed", "sum_free_flow"))


def sliding_speed(readings: DataFrame, size: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Per road and sliding window: n, avg_speed, avg_vehicle_count."""
    return (readings.groupBy("location_id", F.window("poll_ts", size, slide).alias("window"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("speed").alias("avg_speed"),
                 F.avg("vehicle_count").alias("avg_vehicle_count"))
            .select("location_id", *_window_cols(), "n", "avg_speed", "avg_vehicle_count"))


def grid_cell(coord: Column, cells_per_degree: int = GRID_CELLS_PER_DEGREE) -> Column:
    return F.floor(coord * F.lit(float(cells_per_degree))).cast("long")


def heatmap(readings: DataFrame, cells_per_degree: int = GRID_CELLS_PER_DEGREE,
            size: str = WINDOW) -> DataFrame:
    """Per grid cell and window: n, avg_speed, avg_vehicle_count."""
    located = readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (located.groupBy(grid_cell(F.col("lat"), cells_per_degree).alias("cell_lat"),
                            grid_cell(F.col("lon"), cells_per_degree).alias("cell_lon"),
                            F.window("poll_ts", size).alias("window"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("speed").alias("avg_speed"),
                 F.avg("vehicle_count").alias("avg_vehicle_count"))
            .select("cell_lat", "cell_lon", *_window_cols(), "n", "avg_speed", "avg_vehicle_count"))


def hourly_profile(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per road and hour of day in ``tz``: n, avg_speed, avg_vehicle_count."""
    hour = F.hour(F.from_utc_timestamp("poll_ts", tz)).cast("int")
    return (readings.groupBy("location_id", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("speed").alias("avg_speed"),
                 F.avg("vehicle_count").alias("avg_vehicle_count")))


def hub_windows(hub_readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per road and tumbling window of hub readings: n, avg_speed, avg_vehicle_count."""
    return (hub_readings.groupBy("location_id", F.window("reading_ts", size).alias("window"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("speed").alias("avg_speed"),
                 F.avg("vehicle_count").alias("avg_vehicle_count"))
            .select("location_id", *_window_cols(), "n", "avg_speed", "avg_vehicle_count"))
