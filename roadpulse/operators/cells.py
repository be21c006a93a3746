"""Map cells that follow the density of the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def adaptive_heatmap(readings: DataFrame, max_readings: int = 1000, max_depth: int = 10) -> DataFrame:
    """Per UTC date, cells that are quartered while they hold more than
    ``max_readings`` readings. A cell of depth d has sides of 1 / 2^d degrees.

    Readings are first summed per road and smallest cell, so all depths are
    counted from a few rows per road and day. A cell stays when its parent is
    overfull and it is not; readings without a position are left out.
    """
    scale = float(1 << max_depth)
    fine = (readings.where("lat is not null and lon is not null")
            .groupBy(F.to_date("poll_ts").alias("date"), "location_id", F.floor(F.col("lat") * scale).alias("y"), F.floor(F.col("lon") * scale).alias("x"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("speed").alias("speed"))
            .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth)))))
    # floor of a power of two times a value is a shift of the finest cell number
    cells = (fine.groupBy("date", "depth", *[F.expr(f"shiftright({c}, {max_depth} - depth)").alias(f"cell_{c}") for c in "yx"])
             .agg(F.sum("n").alias("n"), F.count_distinct("location_id").alias("roads"), (F.sum("speed") / F.sum("n")).alias("avg_speed"))
             .checkpoint())
    overfull = cells.where((F.col("n") > max_readings) & (F.col("depth") < max_depth)).select(
        "date", (F.col("depth") + 1).alias("depth"), F.col("cell_y").alias("_y"), F.col("cell_x").alias("_x"), F.lit(True).alias("_quartered"))
    parent = [F.shiftright("cell_y", 1).alias("_y"), F.shiftright("cell_x", 1).alias("_x")]
    return (cells.where((F.col("n") <= max_readings) | (F.col("depth") == max_depth)).select("*", *parent)
            .join(overfull, ["date", "depth", "_y", "_x"], "left").where("depth = 0 or _quartered")
            .select("date", "depth", "cell_y", "cell_x", "n", "roads", "avg_speed"))
