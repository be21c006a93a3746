"""Speed of each road half an hour ahead.

A linear regression over what a road did lately and what it did at the target's
hour on earlier days. Every input of a forecast lies before the end of its own
window, those of past rows too, so the errors on old rows are those the model
would have made at the time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window, functions as F

from roadpulse.operators.dims import join_dimension
from roadpulse.operators.quantiles import lower_quantile

AHEAD = "INTERVAL 30 MINUTES"
WINDOW_LENGTH = "INTERVAL 5 MINUTES"
TRAIN_SHARE = (70, 100)
FEATURES = ["avg_speed", "last_15m", "last_hour", "last_3h", "free_flow", "usual_then", "usual_change"]


def usual_speeds(windows: DataFrame) -> DataFrame:
    """``location_id, hour_start, usual``: the road's mean speed at that hour of
    day on the days before, for every hour that a forecast may name."""
    hour = F.window("window_start", "1 hour").getField("start")
    seen = windows.groupBy("location_id", hour.alias("hour_start")).agg(F.sum("avg_speed").alias("speed"), F.count(F.lit(1)).alias("k"))
    # the hours to look up include the one after the last seen
    asked = seen.select("location_id", F.explode(F.array("hour_start", F.col("hour_start") + F.expr("INTERVAL 1 HOUR"))).alias("hour_start")).distinct()
    before = Window.partitionBy("location_id", F.hour("hour_start")).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    return asked.join(seen, ["location_id", "hour_start"], "left").select(
        "location_id", "hour_start", F.try_divide(F.sum("speed").over(before), F.sum("k").over(before)).alias("usual"))


def with_features(windows: DataFrame) -> DataFrame:
    """Windows with the inputs of their forecast and the speed that came."""
    lately = Window.partitionBy("location_id").orderBy(F.unix_seconds("window_start"))
    means = {name: F.avg("avg_speed").over(lately.rangeBetween(-seconds, 0))
             for name, seconds in (("last_15m", 600), ("last_hour", 3300), ("last_3h", 10500))}
    rows = (windows.select("location_id", "window_start", "avg_speed", F.try_divide("sum_free_flow", "n").alias("free_flow"))
            .withColumns(means).withColumn("target_start", F.col("window_start") + F.expr(AHEAD)))
    usual = usual_speeds(windows)
    for at, name in (("target_start", "usual_then"), ("window_start", "usual_now")):
        rows = rows.withColumn("hour_start", F.window(at, "1 hour").getField("start")).join(
            usual.withColumnRenamed("usual", name), ["location_id", "hour_start"], "left").drop("hour_start")
    came = windows.select("location_id", F.col("window_start").alias("target_start"), F.col("avg_speed").alias("actual_speed"))
    return rows.join(came, ["location_id", "target_start"], "left").withColumns({
        "free_flow": F.coalesce("free_flow", "last_3h"),
        "usual_change": F.coalesce(F.col("usual_then") - F.col("usual_now"), F.lit(0.0)),
        "usual_then": F.coalesce("usual_then", "last_3h")})


def forecast_speeds(windows: DataFrame, model_path: str | None = None) -> tuple[DataFrame, dict[str, float | None]]:
    """A forecast for every window, and the errors over the test windows
    (root mean square) of the model and of taking the speed as it is now."""
    rows = with_features(windows).withColumn("_all", F.lit(1)).checkpoint(eager=True)
    cut = lower_quantile(rows, ["_all"], F.unix_micros("window_start"), *TRAIN_SHARE, "_t").select("_all", "_t")
    rows = join_dimension(rows, cut, "_all", "left").withColumn("is_test", F.unix_micros("window_start") >= F.col("_t"))
    known = rows.where(F.col("actual_speed").isNotNull())
    train = known.where(F.unix_micros(F.col("target_start") + F.expr(WINDOW_LENGTH)) <= F.col("_t"))
    out = ["location_id", "window_start", "avg_speed", "target_start", "forecast_speed", "actual_speed", "is_test"]
    if train.isEmpty():  # too short a history to learn from
        return rows.withColumn("forecast_speed", F.col("avg_speed")).select(*out), {"model_rmse": None, "baseline_rmse": None}
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(labelCol="actual_speed", predictionCol="forecast_speed", regParam=0.01)]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    test = model.transform(known.where("is_test"))
    errors = {name: RegressionEvaluator(labelCol="actual_speed", predictionCol=c, metricName="rmse").evaluate(test)
              if not test.isEmpty() else None for name, c in (("model_rmse", "forecast_speed"), ("baseline_rmse", "avg_speed"))}
    return model.transform(rows).select(*out), errors
