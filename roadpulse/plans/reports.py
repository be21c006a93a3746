"""Plans of the batch reports: each returns one report over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadpulse import session
from roadpulse.operators import (alerts, cells, forecast, history, hub, incidents, jams, legacy, models, network, quality, registry,
                                 reliability, reports, routes, shifts, windows)
from roadpulse.operators import responses as resp
from roadpulse.plans.common import classified, readings, tables


# -- alerts -----------------------------------------------------------------

def congestion_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.congestion_alerts(windows.speed_windows(readings(spark, root)))


def accident_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.accident_alerts(readings(spark, root))


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    return alerts.congestion_episodes(congestion_alerts(spark, root))


def incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    return incidents.timeline(tables(spark, root).incident_log)


def incident_current_state(spark: SparkSession, root: str) -> DataFrame:
    return incidents.current_state(tables(spark, root).incident_log)


def incident_speed_impact(spark: SparkSession, root: str) -> DataFrame:
    return incidents.speed_impact(incident_timeline(spark, root), readings(spark, root))


def alert_incident_match(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_incident_match(accident_alerts(spark, root), incident_timeline(spark, root))


def alert_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root)
    return alerts.alert_precision_recall(alerts.accident_alerts(r),
                                         alerts.congestion_alerts(windows.speed_windows(r)),
                                         incident_timeline(spark, root))


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """Road events for operators: merged alerts with speeds and incidents."""
    r = readings(spark, root).select("msg_id", "location_id", "poll_ts", "speed", "free_flow_speed").checkpoint()
    return network.alert_feed(alerts.congestion_alerts(windows.speed_windows(r)), alerts.accident_alerts(r), r,
                              incident_timeline(spark, root), tables(spark, root).road_points)


def congestion_spillover(spark: SparkSession, root: str) -> DataFrame:
    """Nearby roads to which a road's congestion tends to spread."""
    return network.congestion_spillover(congestion_episodes(spark, root), tables(spark, root).road_points)


def corridor_speed_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Length-weighted average speed per road class and 5-minute window."""
    return network.speed_by_class(windows.speed_windows(readings(spark, root)), tables(spark, root).road_points)


def road_closure_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a road was reported closed."""
    return network.closure_periods(resp.readings_with_closure(classified(spark, root)))


def alert_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Both alert rules scored under every setting of their thresholds."""
    r = readings(spark, root).select("msg_id", "location_id", "poll_ts", "speed", "free_flow_speed").checkpoint()
    return alerts.threshold_sweep(r, windows.speed_windows(r), incident_timeline(spark, root))


def network_jams(spark: SparkSession, root: str) -> DataFrame:
    """Congestion on neighbouring roads joined into jams."""
    return jams.network_jams(congestion_alerts(spark, root), tables(spark, root).road_points)


# -- readings reports -------------------------------------------------------

def road_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.road_availability_daily(readings(spark, root), tables(spark, root).road_points)


def free_flow_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.free_flow_changes(readings(spark, root))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_speed_quantiles(readings(spark, root))


def approx_roads_reporting(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_roads_reporting(readings(spark, root))


def low_confidence_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_confidence_share(readings(spark, root))


def travel_time_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.travel_time_daily(readings(spark, root))


def travel_time_index_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily travel-time index per road: current over free-flow travel time."""
    return reports.travel_time_index_daily(resp.readings_with_travel_times(classified(spark, root)))


def travel_time_reliability(spark: SparkSession, root: str, first_date=None, last_date=None) -> DataFrame:
    """Extra time to allow per road and hour of day, from stored daily summaries."""
    folder = f"{session.run_folder(spark, 'travel_time_reliability')}/summaries"
    reliability.store_summaries(readings(spark, root), folder)
    return reliability.travel_time_reliability(reliability.read_summaries(spark, folder), first_date, last_date)


def route_travel_time(spark: SparkSession, root: str) -> DataFrame:
    """Travel time of every regular route by departure time."""
    return routes.route_travel_times(tables(spark, root).route_points, readings(spark, root))


def lasting_speed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Periods of one speed level per road, such as before and during roadworks."""
    return shifts.lasting_changes(readings(spark, root))


def adaptive_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Daily heatmap with finer cells where readings are dense."""
    return cells.adaptive_heatmap(readings(spark, root))


def heatmap_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.heatmap_daily(readings(spark, root))


def speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return reports.speed_anomalies(readings(spark, root))


def daily_road_summary(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root)
    return reports.daily_road_summary(r, alerts.congestion_alerts(windows.speed_windows(r)))


def district_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_daily_rollup(readings(spark, root), tables(spark, root).road_points)


def slowest_roads_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.slowest_roads_daily(readings(spark, root))


def peak_hour_per_road(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_hour_per_road(windows.hourly_profile(readings(spark, root)))


def speed_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.speed_histogram(readings(spark, root))


def weekday_weekend_profile(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return reports.weekday_weekend_profile(readings(spark, root), tz)


def source_speed_agreement(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_speed_agreement(windows.speed_windows(readings(spark, root)),
                                          windows.hub_windows(consume_hub_table(spark, root)))


# -- data quality -----------------------------------------------------------

def dedupe_responses(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_responses(tables(spark, root).flow_responses)


def reject_rate_by_road_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.reject_rate_by_road_day(classified(spark, root))


def status_breakdown_hourly(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_breakdown_hourly(classified(spark, root))


def collector_health_hourly(spark: SparkSession, root: str) -> DataFrame:
    return quality.collector_health_hourly(tables(spark, root).flow_responses)


def landing_lag_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.landing_lag_report(tables(spark, root).flow_responses)


def cycle_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.cycle_completeness(classified(spark, root))


def polling_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.polling_gaps(readings(spark, root))


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return quality.failure_streaks(classified(spark, root))


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.redelivery_report(tables(spark, root).flow_responses)


def body_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.body_key_profile(tables(spark, root).flow_responses)


def collector_outages(spark: SparkSession, root: str) -> DataFrame:
    return quality.collector_outages(tables(spark, root).flow_responses)


def cycle_cadence(spark: SparkSession, root: str) -> DataFrame:
    return quality.cycle_cadence(tables(spark, root).flow_responses)


def unknown_location_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_location_report(classified(spark, root))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Readings written per polling cycle (cycles without readings are absent)."""
    r = resp.readings_with_landing(classified(spark, root))
    return (r.groupBy("collector_id", "cycle_seq")
            .agg(F.min("poll_ts").alias("poll_ts"), F.count(F.lit(1)).alias("rows_written")))


# -- registry ---------------------------------------------------------------

def registry_issues(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_issues(tables(spark, root).road_points)


def road_registry_current(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return registry.current_registry(t.road_points, t.point_changes)


def road_registry_history(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return registry.registry_history(t.road_points, t.point_changes)


def readings_with_point_version(spark: SparkSession, root: str) -> DataFrame:
    return registry.readings_with_version(readings(spark, root), road_registry_history(spark, root))


# -- hub and legacy sources -------------------------------------------------

def consume_hub_table(spark: SparkSession, root: str) -> DataFrame:
    """Hub readings decoded from the whole hub table (batch form)."""
    return hub.hub_readings(hub.decode(tables(spark, root).hub_messages))


def hub_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    return hub.hub_rejects(hub.decode(tables(spark, root).hub_messages))


def hub_windowed_speed(spark: SparkSession, root: str) -> DataFrame:
    return windows.hub_windows(consume_hub_table(spark, root))


def hub_lag_report(spark: SparkSession, root: str) -> DataFrame:
    return hub.lateness(consume_hub_table(spark, root))


def ingest_legacy_csv(spark: SparkSession, root: str) -> DataFrame:
    return legacy.legacy_readings(legacy.classify_lines(tables(spark, root).legacy_csv_lines))


def legacy_csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    return legacy.legacy_rejects(legacy.classify_lines(tables(spark, root).legacy_csv_lines))


def unified_readings_history(spark: SparkSession, root: str) -> DataFrame:
    return history.unified_history(readings(spark, root), consume_hub_table(spark, root),
                                   ingest_legacy_csv(spark, root), tables(spark, root).road_points)


# -- models -----------------------------------------------------------------

def incident_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Windows scored for incident likelihood by a model trained on the
    earlier 70% of windows; the model and its test ROC AUC are saved in the
    run folder."""
    folder = session.run_folder(spark, "incident_risk_model")
    scored, auc = models.incident_risk(windows.speed_windows(readings(spark, root)),
                                       incidents.assumed_spans(tables(spark, root).incident_log), model_path=f"{folder}/model")
    spark.createDataFrame([(float(auc),)], "test_roc_auc double").write.mode("overwrite").json(f"{folder}/metrics")
    return scored


def speed_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every road's speed 30 minutes after each window, by a model trained on
    the earlier 70% of windows; the model and its test errors are saved in the
    run folder."""
    folder = session.run_folder(spark, "speed_forecast")
    rows, errors = forecast.forecast_speeds(windows.speed_windows(readings(spark, root)).checkpoint(), f"{folder}/model")
    spark.createDataFrame([tuple(errors.values())], "model_rmse double, baseline_rmse double").write.json(f"{folder}/metrics")
    return rows


def road_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    r = readings(spark, root).where(F.col("free_flow_speed").isNotNull())
    hourly = (r.groupBy("location_id", F.hour("poll_ts").alias("hour"))
              .agg(F.try_divide(F.sum("speed").cast("double"), F.sum("free_flow_speed")).alias("ratio"))
              .where(F.col("ratio").isNotNull()))
    return models.road_profile_clusters(hourly)
