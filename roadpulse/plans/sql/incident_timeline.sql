-- Reported and cleared time, duration, kind and worst severity per incident.
WITH d AS (SELECT DISTINCT * FROM incident_log),
t AS (
  SELECT incident_id, arg_max(location_id, revision) AS location_id,
         arg_max(lower(trim(kind)), revision) FILTER (WHERE kind IS NOT NULL) AS kind,
         arg_min(logged_ts AT TIME ZONE 'UTC', revision) AS reported_ts,
         max(logged_ts AT TIME ZONE 'UTC') FILTER (WHERE lower(trim(status)) = 'cleared') AS cleared_ts,
         max(severity) AS max_severity, count(*) AS revisions
  FROM d GROUP BY incident_id
)
SELECT incident_id, location_id, kind, reported_ts, cleared_ts,
       (epoch_us(cleared_ts) - epoch_us(reported_ts)) / 6e7 AS duration_min, max_severity, revisions
FROM t
