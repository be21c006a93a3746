-- The highest revision of each incident, status and kind tidied.
WITH d AS (SELECT DISTINCT * FROM incident_log),
r AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY revision DESC) AS rn FROM d)
SELECT incident_id, location_id, revision, logged_ts AT TIME ZONE 'UTC' AS logged_ts,
       lower(trim(status)) AS status, lower(trim(kind)) AS kind, severity, note
FROM r WHERE rn = 1
