-- Five-minute windows of the stand-in readings (noise seed 42); identical
-- derived responses count once.
WITH derived AS (
WITH e AS (
  SELECT event_id, event_type, value, CAST(json_extract(props, '$.k') AS BIGINT) AS k,
         event_id % 5 AS location_id, 50 + 10 * (event_id % 5) AS f
  FROM events
), b AS (
  SELECT *, CAST(greatest(0, f - floor(value / 2)) AS BIGINT) AS s,
         CASE WHEN event_type = 'error' THEN k % 5 END AS fault
  FROM e
), t AS (
  SELECT *, printf('{"flowSegmentData":{"currentSpeed":%d,"freeFlowSpeed":%d,"currentTravelTime":%d,"confidence":0.%02d}}',
                   s, f, 100 + k, k) AS full_body
  FROM b
)
SELECT event_id, location_id, TIMESTAMP '2024-01-01 00:00:00' + to_minutes(event_id // 5) AS poll_ts,
       CAST(CASE WHEN value IS NULL OR k IS NULL THEN NULL WHEN fault = 0 THEN 503 WHEN fault = 1 THEN 429
                 WHEN fault = 2 THEN NULL ELSE 200 END AS INTEGER) AS status_code,
       CASE WHEN value IS NULL OR k IS NULL THEN NULL WHEN fault IS NULL THEN full_body
            WHEN fault = 3 THEN substr(full_body, 1, 30)
            WHEN fault = 4 THEN printf('{"flowSegmentData":{"currentSpeed":%d}}', s) END AS body
FROM t
), d AS (SELECT DISTINCT * FROM derived),
r AS (
  SELECT location_id, poll_ts,
         CAST(json_extract(body, '$.flowSegmentData.currentSpeed') AS BIGINT) AS raw,
         CAST(json_extract(body, '$.flowSegmentData.freeFlowSpeed') AS BIGINT) AS f
  FROM d
  WHERE status_code = 200 AND json_valid(body)
    AND json_extract(body, '$.flowSegmentData.freeFlowSpeed') IS NOT NULL
), n AS (
  SELECT *, CASE WHEN raw > 5 THEN raw + (CAST('0x' || substr(md5('42|speed|' || location_id || '|' || epoch_us(poll_ts)), 1, 8) AS BIGINT) % 5) - 2
                 ELSE raw END AS speed
  FROM r
)
SELECT location_id, time_bucket(INTERVAL 5 MINUTES, poll_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTES, poll_ts) + INTERVAL 5 MINUTES AS window_end,
       count(*) AS n, avg(speed) AS avg_speed, CAST(sum(speed) AS BIGINT) AS sum_speed, CAST(sum(f) AS BIGINT) AS sum_free_flow
FROM n GROUP BY ALL
