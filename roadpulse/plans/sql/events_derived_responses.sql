-- Stand-in API responses: five roads polled once a minute from 2024-01-01 UTC.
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
