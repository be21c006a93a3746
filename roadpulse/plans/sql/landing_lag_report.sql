-- Landing delay buckets per poll date over distinct messages with a poll time.
WITH u AS (
  SELECT DISTINCT msg_id, poll_ts AT TIME ZONE 'UTC' AS p, landed_ts AT TIME ZONE 'UTC' AS l
  FROM flow_responses WHERE poll_ts IS NOT NULL
), b AS (
  SELECT CAST(p AS DATE) AS date, epoch_us(l) - epoch_us(p) AS lag FROM u
)
SELECT date,
       CASE WHEN lag < 60000000 THEN '<1m' WHEN lag < 900000000 THEN '1m-15m'
            WHEN lag < 3600000000 THEN '15m-1h' WHEN lag < 21600000000 THEN '1h-6h'
            WHEN lag < 86400000000 THEN '6h-1d' ELSE '>=1d' END AS bucket,
       count(*) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM b GROUP BY date, bucket
