-- Responses, failures and landing lag per collector and poll hour.
WITH u AS (
  SELECT DISTINCT msg_id, collector_id, poll_ts AT TIME ZONE 'UTC' AS p, status_code, landed_ts AT TIME ZONE 'UTC' AS l
  FROM flow_responses WHERE poll_ts IS NOT NULL
)
SELECT collector_id, date_trunc('hour', p) AS hour_start, count(*) AS responses,
       count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS failed,
       quantile_disc((epoch_us(l) - epoch_us(p)) / 1e6, 0.5) AS median_lag_s,
       max((epoch_us(l) - epoch_us(p)) / 1e6) AS max_lag_s
FROM u GROUP BY ALL
