-- Landed rows, distinct messages and redelivered messages per landing date.
WITH m AS (
  SELECT CAST(landed_ts AT TIME ZONE 'UTC' AS DATE) AS date, msg_id, count(*) AS c
  FROM flow_responses GROUP BY ALL
)
SELECT date, CAST(sum(c) AS BIGINT) AS landed_rows, count(*) AS distinct_msgs,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies, count(*) FILTER (WHERE c > 1) AS redelivered_msgs
FROM m GROUP BY date
