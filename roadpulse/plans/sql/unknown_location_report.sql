-- Polled location ids missing from the registry, over distinct messages with stamped poll times.
WITH u AS (
  SELECT DISTINCT msg_id, location_id, poll_ts AT TIME ZONE 'UTC' AS p, collector_id, cycle_seq,
         landed_ts AT TIME ZONE 'UTC' AS l
  FROM flow_responses
), c AS (
  SELECT collector_id, cycle_seq, min(p) AS ct FROM u WHERE p IS NOT NULL GROUP BY ALL
), s AS (
  SELECT u.location_id, u.collector_id, coalesce(u.p, c.ct, u.l) AS ts
  FROM u LEFT JOIN c USING (collector_id, cycle_seq)
)
SELECT location_id, count(*) AS responses, min(ts) AS first_poll, max(ts) AS last_poll,
       count(DISTINCT collector_id) AS collectors
FROM s
WHERE location_id NOT IN (SELECT location_id FROM road_points WHERE location_id IS NOT NULL)
GROUP BY location_id
