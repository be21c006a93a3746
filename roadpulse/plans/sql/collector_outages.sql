-- Consecutive cycles of a collector more than five minutes apart.
WITH c AS (
  SELECT collector_id, cycle_seq, min(poll_ts AT TIME ZONE 'UTC') AS t
  FROM flow_responses WHERE poll_ts IS NOT NULL GROUP BY ALL
), s AS (
  SELECT collector_id, cycle_seq, t, lag(t) OVER w AS pt, lag(cycle_seq) OVER w AS ps
  FROM c WINDOW w AS (PARTITION BY collector_id ORDER BY t, cycle_seq)
)
SELECT collector_id, pt AS outage_start, t AS outage_end, (epoch_us(t) - epoch_us(pt)) / 6e7 AS outage_min,
       cycle_seq - ps - 1 AS missed_cycles
FROM s WHERE pt IS NOT NULL AND epoch_us(t) - epoch_us(pt) > 300000000
