-- Cycles, intervals between consecutive cycle numbers and missing cycles per collector.
WITH c AS (
  SELECT collector_id, cycle_seq, min(poll_ts AT TIME ZONE 'UTC') AS t
  FROM flow_responses WHERE poll_ts IS NOT NULL GROUP BY ALL
), iv AS (
  SELECT a.collector_id, (epoch_us(b.t) - epoch_us(a.t)) / 1e6 AS s
  FROM c a JOIN c b ON a.collector_id = b.collector_id AND b.cycle_seq = a.cycle_seq + 1
), ivs AS (
  SELECT collector_id, avg(s) AS mean_interval_s, max(s) AS max_interval_s FROM iv GROUP BY collector_id
)
SELECT c.collector_id, count(*) AS cycles, any_value(ivs.mean_interval_s) AS mean_interval_s,
       any_value(ivs.max_interval_s) AS max_interval_s,
       max(c.cycle_seq) - min(c.cycle_seq) + 1 - count(*) AS missing_cycles
FROM c LEFT JOIN ivs USING (collector_id) GROUP BY c.collector_id
