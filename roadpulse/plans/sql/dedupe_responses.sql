-- Every landed message once, all columns as stored.
SELECT DISTINCT msg_id, location_id, poll_ts AT TIME ZONE 'UTC' AS poll_ts, status_code, body, collector_id,
       cycle_seq, landed_ts AT TIME ZONE 'UTC' AS landed_ts
FROM flow_responses
