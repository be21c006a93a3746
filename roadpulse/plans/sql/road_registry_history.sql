-- Dated versions of each road point: the snapshot, then one per insert or update.
WITH ch AS (
  SELECT DISTINCT change_id, location_id, changed_ts AT TIME ZONE 'UTC' AS ts, lower(trim(op)) AS op,
         name, lat, lon, district
  FROM point_changes
), ev AS (
  SELECT location_id, 0 AS src, installed_ts AT TIME ZONE 'UTC' AS ts, CAST(NULL AS BIGINT) AS change_id,
         'snapshot' AS op, name, lat, lon, district
  FROM road_points
  UNION ALL
  SELECT location_id, 1, ts, change_id, op, name, lat, lon, district
  FROM ch WHERE op IN ('insert', 'update', 'delete')
), n AS (
  SELECT *, lead(ts) OVER (PARTITION BY location_id ORDER BY src, ts, change_id) AS valid_to FROM ev
), s AS (SELECT * FROM n WHERE op <> 'delete')
SELECT location_id, CAST(row_number() OVER (PARTITION BY location_id ORDER BY src, ts, change_id) AS INTEGER) AS version,
       name, lat, lon, district, ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM s
