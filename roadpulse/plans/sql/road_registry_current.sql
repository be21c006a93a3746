-- The registry after applying each point's last change (insert/update sets, delete removes).
WITH ch AS (
  SELECT DISTINCT change_id, location_id, changed_ts, lower(trim(op)) AS op, name, lat, lon, district
  FROM point_changes
), ok AS (SELECT * FROM ch WHERE op IN ('insert', 'update', 'delete')),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY changed_ts DESC, change_id DESC) AS rn
                 FROM ok) WHERE rn = 1
), ids AS (SELECT location_id FROM road_points UNION SELECT location_id FROM last)
SELECT i.location_id,
       CASE WHEN l.location_id IS NULL THEN p.name ELSE l.name END AS name,
       CASE WHEN l.location_id IS NULL THEN p.lat ELSE l.lat END AS lat,
       CASE WHEN l.location_id IS NULL THEN p.lon ELSE l.lon END AS lon,
       CASE WHEN l.location_id IS NULL THEN p.district ELSE l.district END AS district,
       p.frc, p.segment_m,
       CASE WHEN l.location_id IS NULL THEN p.installed_ts ELSE l.changed_ts END AT TIME ZONE 'UTC' AS updated_ts
FROM ids i LEFT JOIN road_points p USING (location_id) LEFT JOIN last l USING (location_id)
WHERE (l.location_id IS NULL AND p.location_id IS NOT NULL) OR l.op IN ('insert', 'update')
