-- Gear links after the last applicable link or unlink per pair.
WITH e AS (
  SELECT DISTINCT ON (edit_id) * FROM activity_edits ORDER BY edit_id
), ok AS (
  SELECT e.* FROM e JOIN activities a ON a.activity_id = e.activity_id AND a.athlete_id = e.athlete_id
  WHERE e.action IN ('link_gear', 'unlink_gear') AND e.gear_id IS NOT NULL
), last AS (
  SELECT gear_id, activity_id, arg_max(action, (requested_at, edit_id)) AS action FROM ok GROUP BY gear_id, activity_id
)
SELECT DISTINCT gear_id, activity_id FROM (
  SELECT l.gear_id, l.activity_id FROM gear_links l
  WHERE NOT EXISTS (SELECT 1 FROM last x WHERE x.gear_id = l.gear_id AND x.activity_id = l.activity_id)
  UNION ALL
  SELECT gear_id, activity_id FROM last WHERE action = 'link_gear'
)
