WITH e AS (SELECT DISTINCT * FROM activity_edits),
owned AS (
  SELECT e.*, a.activity_id IS NOT NULL AS owned,
    min(CASE WHEN action = 'delete' AND a.activity_id IS NOT NULL THEN (requested_at, edit_id) END) OVER (PARTITION BY e.activity_id, e.athlete_id) AS deleted
  FROM e LEFT JOIN (SELECT DISTINCT activity_id, athlete_id FROM activities) a USING (activity_id, athlete_id)),
judged AS (
  SELECT *, CASE
    WHEN action NOT IN ('rename', 'retype', 'delete', 'link_gear', 'unlink_gear', 'create') THEN 'unknown_action'
    WHEN action <> 'create' AND (NOT owned OR coalesce(deleted < (requested_at, edit_id), false)) THEN 'unknown_activity'
    WHEN action = 'rename' AND trim(coalesce(new_name, '')) = '' THEN 'no_name'
    WHEN action = 'retype' AND coalesce(lower(trim(new_type_key)) NOT IN (SELECT type_key FROM activity_types), true) THEN 'unknown_type'
    WHEN action IN ('link_gear', 'unlink_gear') AND gear_id IS NULL THEN 'no_gear'
    WHEN action = 'create' AND try_cast(trim(start_local) AS TIMESTAMP) IS NULL THEN 'no_start'
    ELSE 'applied' END AS outcome
  FROM owned)
SELECT edit_id, athlete_id, activity_id, action, outcome,
  outcome = 'applied' AND NOT EXISTS (
    SELECT 1 FROM judged l WHERE l.outcome = 'applied' AND l.activity_id = j.activity_id AND (l.requested_at, l.edit_id) > (j.requested_at, j.edit_id)
      AND (l.action = 'delete' OR (l.action = j.action AND l.action IN ('rename', 'retype')) OR (l.gear_id = j.gear_id AND l.action LIKE '%link_gear' AND j.action LIKE '%link_gear'))) AS in_force
FROM judged j
