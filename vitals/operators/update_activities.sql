-- Activities after the last valid rename and the last valid type change of their owner.
WITH e AS (
  SELECT DISTINCT ON (edit_id) * FROM activity_edits ORDER BY edit_id
), ok AS (
  SELECT e.* FROM e JOIN activities a ON a.activity_id = e.activity_id AND a.athlete_id = e.athlete_id
), names AS (
  SELECT activity_id, arg_max(trim(new_name), (requested_at, edit_id)) AS new_name FROM ok
  WHERE action = 'rename' AND trim(new_name) <> '' GROUP BY activity_id
), types AS (
  SELECT ok.activity_id, arg_max(t.type_key, (ok.requested_at, ok.edit_id)) AS new_type FROM ok
  JOIN activity_types t ON t.type_key = lower(trim(ok.new_type_key))
  WHERE ok.action = 'retype' GROUP BY ok.activity_id
)
SELECT a.activity_id, a.athlete_id, a.start_time, coalesce(n.new_name, a.activity_name) AS activity_name,
       coalesce(t.new_type, a.activity_type) AS activity_type, a.duration_min, a.vigorous_minutes, a.moderate_minutes,
       a.duration_s, a.distance_m, a.calories, a.average_hr, a.device_id
FROM activities a LEFT JOIN names n ON n.activity_id = a.activity_id LEFT JOIN types t ON t.activity_id = a.activity_id
