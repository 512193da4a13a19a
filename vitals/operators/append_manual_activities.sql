-- Requested manual activities with defaults for missing fields.
WITH c AS (SELECT DISTINCT ON (edit_id) * FROM activity_edits WHERE action = 'create' ORDER BY edit_id)
SELECT edit_id, athlete_id,
  CASE WHEN regexp_matches(trim(start_local), '^\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?$')
       THEN TRY_CAST(replace(trim(start_local), 'T', ' ') AS TIMESTAMP) END AS start_time,
  coalesce(nullif(trim(new_name), ''), 'Manual Activity') AS activity_name,
  coalesce(nullif(trim(new_type_key), ''), 'running') AS activity_type,
  coalesce(duration_min, 60.0) AS duration_min,
  coalesce(duration_min, 60.0) * 60.0 AS duration_s,
  coalesce(distance_km * 1000.0, 5000.0) AS distance_m,
  coalesce(nullif(trim(time_zone), ''), 'UTC') AS time_zone
FROM c
