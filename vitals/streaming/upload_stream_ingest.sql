-- The activities table an upload stream ends with: per new athlete and start time the earliest usable upload,
-- an id claimed twice going to the earlier upload, after the stored activities.
WITH p AS (SELECT * FROM @_parsed_uploads@), fresh AS (
  SELECT * FROM p
  WHERE NOT EXISTS (SELECT 1 FROM activities a WHERE a.athlete_id = p.athlete_id AND a.start_time = p.start_time)
    AND NOT EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = p.activity_id)
), first_per_identity AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, start_time ORDER BY received_at, upload_id) AS rn FROM fresh
  ) WHERE rn = 1
), first_per_id AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY received_at, upload_id) AS rn FROM first_per_identity
  ) WHERE rn = 1
)
SELECT *, false AS added FROM activities
UNION ALL
SELECT activity_id, athlete_id, start_time, activity_name, activity_type, duration_min, vigorous_minutes, moderate_minutes,
       duration_s, distance_m, calories, average_hr, device_id, true AS added FROM first_per_id
