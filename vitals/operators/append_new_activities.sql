-- Activities plus the uploaded activities whose athlete and start time (and id) are not stored yet.
WITH flat AS (SELECT * FROM @flatten_activities@), ok AS (
  SELECT CAST(trim(json_extract_string(payload, '$.activityId')) AS BIGINT) AS activity_id, min(received_at) AS first_seen
  FROM activity_uploads WHERE upload_id NOT IN (SELECT upload_id FROM @quarantine_uploads@) GROUP BY 1
), fresh AS (
  SELECT f.*, ok.first_seen FROM flat f JOIN ok ON ok.activity_id = f.activity_id
  WHERE NOT EXISTS (SELECT 1 FROM activities a WHERE a.athlete_id = f.athlete_id AND a.start_time = f.start_time)
    AND NOT EXISTS (SELECT 1 FROM activities a WHERE a.activity_id = f.activity_id)
), kept AS (
  SELECT * EXCLUDE (rn, first_seen) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, start_time ORDER BY first_seen, activity_id) AS rn FROM fresh
  ) WHERE rn = 1
)
SELECT *, false AS added FROM activities
UNION ALL
SELECT activity_id, athlete_id, start_time, activity_name, activity_type, duration_min, vigorous_minutes, moderate_minutes,
       duration_s, distance_m, calories, average_hr, device_id, true AS added FROM kept
