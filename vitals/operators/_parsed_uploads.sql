-- Every usable upload parsed to activity columns, one row per upload (a shared part of other statements).
WITH ok AS (
  SELECT u.* FROM activity_uploads u WHERE upload_id NOT IN (SELECT upload_id FROM @quarantine_uploads@)
), w AS (
  SELECT upload_id, received_at, payload,
         TRY_CAST(json_extract_string(payload, '$.vigorousIntensityMinutes') AS DOUBLE) AS vig,
         TRY_CAST(json_extract_string(payload, '$.moderateIntensityMinutes') AS DOUBLE) AS moderate,
         TRY_CAST(json_extract_string(payload, '$.duration') AS DOUBLE) AS duration
  FROM ok
)
SELECT upload_id, received_at,
  CAST(trim(json_extract_string(payload, '$.activityId')) AS BIGINT) AS activity_id,
  CAST(trim(json_extract_string(payload, '$.ownerId')) AS BIGINT) AS athlete_id,
  CAST(replace(json_extract_string(payload, '$.startTimeLocal'), 'T', ' ') AS TIMESTAMP) AS start_time,
  json_extract_string(payload, '$.activityName') AS activity_name,
  json_extract_string(payload, '$.activityType.typeKey') AS activity_type,
  duration / 60.0 AS duration_min,
  CASE WHEN vig = round(vig) THEN TRY_CAST(vig AS BIGINT) END AS vigorous_minutes,
  CASE WHEN moderate = round(moderate) THEN TRY_CAST(moderate AS BIGINT) END AS moderate_minutes,
  duration AS duration_s,
  TRY_CAST(json_extract_string(payload, '$.distance') AS DOUBLE) AS distance_m,
  TRY_CAST(json_extract_string(payload, '$.calories') AS DOUBLE) AS calories,
  coalesce(TRY_CAST(json_extract_string(payload, '$.averageHR') AS DOUBLE), TRY_CAST(json_extract_string(payload, '$.avgHR') AS DOUBLE)) AS average_hr,
  TRY_CAST(json_extract_string(payload, '$.deviceId') AS BIGINT) AS device_id
FROM w
