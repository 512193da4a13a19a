-- Exercise sets of each activity's latest usable upload, in list order.
WITH ok AS (
  SELECT u.* FROM activity_uploads u
  WHERE upload_id NOT IN (SELECT upload_id FROM @quarantine_uploads@)
), latest AS (
  SELECT CAST(trim(json_extract_string(payload, '$.activityId')) AS BIGINT) AS activity_id,
         arg_max(payload, (received_at, upload_id)) AS payload
  FROM ok GROUP BY 1
), sets AS (
  SELECT activity_id, CAST(trim(json_extract_string(payload, '$.ownerId')) AS BIGINT) AS athlete_id, payload,
         unnest(range(CAST(coalesce(json_array_length(payload, '$.summarizedExerciseSets'), 0) AS BIGINT))) AS position
  FROM latest WHERE json_type(json_extract(payload, '$.summarizedExerciseSets')) = 'ARRAY'
), x AS (
  SELECT activity_id, athlete_id, position, json_extract(payload, '$.summarizedExerciseSets[' || position || ']') AS s FROM sets
)
SELECT activity_id, athlete_id, CAST(position AS INTEGER) AS position,
  json_extract_string(s, '$.category') AS category,
  TRY_CAST(json_extract_string(s, '$.reps') AS INTEGER) AS reps,
  TRY_CAST(json_extract_string(s, '$.sets') AS INTEGER) AS sets,
  TRY_CAST(json_extract_string(s, '$.volume') AS DOUBLE) AS volume,
  TRY_CAST(json_extract_string(s, '$.duration') AS DOUBLE) AS duration_ms,
  TRY_CAST(json_extract_string(s, '$.maxWeight') AS DOUBLE) AS max_weight_g
FROM x
