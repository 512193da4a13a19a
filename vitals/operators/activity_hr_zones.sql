-- Seconds per heart-rate zone of each activity's latest usable upload.
WITH ok AS (
  SELECT u.* FROM activity_uploads u
  WHERE upload_id NOT IN (SELECT upload_id FROM @quarantine_uploads@)
), latest AS (
  SELECT CAST(trim(json_extract_string(payload, '$.activityId')) AS BIGINT) AS activity_id,
         arg_max(payload, (received_at, upload_id)) AS payload
  FROM ok GROUP BY 1
), z AS (
  SELECT activity_id, CAST(trim(json_extract_string(payload, '$.ownerId')) AS BIGINT) AS athlete_id, zone,
         TRY_CAST(json_extract_string(payload, '$.hrTimeInZone_' || zone) AS DOUBLE) AS seconds
  FROM latest, (SELECT unnest([1, 2, 3, 4, 5]) AS zone)
)
SELECT activity_id, athlete_id, CAST(zone AS INTEGER) AS zone, seconds FROM z WHERE seconds IS NOT NULL
