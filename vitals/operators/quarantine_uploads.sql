-- Uploads that cannot become an activity, with the first failing reason.
WITH u AS (
  SELECT upload_id, received_at, j AS payload, coalesce(json_type(j) = 'OBJECT', false) AS is_object
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM activity_uploads)
), r AS (
  SELECT upload_id, received_at,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN NOT coalesce(regexp_matches(trim(json_extract_string(payload, '$.activityId')), '^-?\d+$'), false) THEN 'missing_id'
         WHEN NOT coalesce(regexp_matches(trim(json_extract_string(payload, '$.ownerId')), '^-?\d+$'), false) THEN 'missing_owner'
         WHEN NOT coalesce(regexp_matches(json_extract_string(payload, '$.startTimeLocal'), '^\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}$'), false)
              OR TRY_CAST(replace(json_extract_string(payload, '$.startTimeLocal'), 'T', ' ') AS TIMESTAMP) IS NULL THEN 'missing_start'
    END AS reason
  FROM u
)
SELECT upload_id, received_at, reason FROM r WHERE reason IS NOT NULL
