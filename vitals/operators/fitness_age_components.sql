-- Fitness-age components per athlete and day from the latest received bundle holding that day.
WITH b AS (
  SELECT bundle_id, athlete_id, received_at, j AS bundle
  FROM (SELECT *, CASE WHEN json_valid(bundle) THEN bundle END AS j FROM daily_bundles)
  WHERE json_type(j) = 'OBJECT'
), k AS (
  SELECT bundle_id, athlete_id, received_at, bundle, unnest(json_keys(bundle)) AS key FROM b
), e AS (
  SELECT athlete_id, TRY_CAST(substr(key, 13) AS DATE) AS date,
         arg_max(json_extract(bundle, '$."' || key || '"'), (received_at, bundle_id)) AS payload
  FROM k WHERE regexp_matches(key, '^fitness_age_\d{{4}}-\d{{2}}-\d{{2}}$') AND TRY_CAST(substr(key, 13) AS DATE) IS NOT NULL
  GROUP BY 1, 2
), c AS (
  SELECT athlete_id, date, payload, unnest(json_keys(json_extract(payload, '$.components'))) AS component
  FROM e WHERE json_type(json_extract(payload, '$.components')) = 'OBJECT'
), v AS (
  SELECT athlete_id, date, component, json_extract(payload, '$.components."' || component || '"') AS x FROM c
)
SELECT athlete_id, date, component,
  TRY_CAST(json_extract_string(x, '$.value') AS DOUBLE) AS value,
  TRY_CAST(json_extract_string(x, '$.targetValue') AS DOUBLE) AS target_value,
  TRY_CAST(json_extract_string(x, '$.improvementValue') AS DOUBLE) AS improvement_value,
  TRY_CAST(json_extract_string(x, '$.potentialAge') AS DOUBLE) AS potential_age,
  TRY_CAST(json_extract_string(x, '$.priority') AS INTEGER) AS priority,
  TRY_CAST(json_extract_string(x, '$.stale') AS BOOLEAN) AS stale,
  TRY_CAST(json_extract_string(x, '$.lastMeasurementDate') AS DATE) AS last_measurement_date
FROM v
