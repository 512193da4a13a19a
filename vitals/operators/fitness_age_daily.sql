-- Fitness ages per athlete and day from the latest received bundle holding that day.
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
), v AS (
  SELECT athlete_id, date,
    TRY_CAST(json_extract_string(payload, '$.chronologicalAge') AS DOUBLE) AS chronological_age,
    TRY_CAST(json_extract_string(payload, '$.fitnessAge') AS DOUBLE) AS fitness_age,
    TRY_CAST(json_extract_string(payload, '$.achievableFitnessAge') AS DOUBLE) AS achievable_fitness_age,
    TRY_CAST(json_extract_string(payload, '$.previousFitnessAge') AS DOUBLE) AS previous_fitness_age
  FROM e
)
SELECT *, chronological_age - fitness_age AS youth_bonus FROM v
