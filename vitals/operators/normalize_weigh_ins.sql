-- Weigh-ins per athlete and id from the latest received bundle holding them, ids, times and kilograms resolved.
WITH b AS (
  SELECT bundle_id, athlete_id, received_at, j AS bundle
  FROM (SELECT *, CASE WHEN json_valid(bundle) THEN bundle END AS j FROM daily_bundles)
  WHERE json_type(j) = 'OBJECT'
), k AS (
  SELECT bundle_id, athlete_id, received_at, bundle, unnest(json_keys(bundle)) AS key FROM b
), e AS (
  SELECT bundle_id, athlete_id, received_at, TRY_CAST(substr(key, 11) AS DATE) AS key_date,
         json_extract(bundle, '$."' || key || '"') AS payload
  FROM k WHERE regexp_matches(key, '^body_comp_\d{{4}}-\d{{2}}-\d{{2}}$') AND TRY_CAST(substr(key, 11) AS DATE) IS NOT NULL
), w AS (
  SELECT bundle_id, athlete_id, received_at, key_date, pos, json_extract(payload, '$.dateWeightList[' || pos || ']') AS w
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(payload, '$.dateWeightList'), 0) AS BIGINT))) AS pos FROM e)
), f AS (
  SELECT *,
    coalesce(
      CASE WHEN trim(json_extract_string(w, '$.samplePk')) NOT IN ('', '0') THEN json_extract_string(w, '$.samplePk') END,
      CASE WHEN trim(json_extract_string(w, '$.id')) NOT IN ('', '0') THEN json_extract_string(w, '$.id') END,
      CASE WHEN trim(json_extract_string(w, '$.weightPk')) NOT IN ('', '0') THEN json_extract_string(w, '$.weightPk') END,
      CASE WHEN trim(json_extract_string(w, '$.pk')) NOT IN ('', '0') THEN json_extract_string(w, '$.pk') END,
      CASE WHEN trim(json_extract_string(w, '$.weightId')) NOT IN ('', '0') THEN json_extract_string(w, '$.weightId') END,
      CASE WHEN trim(json_extract_string(w, '$.uuid')) NOT IN ('', '0') THEN json_extract_string(w, '$.uuid') END) AS sample_id,
    trim(coalesce(
      CASE WHEN trim(json_extract_string(w, '$.timestampGMT')) NOT IN ('', '0') THEN json_extract_string(w, '$.timestampGMT') END,
      CASE WHEN trim(json_extract_string(w, '$.timestamp')) NOT IN ('', '0') THEN json_extract_string(w, '$.timestamp') END,
      CASE WHEN trim(json_extract_string(w, '$.date')) NOT IN ('', '0') THEN json_extract_string(w, '$.date') END)) AS t,
    coalesce(TRY_CAST(json_extract_string(w, '$.weight') AS DOUBLE), TRY_CAST(json_extract_string(w, '$.weightValue') AS DOUBLE)) AS raw_weight
  FROM w
), best AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, sample_id ORDER BY received_at DESC, bundle_id DESC, key_date DESC, pos DESC) AS rn
  FROM f WHERE sample_id IS NOT NULL
)
SELECT athlete_id, sample_id,
  coalesce(TRY_CAST(json_extract_string(w, '$.calendarDate') AS DATE), key_date) AS date,
  CASE WHEN regexp_matches(t, '^-?\d+$') THEN epoch_ms(CAST(t AS BIGINT)) ELSE TRY_CAST(t AS TIMESTAMP) END AS measured_at,
  CASE WHEN raw_weight > 1000 THEN sign(raw_weight / 1000) * floor(abs(raw_weight / 1000) * 10 + 0.5 + 1e-9) / 10 + 0.0 ELSE raw_weight END AS weight,
  coalesce(json_extract_string(w, '$.unitKey'), 'kg') AS unit,
  TRY_CAST(json_extract_string(w, '$.bmi') AS DOUBLE) AS bmi,
  TRY_CAST(json_extract_string(w, '$.bodyFat') AS DOUBLE) AS body_fat,
  TRY_CAST(json_extract_string(w, '$.bodyWater') AS DOUBLE) AS body_water,
  TRY_CAST(json_extract_string(w, '$.boneMass') AS DOUBLE) AS bone_mass_g,
  TRY_CAST(json_extract_string(w, '$.muscleMass') AS DOUBLE) AS muscle_mass_g
FROM best WHERE rn = 1
