-- Complete blood-pressure readings, one per athlete and entry from the latest fetch, with labels.
WITH s AS (
  SELECT fetch_id, athlete_id, fetched_at, unnest(measurementSummaries) AS s FROM bp_payloads
), m AS (
  SELECT fetch_id, athlete_id, fetched_at, s.startDate AS start_date, unnest(s.measurements) AS m FROM s
), r AS (
  SELECT fetch_id, athlete_id, fetched_at, m.version AS entry_id,
    CASE WHEN m.measurementTimestampLocal IS NOT NULL AND m.measurementTimestampLocal <> ''
         THEN TRY_CAST(split_part(m.measurementTimestampLocal, 'T', 1) AS DATE) ELSE start_date END AS date,
    CASE WHEN regexp_matches(m.measurementTimestampLocal, '^\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?$')
         THEN TRY_CAST(replace(m.measurementTimestampLocal, 'T', ' ') AS TIMESTAMP) END AS measured_at,
    m.systolic, m.diastolic, m.pulse, m.notes, m.measurementTimestampLocal AS local_text
  FROM m
), kept AS (
  SELECT * FROM r WHERE entry_id IS NOT NULL AND entry_id <> 0 AND systolic IS NOT NULL AND systolic <> 0
    AND diastolic IS NOT NULL AND diastolic <> 0 AND date IS NOT NULL
), best AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, entry_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM kept
)
SELECT athlete_id, entry_id, date, measured_at, systolic, diastolic, pulse, notes,
  concat_ws(' ', CAST(systolic AS VARCHAR) || '/' || CAST(diastolic AS VARCHAR),
            CASE WHEN pulse IS NOT NULL AND pulse <> 0 THEN 'pulse ' || CAST(pulse AS VARCHAR) END,
            CASE WHEN local_text IS NOT NULL AND local_text <> '' THEN 'at ' || local_text END,
            CASE WHEN notes IS NOT NULL AND notes <> '' THEN '(' || notes || ')' END) AS label
FROM best WHERE rn = 1
