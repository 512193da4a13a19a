-- Range checks per athlete and blood-pressure entry, from the latest fetch, blanks defaulted.
WITH s AS (
  SELECT fetch_id, athlete_id, fetched_at, unnest(measurementSummaries) AS s FROM bp_payloads
), m AS (
  SELECT fetch_id, athlete_id, fetched_at, unnest(s.measurements) AS m FROM s
), best AS (
  SELECT athlete_id, m.version AS entry_id, coalesce(m.systolic, 120) AS systolic, coalesce(m.diastolic, 80) AS diastolic,
         coalesce(m.pulse, 60) AS pulse,
         row_number() OVER (PARTITION BY athlete_id, m.version ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM m WHERE m.version IS NOT NULL AND m.version <> 0
)
SELECT athlete_id, entry_id, CAST(systolic AS INTEGER) AS systolic, CAST(diastolic AS INTEGER) AS diastolic,
       CAST(pulse AS INTEGER) AS pulse,
  CASE WHEN systolic NOT BETWEEN 50 AND 300 THEN 'systolic'
       WHEN diastolic NOT BETWEEN 30 AND 200 THEN 'diastolic'
       WHEN pulse NOT BETWEEN 30 AND 250 THEN 'pulse' END AS reject_reason
FROM best WHERE rn = 1
