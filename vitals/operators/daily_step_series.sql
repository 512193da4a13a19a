-- Gap-free daily steps from {range_start} to {range_end} for athletes with a summary in the range.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, date ORDER BY synced_at DESC) AS rn FROM daily_summary
  ) WHERE rn = 1
), inside AS (
  SELECT athlete_id, date, steps, step_goal FROM latest WHERE date BETWEEN DATE '{range_start}' AND DATE '{range_end}'
), spine AS (
  SELECT a.athlete_id, CAST(d.date AS DATE) AS date
  FROM (SELECT DISTINCT athlete_id FROM inside) a,
       (SELECT unnest(generate_series(DATE '{range_start}', DATE '{range_end}', INTERVAL 1 DAY)) AS date) d
)
SELECT s.athlete_id, s.date, i.steps, i.step_goal
FROM spine s LEFT JOIN inside i ON s.athlete_id = i.athlete_id AND s.date = i.date
