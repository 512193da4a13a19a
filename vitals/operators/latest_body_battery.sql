-- The latest day up to {as_of_date} with a body-battery reading, per athlete.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, date ORDER BY synced_at DESC) AS rn FROM daily_summary
  ) WHERE rn = 1
), b AS (
  SELECT athlete_id, date, battery_charged, battery_drained,
         row_number() OVER (PARTITION BY athlete_id ORDER BY date DESC) AS rn
  FROM latest WHERE date <= DATE '{as_of_date}' AND (battery_charged IS NOT NULL OR battery_drained IS NOT NULL)
)
SELECT athlete_id, date, battery_charged, battery_drained FROM b WHERE rn = 1
