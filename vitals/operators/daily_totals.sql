-- The report's daily activity totals from the latest sync per day.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, date ORDER BY synced_at DESC) AS rn FROM daily_summary
  ) WHERE rn = 1
)
SELECT athlete_id, date, CAST(coalesce(steps, 0) AS BIGINT) AS steps,
       coalesce(calories, 0.0) AS calories, coalesce(active_calories, 0.0) AS active_calories,
       CASE WHEN distance_m IS NULL OR distance_m = 0 THEN 0.0
            ELSE sign(distance_m / 1000) * floor(abs(distance_m / 1000) * 100 + 0.5 + 1e-9) / 100 + 0.0 END AS distance_km
FROM latest
