-- Sleep hours, heart rate and stress per athlete and day from the latest sync.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, date ORDER BY synced_at DESC) AS rn FROM daily_summary
  ) WHERE rn = 1
)
SELECT athlete_id, date,
  CASE WHEN sleep_s IS NULL OR sleep_s = 0 THEN 0.0
       ELSE sign(sleep_s / 3600.0) * floor(abs(sleep_s / 3600.0) * 10 + 0.5 + 1e-9) / 10 + 0.0 END AS sleep_hours,
  CASE WHEN deep_sleep_s IS NULL OR deep_sleep_s = 0 THEN 0.0
       ELSE sign(deep_sleep_s / 3600.0) * floor(abs(deep_sleep_s / 3600.0) * 10 + 0.5 + 1e-9) / 10 + 0.0 END AS deep_sleep_hours,
  resting_heart_rate, max_heart_rate, average_stress, max_stress
FROM latest
