-- The report's summary line per activity.
SELECT activity_id, athlete_id, coalesce(activity_name, 'Unknown Activity') AS name, coalesce(activity_type, 'Unknown') AS type,
  CAST(start_time AS DATE) AS date,
  CASE WHEN duration_s IS NULL OR duration_s = 0 THEN 0.0
       ELSE sign(duration_s / 60) * floor(abs(duration_s / 60) * 10 + 0.5 + 1e-9) / 10 + 0.0 END AS minutes,
  CASE WHEN distance_m IS NULL OR distance_m = 0 THEN 0.0
       ELSE sign(distance_m / 1000) * floor(abs(distance_m / 1000) * 100 + 0.5 + 1e-9) / 100 + 0.0 END AS km,
  coalesce(calories, 0.0) AS calories, coalesce(average_hr, 0.0) AS average_hr
FROM activities
