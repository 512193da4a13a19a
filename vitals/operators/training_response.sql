-- Readings by the intensity minutes of the day before, per athlete and metric, up to {as_of_date}.
WITH loads AS (
  SELECT athlete_id, CAST(start_time AS DATE) AS day, sum(coalesce(moderate_minutes, 0) + coalesce(vigorous_minutes, 0)) AS load
  FROM activities GROUP BY athlete_id, day
), pairs AS (
  SELECT r.athlete_id, metric, value, CAST(coalesce(load, 0) AS DOUBLE) AS load
  FROM @_daily_readings@ r LEFT JOIN loads l ON l.athlete_id = r.athlete_id AND l.day = r.date - 1
)
SELECT athlete_id, metric, count(*) AS days, avg(value) FILTER (load = 0) AS avg_after_rest, avg(value) FILTER (load > 0) AS avg_after_training,
  CASE WHEN count(*) >= 14 AND min(load) < max(load) AND min(value) < max(value) THEN corr(load, value) END AS correlation
FROM pairs GROUP BY athlete_id, metric
