-- Weekly steps, stress and activity minutes per athlete over the 52 Monday weeks ending at {as_of_date}.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, date ORDER BY synced_at DESC) AS rn FROM daily_summary
  ) WHERE rn = 1
), bounds AS (
  SELECT CAST(date_trunc('week', DATE '{as_of_date}') AS DATE) - INTERVAL 357 DAY AS first_day
), d AS (
  SELECT athlete_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days,
         CAST(sum(steps) AS BIGINT) AS total_steps, avg(average_stress) AS avg_stress
  FROM latest, bounds WHERE date BETWEEN first_day AND DATE '{as_of_date}'
  GROUP BY ALL
), a AS (
  SELECT athlete_id, CAST(date_trunc('week', CAST(start_time AS DATE)) AS DATE) AS week_start, count(*) AS activities,
         CAST(sum(coalesce(moderate_minutes, 0)) AS BIGINT) AS moderate_minutes,
         CAST(sum(coalesce(vigorous_minutes, 0)) AS BIGINT) AS vigorous_minutes
  FROM activities, bounds WHERE CAST(start_time AS DATE) BETWEEN first_day AND DATE '{as_of_date}'
  GROUP BY ALL
)
SELECT coalesce(d.athlete_id, a.athlete_id) AS athlete_id, coalesce(d.week_start, a.week_start) AS week_start,
       CAST(coalesce(d.days, 0) AS BIGINT) AS days, d.total_steps, d.avg_stress,
       CAST(coalesce(a.activities, 0) AS BIGINT) AS activities,
       CAST(coalesce(a.moderate_minutes, 0) AS BIGINT) AS moderate_minutes,
       CAST(coalesce(a.vigorous_minutes, 0) AS BIGINT) AS vigorous_minutes
FROM d FULL JOIN a ON d.athlete_id = a.athlete_id AND d.week_start = a.week_start
