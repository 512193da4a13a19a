-- The largest finite reading per athlete, metric and date up to {as_of_date} (a shared part of other statements).
SELECT athlete_id, metric, date, max(value) AS value FROM (
  SELECT athlete_id, date,
    unnest(['VO2 Max', 'Body Fat %', 'Resting Heart Rate', 'Youth Bonus', 'Stress', 'Sleep Score']) AS metric,
    unnest([vo2_max, body_fat, CAST(resting_heart_rate AS DOUBLE), youth_bonus, CAST(average_stress AS DOUBLE), CAST(sleep_score AS DOUBLE)]) AS value
  FROM daily_stats WHERE date <= DATE '{as_of_date}'
) WHERE isfinite(value) GROUP BY athlete_id, metric, date
