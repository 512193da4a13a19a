-- Health KPIs per athlete and metric at {as_of_date}: the 42 days ending then against the 42 before.
-- R2(x) below is written out as sign(x) * floor(abs(x) * 100 + 0.5 + 1e-9) / 100 + 0.0 (half away from zero).
WITH framed AS (
  SELECT athlete_id, date, date >= DATE '{as_of_date}' - INTERVAL 41 DAY AS is_current,
         CAST(vo2_max AS DOUBLE) AS m0, CAST(body_fat AS DOUBLE) AS m1,
         CAST(resting_heart_rate AS DOUBLE) AS m2, CAST(youth_bonus AS DOUBLE) AS m3,
         CAST(average_stress AS DOUBLE) AS m4, CAST(sleep_score AS DOUBLE) AS m5
  FROM daily_stats
  WHERE date BETWEEN DATE '{as_of_date}' - INTERVAL 83 DAY AND DATE '{as_of_date}'
), long AS (
  SELECT athlete_id, date, is_current, 'VO2 Max' AS metric, m0 AS value FROM framed
  UNION ALL SELECT athlete_id, date, is_current, 'Body Fat %', m1 FROM framed
  UNION ALL SELECT athlete_id, date, is_current, 'Resting Heart Rate', m2 FROM framed
  UNION ALL SELECT athlete_id, date, is_current, 'Youth Bonus', m3 FROM framed
  UNION ALL SELECT athlete_id, date, is_current, 'Stress', m4 FROM framed
  UNION ALL SELECT athlete_id, date, is_current, 'Sleep Score', m5 FROM framed
), agg AS (
  SELECT athlete_id, metric,
         count(*) FILTER (WHERE NOT is_current) AS prev_rows,
         avg(value) FILTER (WHERE is_current) AS cur_avg,
         avg(value) FILTER (WHERE NOT is_current) AS prev_avg,
         min(value) FILTER (WHERE is_current) AS cur_min,
         min(value) FILTER (WHERE NOT is_current) AS prev_min,
         max(value) FILTER (WHERE is_current) AS cur_max,
         max(value) FILTER (WHERE NOT is_current) AS prev_max,
         max(date) FILTER (WHERE is_current AND value IS NOT NULL) AS latest_date,
         count(value) FILTER (WHERE is_current) AS cur_count,
         count(value) FILTER (WHERE NOT is_current) AS prev_count
  FROM long
  GROUP BY athlete_id, metric
  HAVING count(*) FILTER (WHERE is_current) > 0
), latest AS (
  SELECT l.athlete_id, l.metric, max(l.value) AS latest_value
  FROM long l JOIN agg a ON l.athlete_id = a.athlete_id AND l.metric = a.metric AND l.date = a.latest_date
  WHERE l.is_current AND l.value IS NOT NULL
  GROUP BY l.athlete_id, l.metric
), prepared AS (
  SELECT a.*, t.latest_value,
         CASE WHEN a.prev_rows > 0 THEN a.prev_count END AS prev_count_or_null
  FROM agg a LEFT JOIN latest t ON a.athlete_id = t.athlete_id AND a.metric = t.metric
)
SELECT athlete_id, metric,
  sign(cur_avg) * floor(abs(cur_avg) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS current_avg,
  sign(prev_avg) * floor(abs(prev_avg) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS previous_avg,
  sign((cur_avg - prev_avg) / nullif(prev_avg, 0) * 100) * floor(abs((cur_avg - prev_avg) / nullif(prev_avg, 0) * 100) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS pct_diff_avg,
  sign(cur_min) * floor(abs(cur_min) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS current_min,
  sign(prev_min) * floor(abs(prev_min) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS previous_min,
  sign((cur_min - prev_min) / nullif(prev_min, 0) * 100) * floor(abs((cur_min - prev_min) / nullif(prev_min, 0) * 100) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS pct_diff_min,
  sign(cur_max) * floor(abs(cur_max) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS current_max,
  sign(prev_max) * floor(abs(prev_max) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS previous_max,
  sign((cur_max - prev_max) / nullif(prev_max, 0) * 100) * floor(abs((cur_max - prev_max) / nullif(prev_max, 0) * 100) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS pct_diff_max,
  latest_date AS current_latest_date,
  sign(latest_value) * floor(abs(latest_value) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS current_latest,
  CAST(cur_count AS BIGINT) AS current_record_count,
  sign(cur_count / 42.0 * 100) * floor(abs(cur_count / 42.0 * 100) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS current_record_pct,
  CAST(prev_count_or_null AS BIGINT) AS previous_record_count,
  sign(prev_count_or_null / 42.0 * 100) * floor(abs(prev_count_or_null / 42.0 * 100) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS previous_record_pct
FROM prepared
