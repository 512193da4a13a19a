-- Dashboard comparisons per athlete and metric at {as_of_date}: six weeks against the six before,
-- the last seven days against six weeks, the latest reading against six weeks (half-up, 2 decimals).
WITH framed AS (
  SELECT athlete_id, date, date >= DATE '{as_of_date}' - INTERVAL 41 DAY AS is_current,
         date >= DATE '{as_of_date}' - INTERVAL 6 DAY AS is_recent,
         CAST(vo2_max AS DOUBLE) AS m0, CAST(body_fat AS DOUBLE) AS m1,
         CAST(resting_heart_rate AS DOUBLE) AS m2, CAST(youth_bonus AS DOUBLE) AS m3,
         CAST(average_stress AS DOUBLE) AS m4, CAST(sleep_score AS DOUBLE) AS m5
  FROM daily_stats
  WHERE date BETWEEN DATE '{as_of_date}' - INTERVAL 83 DAY AND DATE '{as_of_date}'
), long AS (
  SELECT athlete_id, date, is_current, is_recent, 'VO2 Max' AS metric, m0 AS value FROM framed
  UNION ALL SELECT athlete_id, date, is_current, is_recent, 'Body Fat %', m1 FROM framed
  UNION ALL SELECT athlete_id, date, is_current, is_recent, 'Resting Heart Rate', m2 FROM framed
  UNION ALL SELECT athlete_id, date, is_current, is_recent, 'Youth Bonus', m3 FROM framed
  UNION ALL SELECT athlete_id, date, is_current, is_recent, 'Stress', m4 FROM framed
  UNION ALL SELECT athlete_id, date, is_current, is_recent, 'Sleep Score', m5 FROM framed
), agg AS (
  SELECT athlete_id, metric,
         avg(value) FILTER (WHERE is_current) AS cur_avg,
         avg(value) FILTER (WHERE NOT is_current) AS prev_avg,
         avg(value) FILTER (WHERE is_recent) AS avg_7d,
         max(date) FILTER (WHERE is_current AND value IS NOT NULL) AS latest_date
  FROM long
  GROUP BY athlete_id, metric
  HAVING count(*) FILTER (WHERE is_current) > 0
), latest AS (
  SELECT l.athlete_id, l.metric, max(l.value) AS latest_val
  FROM long l JOIN agg a ON l.athlete_id = a.athlete_id AND l.metric = a.metric AND l.date = a.latest_date
  WHERE l.is_current AND l.value IS NOT NULL
  GROUP BY l.athlete_id, l.metric
), p AS (
  SELECT a.athlete_id, a.metric, a.latest_date, a.cur_avg, a.avg_7d, t.latest_val,
         (a.cur_avg - a.prev_avg) / nullif(a.prev_avg, 0) * 100 AS d_avg,
         (a.avg_7d - a.cur_avg) / nullif(a.cur_avg, 0) * 100 AS d_7d,
         (t.latest_val - a.cur_avg) / nullif(a.cur_avg, 0) * 100 AS d_latest
  FROM agg a LEFT JOIN latest t ON a.athlete_id = t.athlete_id AND a.metric = t.metric
)
SELECT athlete_id, metric, latest_date,
  sign(cur_avg) * floor(abs(cur_avg) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS current_6w_avg,
  sign(d_avg) * floor(abs(d_avg) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS pct_diff_avg_6w,
  sign(avg_7d) * floor(abs(avg_7d) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS avg_7d,
  sign(d_7d) * floor(abs(d_7d) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS pct_diff_7d_vs_6w,
  sign(latest_val) * floor(abs(latest_val) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS latest_val,
  sign(d_latest) * floor(abs(d_latest) * 100 + 0.5 + 1e-9) / 100 + 0.0 AS pct_diff_latest_vs_6w
FROM p
