-- Good, bad or neutral trend per athlete, metric and dashboard comparison at {as_of_date}.
WITH d AS (SELECT * FROM @kpi_dashboard@), c AS (
  SELECT athlete_id, metric, 'avg_6w' AS comparison, pct_diff_avg_6w AS pct_diff FROM d
  UNION ALL SELECT athlete_id, metric, '7d_vs_6w', pct_diff_7d_vs_6w FROM d
  UNION ALL SELECT athlete_id, metric, 'latest_vs_6w', pct_diff_latest_vs_6w FROM d
)
SELECT athlete_id, metric, comparison, pct_diff,
  CASE WHEN pct_diff IS NULL OR pct_diff = 0 THEN 'neutral'
       WHEN regexp_matches(metric, 'Stress|Fat|Age|Weight|Rate') = (pct_diff < 0) THEN 'good' ELSE 'bad' END AS status,
  CASE WHEN pct_diff > 0 THEN 'up' WHEN pct_diff < 0 THEN 'down' END AS direction,
  CASE WHEN pct_diff IS NULL OR pct_diff = 0 THEN '- 0%'
       ELSE (CASE WHEN pct_diff > 0 THEN '▲ ' ELSE '▼ ' END) ||
            regexp_replace(regexp_replace(printf('%.2f', pct_diff), '0+$', ''), '\.$', '') || '%' END AS label,
  CASE WHEN metric = 'Resting Heart Rate' THEN 'Resting HR' ELSE metric END AS display_metric
FROM c
