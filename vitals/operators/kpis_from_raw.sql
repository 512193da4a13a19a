-- Health KPIs at {as_of_date} over the daily table assembled from the raw daily sources.
WITH daily_stats AS (SELECT * FROM @build_daily_stats@)
SELECT * FROM @health_kpis@
