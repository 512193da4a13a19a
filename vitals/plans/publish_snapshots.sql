-- One published document per athlete and view, with its element count and the run's update time.
SELECT athlete_id, 'health_kpis' AS view_name, CAST(count(*) AS INTEGER) AS row_count,
       TIMESTAMP '{updated_at}' AS updated_at FROM @health_kpis@ GROUP BY athlete_id
UNION ALL
SELECT athlete_id, 'week_progress', CAST(count(*) AS INTEGER), TIMESTAMP '{updated_at}' FROM @week_progress@ GROUP BY athlete_id
UNION ALL
SELECT athlete_id, 'week_history', CAST(count(*) AS INTEGER), TIMESTAMP '{updated_at}' FROM @week_history@ GROUP BY athlete_id
