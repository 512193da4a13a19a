-- Per athlete, the first active gear item in list order, else the last item.
SELECT athlete_id, gear_id, coalesce(display_name, 'Unknown') AS display_name, status FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id
                               ORDER BY CASE WHEN status = 'active' THEN 0 ELSE 1 END,
                                        CASE WHEN status = 'active' THEN position ELSE -position END) AS rn
  FROM gear
) WHERE rn = 1
