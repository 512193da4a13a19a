-- Week-to-date goal progress per athlete at {as_of}: four goals for every athlete in activities.
WITH wk AS (
  SELECT *, start_time BETWEEN TIMESTAMP '{week_start} 00:00:00' AND TIMESTAMP '{as_of}' AS in_week,
         lower(activity_name) AS n, lower(activity_type) AS t
  FROM activities
), totals AS (
  SELECT athlete_id,
    coalesce(sum(coalesce(vigorous_minutes, 0)) FILTER (WHERE in_week AND n IS NOT NULL AND n <> 'martial arts'), 0) AS cardio,
    max(start_time) FILTER (WHERE in_week AND n IS NOT NULL AND n <> 'martial arts' AND vigorous_minutes > 0) AS cardio_last,
    coalesce(sum(coalesce(duration_min, 0)) FILTER (WHERE in_week AND n = 'martial arts'), 0) AS sauna,
    max(start_time) FILTER (WHERE in_week AND n = 'martial arts') AS sauna_last,
    count(*) FILTER (WHERE in_week AND t = 'pilates') AS flex,
    max(start_time) FILTER (WHERE in_week AND t = 'pilates') AS flex_last,
    count(*) FILTER (WHERE in_week AND t = 'strength_training') AS strength,
    max(start_time) FILTER (WHERE in_week AND t = 'strength_training') AS strength_last
  FROM wk GROUP BY athlete_id
), goals AS (
  SELECT athlete_id, 'Cardio' AS goal_name, CAST(cardio AS DOUBLE) AS progress, 90 AS target, cardio_last AS last_recorded FROM totals
  UNION ALL SELECT athlete_id, 'Sauna', CAST(sauna AS DOUBLE), 60, sauna_last FROM totals
  UNION ALL SELECT athlete_id, 'Flexibility', CAST(flex AS DOUBLE), 3, flex_last FROM totals
  UNION ALL SELECT athlete_id, 'Strength', CAST(strength AS DOUBLE), 3, strength_last FROM totals
)
SELECT athlete_id, goal_name, progress, CAST(target AS INTEGER) AS target, last_recorded,
       sign(progress / target) * floor(abs(progress / target) * 10000 + 0.5 + 1e-9) / 10000 + 0.0 AS percentage
FROM goals
