-- Weekly goal history per athlete at {as_of}: every Monday week from the first activity to the week of as_of.
WITH seen AS (
  SELECT *, CAST(date_trunc('week', start_time) AS DATE) AS week_start,
         lower(activity_name) AS n, lower(activity_type) AS t
  FROM activities WHERE start_time <= TIMESTAMP '{as_of}'
), weekly AS (
  SELECT athlete_id, week_start,
    coalesce(sum(coalesce(vigorous_minutes, 0)) FILTER (WHERE n IS NOT NULL AND n <> 'martial arts'), 0) AS cardio,
    coalesce(sum(coalesce(duration_min, 0)) FILTER (WHERE n = 'martial arts'), 0) AS sauna,
    count(*) FILTER (WHERE t = 'pilates') AS flex,
    count(*) FILTER (WHERE t = 'strength_training') AS strength
  FROM seen GROUP BY athlete_id, week_start
), spine AS (
  SELECT athlete_id, CAST(unnest(generate_series(min(week_start), DATE '{week_start}', INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM weekly GROUP BY athlete_id
), r AS (
  SELECT s.athlete_id, s.week_start,
         coalesce(w.cardio, 0) / 90.0 AS c, coalesce(w.sauna, 0) / 60.0 AS sa,
         coalesce(w.flex, 0) / 3.0 AS f, coalesce(w.strength, 0) / 3.0 AS st
  FROM spine s LEFT JOIN weekly w ON s.athlete_id = w.athlete_id AND s.week_start = w.week_start
), t AS (
  SELECT *, (least(c, 1.0) + least(f, 1.0) + least(sa, 1.0) + least(st, 1.0)) / 4.0 AS tot FROM r
)
SELECT athlete_id, week_start,
  sign(c) * floor(abs(c) * 10000 + 0.5 + 1e-9) / 10000 + 0.0 AS cardio_pct,
  sign(sa) * floor(abs(sa) * 10000 + 0.5 + 1e-9) / 10000 + 0.0 AS sauna_pct,
  sign(f) * floor(abs(f) * 10000 + 0.5 + 1e-9) / 10000 + 0.0 AS flexibility_pct,
  sign(st) * floor(abs(st) * 10000 + 0.5 + 1e-9) / 10000 + 0.0 AS strength_pct,
  sign(tot) * floor(abs(tot) * 10000 + 0.5 + 1e-9) / 10000 + 0.0 AS total_completion_pct
FROM t
