-- Daily activity count, duration and distance per athlete and parent type from {range_start} to {range_end}.
WITH t AS (
  SELECT c.type_key, p.type_key AS parent_type_key
  FROM activity_types c LEFT JOIN activity_types p ON p.type_id = coalesce(c.parent_type_id, c.type_id)
)
SELECT a.athlete_id, CAST(a.start_time AS DATE) AS period_start, coalesce(t.parent_type_key, 'unknown') AS parent_type_key,
       count(*) AS activities, coalesce(sum(a.duration_s), 0.0) AS duration_s, coalesce(sum(a.distance_m), 0.0) AS distance_m
FROM activities a LEFT JOIN t ON lower(a.activity_type) = t.type_key
WHERE CAST(a.start_time AS DATE) BETWEEN DATE '{range_start}' AND DATE '{range_end}'
GROUP BY ALL
