-- The longest distance and duration per athlete and parent type up to {as_of}, with the activity that set each.
WITH t AS (
  SELECT c.type_key, p.type_key AS parent_type_key
  FROM activity_types c LEFT JOIN activity_types p ON p.type_id = coalesce(c.parent_type_id, c.type_id)
), v AS (
  SELECT a.athlete_id, coalesce(t.parent_type_key, 'unknown') AS parent_type_key, m.record, m.value, a.activity_id, a.start_time
  FROM activities a LEFT JOIN t ON lower(a.activity_type) = t.type_key,
    LATERAL (SELECT 'distance' AS record, a.distance_m AS value UNION ALL SELECT 'duration', a.duration_s) m
  WHERE a.start_time <= TIMESTAMP '{as_of}' AND m.value > 0 AND NOT isnan(m.value)
)
SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY athlete_id, parent_type_key, record ORDER BY value DESC, start_time, activity_id) = 1
