-- Athletes ranked by distance in whole metres, per month and parent type, up to {as_of}.
WITH sessions AS (
  SELECT athlete_id, start_time, arg_min(activity_type, activity_id) AS activity_type,
    TRY_CAST(trunc(arg_min(distance_m, activity_id)) AS BIGINT) AS metres
  FROM activities WHERE start_time <= TIMESTAMP '{as_of}' GROUP BY athlete_id, start_time
), types AS (
  SELECT c.type_key, p.type_key AS parent_type_key
  FROM activity_types c JOIN activity_types p ON p.type_id = coalesce(c.parent_type_id, c.type_id)
), sums AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, parent_type_key, athlete_id,
    CAST(sum(metres) AS BIGINT) AS distance_m, count(*) AS sessions
  FROM sessions JOIN types ON lower(activity_type) = type_key WHERE metres >= 1 GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month, parent_type_key ORDER BY distance_m DESC) AS place,
  count(*) OVER (PARTITION BY month, parent_type_key) AS athletes
FROM sums
