-- Each athlete's most recent activity at or before {as_of}.
SELECT athlete_id, activity_id, start_time, activity_name, activity_type FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_time DESC, activity_id DESC) AS rn
  FROM activities WHERE start_time <= TIMESTAMP '{as_of}'
) WHERE rn = 1
