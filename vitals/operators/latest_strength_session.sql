-- Among each athlete's 20 newest activities up to {as_of}, the newest strength or training session.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_time DESC, activity_id DESC) AS r
  FROM activities WHERE start_time <= TIMESTAMP '{as_of}'
), hits AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY r) AS k FROM ranked
  WHERE r <= 20 AND (contains(lower(activity_type), 'strength') OR contains(lower(activity_type), 'training'))
)
SELECT athlete_id, activity_id, start_time, activity_type, CAST(r AS INTEGER) AS recent_rank FROM hits WHERE k = 1
