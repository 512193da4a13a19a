-- The first page (100 rows) of each athlete's activities up to {as_of}, newest first.
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, activity_id, start_time, activity_name, activity_type FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_time DESC, activity_id DESC) AS rank
  FROM activities WHERE start_time <= TIMESTAMP '{as_of}'
) WHERE rank BETWEEN 1 AND 100
