-- Stored activities per athlete.
SELECT athlete_id, count(*) AS activities FROM activities GROUP BY athlete_id
