-- Activities that no delete request of the same athlete names.
SELECT a.* FROM activities a
WHERE NOT EXISTS (
  SELECT 1 FROM activity_edits e
  WHERE e.action = 'delete' AND e.activity_id = a.activity_id AND e.athlete_id = a.athlete_id
)
