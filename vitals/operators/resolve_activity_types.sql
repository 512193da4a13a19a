-- Each activity's type id and parent type; a top-level type is its own parent.
WITH t AS (
  SELECT c.type_id, c.type_key, coalesce(c.parent_type_id, c.type_id) AS parent_type_id, p.type_key AS parent_type_key
  FROM activity_types c LEFT JOIN activity_types p ON p.type_id = coalesce(c.parent_type_id, c.type_id)
)
SELECT a.activity_id, a.athlete_id, a.activity_type, t.type_id, t.type_key, t.parent_type_id, t.parent_type_key
FROM activities a LEFT JOIN t ON lower(a.activity_type) = t.type_key
