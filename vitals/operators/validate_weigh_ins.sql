-- Weigh-in checks: weight 30 to 300 in kg or lbs, blanks defaulted.
SELECT athlete_id, sample_id, coalesce(weight, 85.1) AS weight, coalesce(unit, 'kg') AS unit,
  CASE WHEN coalesce(weight, 85.1) NOT BETWEEN 30 AND 300 THEN 'weight'
       WHEN lower(coalesce(unit, 'kg')) NOT IN ('kg', 'lbs') THEN 'unit' END AS reject_reason
FROM @normalize_weigh_ins@
