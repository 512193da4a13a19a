-- Exercise sets of each athlete's latest strength session up to {as_of}, among the stored and the newly uploaded activities.
WITH known AS (SELECT * FROM @append_new_activities@), session AS (
  WITH activities AS (SELECT * FROM known) SELECT activity_id FROM @latest_strength_session@
)
SELECT * FROM @activity_exercise_sets@
WHERE activity_id IN (SELECT activity_id FROM session)
