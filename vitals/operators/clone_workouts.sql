-- Workout copies at {as_of}: ids removed at every level, dates reset, names stamped with the copy time.
SELECT workoutId AS source_workout_id,
  'Uploaded ' || coalesce(workoutName, 'Workout') || ' - ' || strftime(TIMESTAMP '{as_of}', '%Y-%m-%d %H:%M:%S') AS workoutName,
  strftime(TIMESTAMP '{as_of}', '%Y-%m-%dT%H:%M:%S') || '.0' AS createdDate,
  strftime(TIMESTAMP '{as_of}', '%Y-%m-%dT%H:%M:%S') || '.0' AS updatedDate,
  sportType,
  list_transform(workoutSegments, lambda s: struct_pack(
    segmentOrder := s.segmentOrder,
    workoutSteps := list_transform(s.workoutSteps, lambda t: struct_pack(
      stepOrder := t.stepOrder, stepType := t.stepType, endConditionValue := t.endConditionValue,
      workoutSteps := list_transform(t.workoutSteps, lambda u: struct_pack(
        stepOrder := u.stepOrder, stepType := u.stepType, endConditionValue := u.endConditionValue))))))
    AS workoutSegments
FROM workouts
