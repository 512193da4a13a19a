-- Whole percentage of the step goal (halves to even) and the activity band per athlete and day.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, date ORDER BY synced_at DESC) AS rn FROM daily_summary
  ) WHERE rn = 1
), s AS (
  SELECT athlete_id, date, CAST(coalesce(steps, 0) AS BIGINT) AS steps, CAST(coalesce(step_goal, 10000) AS BIGINT) AS goal FROM latest
)
SELECT athlete_id, date, steps, goal,
  CAST(CASE WHEN goal = 0 THEN 0 ELSE round_even(steps * 100.0 / goal, 0) END AS BIGINT) AS goal_pct,
  CASE WHEN steps < 5000 THEN 'low' WHEN steps > 15000 THEN 'high' ELSE 'mid' END AS band
FROM s
