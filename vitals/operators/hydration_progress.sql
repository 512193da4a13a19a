-- Water intake per athlete and day: whole ml, and the whole % of a positive goal or else 240 ml cups.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, date ORDER BY synced_at DESC) AS rn FROM daily_summary
  ) WHERE rn = 1
), h AS (
  SELECT athlete_id, date, CAST(trunc(hydration_ml) AS BIGINT) AS intake_ml, hydration_goal_ml AS goal
  FROM latest WHERE hydration_ml IS NOT NULL AND hydration_ml <> 0
)
SELECT athlete_id, date, intake_ml,
  CASE WHEN goal > 0 THEN CAST(round_even(intake_ml / goal * 100.0, 0) AS BIGINT) END AS goal_pct,
  CASE WHEN goal IS NULL OR goal <= 0 THEN sign(intake_ml / 240.0) * floor(abs(intake_ml / 240.0) * 10 + 0.5 + 1e-9) / 10 + 0.0 END AS cups
FROM h
