-- Progress cards per athlete and goal from week-to-date progress at {as_of}.
WITH p AS (SELECT *, percentage * 100.0 AS pct FROM @week_progress@)
SELECT athlete_id, goal_name,
  CASE WHEN regexp_matches(goal_name, 'Cardio|Sauna|Minutes') THEN 'minutes' ELSE 'sessions' END AS unit,
  CAST(CAST(floor(progress + 0.5 + 1e-9) AS BIGINT) AS VARCHAR) || ' / ' || CAST(CAST(floor(target + 0.5 + 1e-9) AS BIGINT) AS VARCHAR) || ' ' ||
    CASE WHEN regexp_matches(goal_name, 'Cardio|Sauna|Minutes') THEN 'minutes' ELSE 'sessions' END AS units_label,
  least(pct, 100.0) AS fill_pct,
  pct >= 100 AS complete,
  CASE WHEN pct > 100 THEN least(pct - 100.0, 100.0) ELSE 0.0 END AS overflow_pct
FROM p
