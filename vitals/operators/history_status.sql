-- History bars per athlete and week at {as_of}, with the newest week's headline completion.
SELECT athlete_id, week_start,
  least(coalesce(cardio_pct, 0) * 100.0, 100.0) AS cardio_bar,
  least(coalesce(sauna_pct, 0) * 100.0, 100.0) AS sauna_bar,
  least(coalesce(flexibility_pct, 0) * 100.0, 100.0) AS flexibility_bar,
  least(coalesce(strength_pct, 0) * 100.0, 100.0) AS strength_bar,
  least(coalesce(total_completion_pct, 0) * 100.0, 100.0) AS total_bar,
  CASE WHEN week_start = DATE '{week_start}'
       THEN CAST(sign(total_completion_pct * 100.0) * floor(abs(total_completion_pct * 100.0) + 0.5 + 1e-9) AS INTEGER) END AS headline_pct
FROM @week_history@
