-- Readings more than 3 standard deviations from the mean of the 42 days before, up to {as_of_date}.
WITH readings AS (SELECT * FROM @_daily_readings@), judged AS (
  SELECT r.athlete_id, r.metric, r.date, r.value, avg(b.value) AS usual, (r.value - avg(b.value)) / stddev_samp(b.value) AS x
  FROM readings r JOIN readings b ON b.athlete_id = r.athlete_id AND b.metric = r.metric AND b.date BETWEEN r.date - 42 AND r.date - 1
  GROUP BY r.athlete_id, r.metric, r.date, r.value HAVING count(*) >= 14 AND min(b.value) < max(b.value)
), rounded AS (
  SELECT athlete_id, metric, date, value, usual, sign(x) * floor(abs(x) * 100 + 0.5 + 1e-9) / 100 AS deviation FROM judged
)
SELECT *, CASE WHEN regexp_matches(metric, 'Stress|Fat|Age|Weight|Rate') = (deviation > 0) THEN 'bad' ELSE 'good' END AS status
FROM rounded WHERE abs(deviation) > 3
