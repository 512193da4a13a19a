-- The wide daily health table from the latest syncs, the day's last weigh-in and the day's fitness age.
WITH s AS (
  SELECT athlete_id, date, vo2_max, resting_heart_rate, average_stress, sleep_score FROM @daily_summary_latest@
), w AS (
  SELECT athlete_id, date, body_fat FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, date
                                 ORDER BY measured_at IS NOT NULL DESC, measured_at DESC, sample_id DESC) AS rn
    FROM @normalize_weigh_ins@
  ) WHERE rn = 1
), f AS (
  SELECT athlete_id, date, youth_bonus FROM @fitness_age_daily@
), k AS (
  SELECT athlete_id, date FROM s UNION SELECT athlete_id, date FROM w UNION SELECT athlete_id, date FROM f
)
SELECT k.athlete_id, k.date, CAST(s.vo2_max AS DOUBLE) AS vo2_max, CAST(w.body_fat AS DOUBLE) AS body_fat,
       CAST(s.resting_heart_rate AS BIGINT) AS resting_heart_rate, CAST(f.youth_bonus AS DOUBLE) AS youth_bonus,
       CAST(s.average_stress AS BIGINT) AS average_stress, CAST(s.sleep_score AS BIGINT) AS sleep_score
FROM k LEFT JOIN s ON s.athlete_id = k.athlete_id AND s.date = k.date
       LEFT JOIN w ON w.athlete_id = k.athlete_id AND w.date = k.date
       LEFT JOIN f ON f.athlete_id = k.athlete_id AND f.date = k.date
