-- Daily body-composition means from {range_start} to {range_end} for athletes with weigh-ins.
WITH w AS (SELECT * FROM @normalize_weigh_ins@), spine AS (
  SELECT a.athlete_id, CAST(d.date AS DATE) AS date
  FROM (SELECT DISTINCT athlete_id FROM w) a,
       (SELECT unnest(generate_series(DATE '{range_start}', DATE '{range_end}', INTERVAL 1 DAY)) AS date) d
), days AS (
  SELECT athlete_id, date, count(*) AS weigh_ins, avg(weight) AS weight, avg(bmi) AS bmi, avg(body_fat) AS body_fat,
         avg(body_water) AS body_water, avg(bone_mass_g) AS bone_mass_g, avg(muscle_mass_g) AS muscle_mass_g
  FROM w GROUP BY athlete_id, date
)
SELECT s.athlete_id, s.date, CAST(coalesce(d.weigh_ins, 0) AS BIGINT) AS weigh_ins, d.weight, d.bmi, d.body_fat,
       d.body_water, d.bone_mass_g, d.muscle_mass_g
FROM spine s LEFT JOIN days d ON d.athlete_id = s.athlete_id AND d.date = s.date
