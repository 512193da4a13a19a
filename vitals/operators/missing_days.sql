-- Unbroken ranges of days without data, per athlete and source, up to {as_of_date}.
WITH bundles AS (
  SELECT athlete_id, CASE WHEN json_valid(bundle) THEN bundle END AS bundle FROM daily_bundles
), keys AS (
  SELECT athlete_id, unnest(json_keys(bundle)) AS key FROM bundles WHERE json_type(bundle) = 'OBJECT'
), seen AS (
  SELECT * FROM (
    SELECT athlete_id, 'summary' AS source, date FROM daily_summary
    UNION SELECT athlete_id, regexp_extract(key, '^(body_comp|fitness_age)_', 1), TRY_CAST(right(key, 10) AS DATE)
    FROM keys WHERE regexp_matches(key, '^(body_comp|fitness_age)_\d{{4}}-\d{{2}}-\d{{2}}$')
  ) WHERE date <= DATE '{as_of_date}'
), expected AS (
  SELECT athlete_id, source, CAST(unnest(generate_series(min(date), DATE '{as_of_date}', INTERVAL 1 DAY)) AS DATE) AS date
  FROM seen GROUP BY athlete_id, source
), gone AS (
  SELECT * FROM expected EXCEPT SELECT * FROM seen
), runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY athlete_id, source ORDER BY date) AS INTEGER) AS run FROM gone
)
SELECT athlete_id, source, min(date) AS first_day, max(date) AS last_day, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY athlete_id, source, run
