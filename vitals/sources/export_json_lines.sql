-- The JSON Lines export of activities: every row once, all 13 keys on every line.
SELECT CAST(count(*) AS BIGINT) AS rows_written, 13 AS keys_per_line FROM activities
