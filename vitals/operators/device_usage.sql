-- Per device: display name, model, version, activity count and latest start.
WITH u AS (
  SELECT device_id, count(*) AS activities, max(start_time) AS last_start FROM activities WHERE device_id IS NOT NULL GROUP BY device_id
)
SELECT d.device_id, d.athlete_id, coalesce(d.name, 'Device ' || CAST(d.device_id AS VARCHAR)) AS display_name,
       d.model, d.software_version, CAST(coalesce(u.activities, 0) AS BIGINT) AS activities, u.last_start
FROM devices d LEFT JOIN u ON d.device_id = u.device_id
