-- Each athlete's most recently used device.
SELECT athlete_id, device_id, coalesce(name, 'Device ' || CAST(device_id AS VARCHAR)) AS display_name, last_used_at FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY last_used_at DESC, device_id DESC) AS rn
  FROM devices WHERE last_used_at IS NOT NULL
) WHERE rn = 1
