-- Rows written per staged table.
SELECT 'activities' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM activities
UNION ALL SELECT 'activity_uploads', count(*) FROM activity_uploads
UNION ALL SELECT 'daily_stats', count(*) FROM daily_stats
UNION ALL SELECT 'daily_summary', count(*) FROM daily_summary
UNION ALL SELECT 'daily_bundles', count(*) FROM daily_bundles
UNION ALL SELECT 'bp_payloads', count(*) FROM bp_payloads
UNION ALL SELECT 'devices', count(*) FROM devices
UNION ALL SELECT 'gear', count(*) FROM gear
UNION ALL SELECT 'gear_links', count(*) FROM gear_links
UNION ALL SELECT 'activity_types', count(*) FROM activity_types
UNION ALL SELECT 'workouts', count(*) FROM workouts
UNION ALL SELECT 'activity_edits', count(*) FROM activity_edits
