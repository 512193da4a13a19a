-- Each gear item's linked activities that exist.
SELECT l.gear_id, l.activity_id, g.athlete_id, a.start_time, coalesce(a.activity_name, 'Unknown') AS activity_name, a.duration_s
FROM (SELECT DISTINCT gear_id, activity_id FROM gear_links) l
JOIN activities a ON a.activity_id = l.activity_id
JOIN gear g ON g.gear_id = l.gear_id
