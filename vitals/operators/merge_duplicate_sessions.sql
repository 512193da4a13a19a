-- One activity per athlete and start time, each value the first one in the order of ids, with all linked gear.
WITH merged AS (
  SELECT min(activity_id) AS activity_id, athlete_id, start_time,
    arg_min(activity_name, activity_id) AS activity_name, arg_min(activity_type, activity_id) AS activity_type,
    arg_min(duration_min, activity_id) AS duration_min, arg_min(vigorous_minutes, activity_id) AS vigorous_minutes,
    arg_min(moderate_minutes, activity_id) AS moderate_minutes, arg_min(duration_s, activity_id) AS duration_s,
    arg_min(distance_m, activity_id) AS distance_m, arg_min(calories, activity_id) AS calories,
    arg_min(average_hr, activity_id) AS average_hr, arg_min(device_id, activity_id) AS device_id, count(*) AS copies
  FROM activities GROUP BY athlete_id, start_time
), used AS (
  SELECT athlete_id, start_time, list_sort(list(DISTINCT gear_id)) AS gear_ids
  FROM activities JOIN gear_links USING (activity_id) GROUP BY athlete_id, start_time
)
SELECT merged.*, coalesce(gear_ids, []) AS gear_ids FROM merged LEFT JOIN used USING (athlete_id, start_time)
