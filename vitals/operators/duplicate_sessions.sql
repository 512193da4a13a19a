-- Sessions stored under two or more activity ids.
SELECT athlete_id, start_time, count(*) AS copies, list_sort(list(activity_id)) AS activity_ids, min(activity_id) AS kept_id
FROM activities GROUP BY athlete_id, start_time HAVING count(*) >= 2
