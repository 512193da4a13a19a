-- One export entry per activity from {range_start} to {range_end} and format.
SELECT a.activity_id, a.athlete_id, f.format,
       strftime(a.start_time, '%Y-%m-%d %H-%M-%S') || '_' || CAST(a.activity_id AS VARCHAR) || '_ACTIVITY.' || f.ext AS file_name
FROM activities a,
     (VALUES ('GPX', 'gpx'), ('TCX', 'tcx'), ('ORIGINAL', 'zip'), ('CSV', 'csv'), ('KML', 'kml')) f(format, ext)
WHERE CAST(a.start_time AS DATE) BETWEEN DATE '{range_start}' AND DATE '{range_end}' AND a.activity_id IS NOT NULL
