-- Week progress at {as_of} over the stored activities plus every upload the stream accepts.
WITH stored AS (SELECT * FROM activities), activities AS (SELECT * EXCLUDE (added) FROM (
  WITH activities AS (SELECT * FROM stored) SELECT * FROM @upload_stream_ingest@
))
SELECT * FROM @week_progress@
