-- Rows written per table loaded by the refresh: every input table, repeated rows included.
SELECT * FROM @export_staging_csv@
