-- The loaded history, which has no file names.
SELECT *, NULL::VARCHAR AS file_name FROM raw_race
