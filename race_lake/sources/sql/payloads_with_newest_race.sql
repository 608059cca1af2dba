-- The loaded history and all files of the race that landed last.
-- uses: landed_payloads
SELECT * FROM landed_payloads
WHERE regexp_extract(file_name, '^(\d+_\d+)_\d+\.json$', 1) = (
    SELECT regexp_extract(file_name, '^\d+_\d+') FROM landed_files
    WHERE regexp_full_match(file_name, '\d+_\d+_\d+\.json')
    ORDER BY landed_at DESC, file_name DESC
    LIMIT 1
)
UNION ALL BY NAME SELECT * FROM raw_race
