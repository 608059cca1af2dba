-- uses: ingest_track_types
SELECT circuit_Id, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT track_type) AS distinct_types, min(file_name) AS first_file
FROM ingest_track_types
WHERE circuit_Id IS NOT NULL
GROUP BY circuit_Id
HAVING count(*) > 1
