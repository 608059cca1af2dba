-- uses: ingest_track_types
SELECT file_name, circuit_Id, track_type, problem, count(*) AS line_count
FROM (
    SELECT *, 'blank_id' AS problem FROM ingest_track_types
    WHERE regexp_full_match(coalesce(circuit_Id, ''), '[\t-\r\x85\p{Z}]*')
    UNION ALL
    SELECT *, 'blank_type' FROM ingest_track_types
    WHERE regexp_full_match(coalesce(track_type, ''), '[\t-\r\x85\p{Z}]*')
    UNION ALL
    SELECT *, 'unknown_type' FROM ingest_track_types
    WHERE coalesce(track_type, '') NOT IN ('street', 'permanent', 'hybrid')
)
GROUP BY ALL
