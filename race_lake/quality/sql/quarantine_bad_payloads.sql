SELECT file_name,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
            WHEN line_count = 0 THEN 'empty'
            WHEN document IS NULL THEN 'not_json'
            WHEN line_count > 1 THEN 'multi_line'
            WHEN (document ->> '$.races.raceId') IS NULL THEN 'no_race'
            WHEN coalesce(json_array_length(document, '$.races.results'), 0) = 0 THEN 'no_results'
            ELSE 'ok'
       END AS status,
       status IN ('empty', 'not_json', 'multi_line', 'no_race') AS quarantined,
       line_count, strlen(body) AS byte_count
FROM (
    SELECT *,
           len([line FOR line IN string_split_regex(body, '\r?\n') IF regexp_matches(line, '[^ \t]')]) AS line_count,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS document
    FROM landed_files
)
