-- Every non-blank line of the landed JSON files, and the object that it holds, if any.
SELECT file_name, landed_at, line_number,
       CASE WHEN json_valid(line) AND ltrim(line, E' \t\r') LIKE '{%' THEN line END::JSON AS document
FROM landed_files, unnest(string_split_regex(body, '\r?\n')) WITH ORDINALITY AS lines(line, line_number)
WHERE ends_with(file_name, '.json') AND regexp_matches(line, '[^ \t]')
