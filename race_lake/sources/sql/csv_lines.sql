-- The non-blank lines of each uploaded CSV file, with their fields.
SELECT file_name, landed_at, line_number, line,
       [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
        FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)] AS fields
FROM track_type_files,
     unnest([line FOR line IN string_split_regex(body, '\r?\n') IF regexp_matches(line, '[^ \t]')])
         WITH ORDINALITY AS lines(line, line_number)
WHERE ends_with(file_name, '.csv')
