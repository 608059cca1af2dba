-- uses: csv_lines
SELECT file_name, line AS header,
       list_sort(list_distinct([coalesce(field, '') FOR field IN fields]))
           IS NOT DISTINCT FROM ['circuit_Id', 'track_type'] AS names_ok,
       fields IS NOT DISTINCT FROM ['circuit_Id', 'track_type'] AS order_ok,
       coalesce(lines - 1, 0) AS data_lines,
       names_ok AND data_lines > 0 AS passed
FROM track_type_files
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY file_name) AS lines FROM csv_lines QUALIFY line_number = 1)
    USING (file_name)
WHERE ends_with(file_name, '.csv')
