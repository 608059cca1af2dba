-- uses: csv_lines
SELECT file_name, fields[1] AS circuit_Id, fields[2] AS track_type, landed_at AS load_date_time
FROM csv_lines
WHERE line_number > 1
