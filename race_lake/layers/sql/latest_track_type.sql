-- uses: track_type_rows
SELECT circuit_Id, max(track_type) FILTER (is_latest) AS track_type, max(load_date_time) AS load_date_time,
       count(*) AS versions, count(DISTINCT track_type) FILTER (is_latest) > 1 AS conflicting
FROM (SELECT *, load_date_time = max(load_date_time) OVER (PARTITION BY circuit_Id) AS is_latest FROM track_type_rows)
GROUP BY circuit_Id
