-- uses: payloads = stored_and_landed_payloads, results
SELECT * EXCLUDE (load_date_time, payload_id, result_index, file_name, recency, rank, retired),
       load_date_time AS refreshed_at,
       CASE WHEN file_name IS NULL THEN 'kept'
            WHEN bool_or(file_name IS NULL) OVER (PARTITION BY race_Id, driver_Id) THEN 'updated'
            ELSE 'inserted'
       END AS action
FROM results
QUALIFY row_number() OVER (PARTITION BY race_Id, driver_Id ORDER BY recency) = 1
