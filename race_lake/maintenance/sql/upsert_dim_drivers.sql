-- uses: payloads = stored_and_landed_payloads, driver_occurrences
SELECT driver_Id, name, surname, shortName, nationality, birthday, number, race_Date, load_date_time,
       CASE WHEN bool_and(file_name IS NULL) OVER (PARTITION BY driver_Id) THEN 'kept'
            WHEN bool_and(file_name IS NOT NULL) OVER (PARTITION BY driver_Id) THEN 'inserted'
            WHEN file_name IS NULL THEN 'stale'
            ELSE 'updated'
       END AS action
FROM driver_occurrences
QUALIFY row_number() OVER (PARTITION BY driver_Id ORDER BY race_Date DESC NULLS LAST, recency) = 1
