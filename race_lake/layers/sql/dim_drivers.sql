-- uses: driver_occurrences
SELECT driver_Id, name, surname, shortName, nationality, birthday, number, race_Date, load_date_time
FROM driver_occurrences
QUALIFY row_number() OVER (PARTITION BY driver_Id ORDER BY race_Date DESC NULLS LAST, recency) = 1
