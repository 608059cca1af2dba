-- uses: result_elements
SELECT d.driverId AS driver_Id, d.name, d.surname, d.shortName, d.nationality,
       CASE WHEN d.birthday LIKE '%0000%' THEN NULL
            WHEN regexp_full_match(d.birthday, '\d{4}-\d\d-\d\d') THEN try_cast(d.birthday AS DATE)
            WHEN regexp_full_match(d.birthday, '\d\d/\d\d/\d{4}') THEN try_strptime(d.birthday, '%d/%m/%Y')::DATE
       END AS birthday,
       try_cast(d.number AS INT) AS number, race_Date, load_date_time, payload_id, result_index,
       file_name, recency, d.birthday AS birthday_text
FROM (SELECT *, result.driver AS d FROM result_elements)
