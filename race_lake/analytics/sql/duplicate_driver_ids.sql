-- uses: dim_drivers
SELECT driver_Id, first(driver_Id) OVER (person ORDER BY race_Date DESC NULLS LAST, driver_Id) AS canonical_Id,
       folded_name, birthday, count(*) OVER person AS id_count
FROM (
    SELECT *, trim(regexp_replace(lower(strip_accents(name || ' ' || surname)), ' +', ' ', 'g'), ' ') AS folded_name
    FROM dim_drivers
)
WHERE driver_Id IS NOT NULL AND folded_name IS NOT NULL AND birthday IS NOT NULL
WINDOW person AS (PARTITION BY folded_name, birthday)
QUALIFY id_count > 1
