-- uses: facts, dim_drivers
SELECT circuit_Id, row_number() OVER (PARTITION BY circuit_Id ORDER BY age_days, driver_Id)::INT AS place,
       driver_Id, race_Id, race_Date, age_days
FROM (
    SELECT circuit_Id, driver_Id, race_Id, f.race_Date, (f.race_Date - birthday)::INT AS age_days
    FROM facts f JOIN dim_drivers USING (driver_Id)
    WHERE rank = 1 AND race_Id IS NOT NULL AND circuit_Id IS NOT NULL AND birthday < f.race_Date
    QUALIFY row_number() OVER (PARTITION BY circuit_Id, driver_Id ORDER BY age_days, race_Id) = 1
)
QUALIFY place <= 3
