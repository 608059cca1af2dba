-- uses: facts, dim_circuits
SELECT circuit_Id, name AS circuit_name, city, country, track_type, total_races_held, first_race_date, last_race_date,
       lap_Record AS lap_record_time, fastest_Lap_Driver_Id AS fastest_lap_driver_id
FROM (
    SELECT circuit_Id, count(DISTINCT race_Id) AS total_races_held,
           min(race_Date) AS first_race_date, max(race_Date) AS last_race_date
    FROM facts
    GROUP BY circuit_Id
)
JOIN dim_circuits USING (circuit_Id)
