-- uses: facts
WITH daily AS (
    SELECT circuit_Id, race_Date, race_Id, driver_Id, lap_ms FROM facts
    WHERE race_Id IS NOT NULL AND driver_Id IS NOT NULL AND circuit_Id IS NOT NULL AND race_Date IS NOT NULL
      AND lap_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY circuit_Id, race_Date ORDER BY lap_ms, race_Id, driver_Id) = 1
)
SELECT *, lag(lap_ms) OVER timeline - lap_ms AS improvement_ms, lead(race_Date) OVER timeline AS broken_on
FROM daily
WHERE NOT EXISTS (
    SELECT 1 FROM daily earlier
    WHERE earlier.circuit_Id = daily.circuit_Id AND earlier.race_Date < daily.race_Date AND earlier.lap_ms <= daily.lap_ms
)
WINDOW timeline AS (PARTITION BY circuit_Id ORDER BY race_Date)
