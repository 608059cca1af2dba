-- uses: dim_circuits, dim_drivers, dim_teams, track_type_rows
SELECT dataset, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'dim_circuits' AS dataset, 'fastest_Lap_Driver_Id' AS column_name, fastest_Lap_Driver_Id AS missing_id
    FROM dim_circuits ANTI JOIN dim_drivers ON fastest_Lap_Driver_Id = driver_Id
    UNION ALL
    SELECT 'dim_circuits', 'fastest_Lap_Team_Id', fastest_Lap_Team_Id
    FROM dim_circuits ANTI JOIN dim_teams ON fastest_Lap_Team_Id = team_id
    UNION ALL
    SELECT 'circuit_track_type', 'circuit_Id', circuit_Id
    FROM track_type_rows ANTI JOIN dim_circuits USING (circuit_Id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
