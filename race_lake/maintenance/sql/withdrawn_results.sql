-- uses: facts, typed_payloads
SELECT race_Id, driver_Id, team_Id, driver_Race_Final_Position, driver_Race_Points,
       load_date_time AS last_listed_at, current_payload_id
FROM facts
JOIN (
    SELECT race_Id, payload_id AS current_payload_id, [result.driver.driverId FOR result IN races.results] AS listed
    FROM typed_payloads
    WHERE len(races.results) > 0
    QUALIFY row_number() OVER (PARTITION BY race_Id ORDER BY payload_recency) = 1
) USING (race_Id)
WHERE driver_Id IS NOT NULL AND NOT list_contains(listed, driver_Id)
