-- uses: typed_payloads, result_elements
WITH steps AS (
    SELECT race_Id, payload_id,
           lead(payload_id) OVER (PARTITION BY race_Id ORDER BY payload_recency) AS previous_payload_id
    FROM typed_payloads
    WHERE race_Id IS NOT NULL AND len(races.results) > 0
    QUALIFY previous_payload_id IS NOT NULL
),
entries AS (
    SELECT payload_id AS listed_in, result.driver.driverId AS driver_Id,
           arg_max({team: result.team.teamId, position: result.position, points: result.points}, result_index) AS entry
    FROM result_elements
    WHERE result.driver.driverId IS NOT NULL
    GROUP BY ALL
)
SELECT payload_id, driver_Id, race_Id, previous_payload_id,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       earlier.team AS old_team, later.team AS new_team, earlier.position AS old_position,
       later.position AS new_position, earlier.points AS old_points, later.points AS new_points
FROM (SELECT steps.*, driver_Id, entry AS earlier FROM steps JOIN entries ON listed_in = previous_payload_id)
FULL JOIN (SELECT steps.*, driver_Id, entry AS later FROM steps JOIN entries ON listed_in = payload_id)
    USING (race_Id, payload_id, previous_payload_id, driver_Id)
WHERE earlier IS DISTINCT FROM later
