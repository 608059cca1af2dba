-- Every pair of teammates in both directions, and every driver paired with themselves.
-- uses: facts
SELECT DISTINCT a.driver_Id, b.driver_Id AS mate_Id
FROM facts a JOIN facts b ON a.race_Id = b.race_Id AND a.team_Id = b.team_Id
WHERE a.driver_Id IS NOT NULL AND b.driver_Id IS NOT NULL
