-- uses: landed_payloads
SELECT * FROM landed_payloads UNION ALL BY NAME SELECT * FROM raw_race
