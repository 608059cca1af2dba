-- uses: typed_payloads, result_elements, driver_occurrences
WITH numbers AS (
    SELECT payload_id, 'season' AS field, season AS value FROM typed_payloads
    UNION ALL SELECT payload_id, 'corners', circuit.corners FROM typed_payloads
    UNION ALL SELECT payload_id, 'firstParticipationYear', circuit.firstParticipationYear FROM typed_payloads
    UNION ALL SELECT payload_id, 'fastestLapYear', circuit.fastestLapYear FROM typed_payloads
    UNION ALL SELECT payload_id, 'number', result.driver.number FROM result_elements
    UNION ALL SELECT payload_id, 'firstAppareance', result.team.firstAppareance FROM result_elements
    UNION ALL SELECT payload_id, 'constructorsChampionships', result.team.constructorsChampionships FROM result_elements
    UNION ALL SELECT payload_id, 'driversChampionships', result.team.driversChampionships FROM result_elements
),
failures AS (
    SELECT payload_id, field, value::VARCHAR AS bad_value FROM numbers WHERE try_cast(value AS INT) IS NULL
    UNION ALL SELECT payload_id, 'round', races.round FROM typed_payloads WHERE race_Round IS NULL
    UNION ALL SELECT payload_id, 'date', races.date FROM typed_payloads WHERE race_Date IS NULL
    UNION ALL SELECT payload_id, 'circuit', '[]' FROM typed_payloads WHERE len(races.circuit) = 0
    UNION ALL SELECT payload_id, 'position', result.position FROM result_elements WHERE rank IS NULL
    UNION ALL SELECT payload_id, 'birthday', birthday_text FROM driver_occurrences WHERE birthday IS NULL
)
SELECT field, bad_value, count(*) AS occurrences, count(DISTINCT payload_id) AS payloads,
       min(payload_id) AS first_payload_id
FROM failures
WHERE bad_value IS NOT NULL
GROUP BY ALL
