-- uses: landed_lines
WITH RECURSIVE declared AS (
    SELECT prefix, kind, unnest(string_split(names, ' ')) AS name
    FROM (VALUES
        ('', 'VARCHAR', 'api url'),
        ('', 'BIGINT', 'limit offset season total'),
        ('', 'OBJECT', 'races'),
        ('races.', 'VARCHAR', 'date raceId raceName round time url'),
        ('races.', 'ARRAY', 'circuit results'),
        ('races.circuit.', 'VARCHAR', 'circuitId circuitLength circuitName city country lapRecord url'),
        ('races.circuit.', 'VARCHAR', 'fastestLapDriverId fastestLapTeamId'),
        ('races.circuit.', 'BIGINT', 'corners fastestLapYear firstParticipationYear'),
        ('races.results.', 'VARCHAR', 'fastLap grid position retired time'),
        ('races.results.', 'BIGINT', 'points'),
        ('races.results.', 'OBJECT', 'driver team'),
        ('races.results.driver.', 'VARCHAR', 'birthday driverId name nationality shortName surname url'),
        ('races.results.driver.', 'BIGINT', 'number'),
        ('races.results.team.', 'VARCHAR', 'nationality teamId teamName url'),
        ('races.results.team.', 'BIGINT', 'constructorsChampionships driversChampionships firstAppareance')
    ) AS fields(prefix, kind, names)
),
visited AS (
    SELECT file_name, landed_at, '' AS path, 'OBJECT' AS kind, document AS value
    FROM landed_lines
    WHERE document IS NOT NULL
    UNION ALL (
        SELECT file_name, landed_at, prefix || name, declared.kind, value -> name
        FROM visited JOIN declared ON prefix = ltrim(path || '.', '.')
        WHERE visited.kind = 'OBJECT' AND json_type(value) = 'OBJECT'
        UNION ALL
        SELECT file_name, landed_at, path, 'OBJECT', unnest(value -> '$[*]')
        FROM visited
        WHERE kind = 'ARRAY' AND json_type(value) = 'ARRAY'
    )
),
found_keys AS (
    SELECT file_name, landed_at, ltrim(path || '.', '.') AS prefix, unnest(list_distinct(json_keys(value))) AS name
    FROM visited
    WHERE kind = 'OBJECT' AND json_type(value) = 'OBJECT'
),
findings AS (
    SELECT file_name, landed_at, prefix || name AS path, 'unknown' AS problem
    FROM found_keys ANTI JOIN declared USING (prefix, name)
    UNION ALL
    SELECT file_name, landed_at, path, 'missing' FROM visited WHERE value IS NULL
    UNION ALL
    SELECT file_name, landed_at, path, 'type' FROM visited
    WHERE json_type(value) <> 'NULL'
      AND CASE WHEN kind = 'BIGINT'
               THEN json_type(value) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(value::VARCHAR AS BIGINT) IS NULL
               ELSE json_type(value) <> kind END
)
SELECT path, problem, count(*) AS occurrences, count(DISTINCT file_name) AS file_count, min(landed_at) AS first_landed
FROM findings
GROUP BY ALL
