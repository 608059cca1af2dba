-- The landed JSON files as raw rows. A number must be written as an integer, or it is null.
-- The line number stands in for the payload's id, which orders a file's rows in the same way.
-- uses: landed_lines
SELECT line_number AS payload_id, d.api, d."limit" AS page_limit, d."offset" AS page_offset,
       d.races, d.season, d.total, d.url,
       coalesce(nullif(named.season, ''), d.season::VARCHAR, '') AS season_requested,
       coalesce(nullif(named.round, ''), d.races.round, '') AS round_requested,
       'https://feed.example/api/' || season_requested || '/' || round_requested || '/race' AS source_url,
       landed_at AS load_date_time, file_name
FROM (
    SELECT *,
           regexp_extract(file_name, '^(\d+)_(\d+)_\d+\.json$', ['season', 'round']) AS named,
           from_json(
               regexp_replace(
                   document,
                   '("(?:limit|offset|season|total|corners|fastestLapYear|firstParticipationYear|number|points'
                   || '|constructorsChampionships|driversChampionships|firstAppareance)"\s*:\s*)'
                   || '(?:"(?:[^"\\]|\\.)*"|true|false|-?\d+[.eE][-+.eE\d]*)',
                   '\1null',
                   'g'
               ),
               '{"api": "VARCHAR", "limit": "BIGINT", "offset": "BIGINT", "season": "BIGINT", "total": "BIGINT",
                 "url": "VARCHAR",
                 "races": {
                   "circuit": [{"circuitId": "VARCHAR", "circuitLength": "VARCHAR", "circuitName": "VARCHAR",
                                "city": "VARCHAR", "corners": "BIGINT", "country": "VARCHAR",
                                "fastestLapDriverId": "VARCHAR", "fastestLapTeamId": "VARCHAR",
                                "fastestLapYear": "BIGINT", "firstParticipationYear": "BIGINT",
                                "lapRecord": "VARCHAR", "url": "VARCHAR"}],
                   "date": "VARCHAR", "raceId": "VARCHAR", "raceName": "VARCHAR",
                   "results": [{"driver": {"birthday": "VARCHAR", "driverId": "VARCHAR", "name": "VARCHAR",
                                           "nationality": "VARCHAR", "number": "BIGINT", "shortName": "VARCHAR",
                                           "surname": "VARCHAR", "url": "VARCHAR"},
                                "fastLap": "VARCHAR", "grid": "VARCHAR", "points": "BIGINT", "position": "VARCHAR",
                                "retired": "VARCHAR",
                                "team": {"constructorsChampionships": "BIGINT", "driversChampionships": "BIGINT",
                                         "firstAppareance": "BIGINT", "nationality": "VARCHAR", "teamId": "VARCHAR",
                                         "teamName": "VARCHAR", "url": "VARCHAR"},
                                "time": "VARCHAR"}],
                   "round": "VARCHAR", "time": "VARCHAR", "url": "VARCHAR"}}'
           ) AS d
    FROM landed_lines
)
