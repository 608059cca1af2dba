-- What must be read back after landing the history as JSON, file names aside.
SELECT url, season, races.raceId AS race_Id, races.raceName AS race_Name, len(races.results)::INT AS result_count,
       list_sum([result.points FOR result IN races.results])::BIGINT AS points
FROM raw_race
