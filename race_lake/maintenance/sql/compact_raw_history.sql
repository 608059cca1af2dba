WITH marked AS (
    SELECT payload_id, races.raceId AS race_Id, load_date_time,
           races.raceId IS NULL OR (season, races) IS DISTINCT FROM lag((season, races)) OVER reloads AS starts
    FROM raw_race
    WINDOW reloads AS (PARTITION BY races.raceId ORDER BY load_date_time, payload_id)
)
SELECT last(payload_id ORDER BY load_date_time, payload_id) AS payload_id, race_Id,
       max(load_date_time) AS load_date_time, min(load_date_time) AS first_loaded, count(*) AS copies
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY race_Id ORDER BY load_date_time, payload_id) AS stretch FROM marked)
GROUP BY race_Id, stretch
