SELECT payload_id, url, source_url, season_requested, round_requested,
       nullif(regexp_extract(url, '/(\d+)/(\d+)/race$', 1), '') AS season_recovered,
       nullif(regexp_extract(url, '/(\d+)/(\d+)/race$', 2), '') AS round_recovered,
       count(*) OVER (PARTITION BY load_date_time) AS loaded_together
FROM raw_race
QUALIFY url <> source_url
