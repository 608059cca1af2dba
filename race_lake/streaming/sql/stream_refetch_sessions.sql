WITH marked AS (
    SELECT source_url, load_date_time, len(races.results) > 0 AS has_results,
           epoch_us(load_date_time) - lag(epoch_us(load_date_time)) OVER loads > 30 * 60 * 1000000 AS after_gap
    FROM raw_race
    WINDOW loads AS (PARTITION BY source_url ORDER BY load_date_time)
)
SELECT source_url, min(load_date_time) AS first_load, max(load_date_time) AS last_load, count(*) AS payloads,
       count(*) FILTER (has_results) AS with_results
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY source_url ORDER BY load_date_time) AS gaps FROM marked)
GROUP BY source_url, gaps
HAVING count(*) > 1
