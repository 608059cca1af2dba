SELECT timezone('UTC', first_day::TIMESTAMP) AS window_start, timezone('UTC', (first_day + 7)::TIMESTAMP) AS window_end,
       count(*) AS payloads, count(*) FILTER (is_unreadable) AS unreadable,
       count(*) FILTER (NOT is_unreadable AND results = 0) AS without_results, sum(results)::BIGINT AS result_rows
FROM (
    SELECT timezone('UTC', load_date_time)::DATE - unnest(range(7))::INT AS first_day,
           races IS NULL AS is_unreadable, coalesce(len(races.results), 0) AS results
    FROM raw_race
)
GROUP BY first_day
