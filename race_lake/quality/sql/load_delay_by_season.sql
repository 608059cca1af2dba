-- uses: typed_payloads
SELECT season_year, count(*) AS races, count(*) FILTER (delay < 0) AS loaded_early,
       count(*) FILTER (delay BETWEEN 0 AND 1) AS loaded_on_time, count(*) FILTER (loads > 1) AS reloaded,
       quantile_cont(delay, 0.5) AS median_delay_days, quantile_cont(delay, 0.95) AS p95_delay_days,
       max(delay) AS max_delay_days
FROM (
    SELECT season_year, count(*) OVER race AS loads,
           (timezone('UTC', min(load_date_time) OVER race)::DATE - race_Date)::INT AS delay
    FROM typed_payloads
    WHERE race_Id IS NOT NULL AND len(races.results) > 0
    WINDOW race AS (PARTITION BY race_Id)
    QUALIFY payload_recency = min(payload_recency) OVER race
)
WHERE delay IS NOT NULL
GROUP BY season_year
