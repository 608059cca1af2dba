-- uses: typed_payloads
SELECT *, (frontier - race_Date)::INT AS days_behind,
       CASE WHEN race_Date IS NULL THEN 'undated' WHEN days_behind > 30 THEN 'backfill' ELSE 'live' END AS route
FROM (
    SELECT payload_id, race_Id, race_Date,
           max(race_Date) FILTER (race_Date <= timezone('UTC', load_date_time)::DATE) OVER (
               ORDER BY epoch_us(load_date_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS frontier
    FROM typed_payloads
)
