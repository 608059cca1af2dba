-- Every element of every result list. recency is 1 for the newest.
-- uses: typed_payloads
SELECT *,
       CASE WHEN regexp_full_match(result.position, ' *[+-]?\d+ *') THEN try_cast(result.position AS INT) END AS rank,
       row_number() OVER (ORDER BY payload_recency, result_index DESC) AS recency
FROM (
    SELECT payload_id, file_name, load_date_time, payload_recency, season_year, race_Id, race_Round, race_Date,
           races.raceName AS race_Name, races.time AS race_Time, circuit.circuitId AS circuit_Id,
           unnest(races.results) AS result, (generate_subscripts(races.results, 1) - 1)::INT AS result_index
    FROM typed_payloads
)
