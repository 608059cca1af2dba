-- uses: typed_payloads
SELECT payload_id, url AS api_url, season AS season_year, race_Round, race_Date, races.time AS race_Time, race_Id,
       races.raceName AS race_Name, len(races.circuit)::INT AS circuit_count, len(races.results)::INT AS result_count,
       load_date_time
FROM typed_payloads
