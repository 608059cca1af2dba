-- uses: payloads = landed_payloads, typed_payloads
SELECT file_name, payload_id AS line_number, source_url, season_requested, round_requested, load_date_time,
       url, season, race_Id, race_Date, len(races.results)::INT AS result_count
FROM typed_payloads
