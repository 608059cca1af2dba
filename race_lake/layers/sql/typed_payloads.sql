-- Payloads with their typed header. payload_recency is 1 for the newest.
-- uses: payloads
SELECT *,
       races.raceId AS race_Id,
       try_cast(season AS INT) AS season_year,
       CASE WHEN regexp_full_match(races.round, ' *[+-]?\d+ *') THEN try_cast(races.round AS INT) END AS race_Round,
       CASE WHEN regexp_full_match(races.date, '\d{4}-\d\d-\d\d') AND races.date >= '0001'
            THEN try_cast(races.date AS DATE) END AS race_Date,
       races.circuit[1] AS circuit,
       row_number() OVER (ORDER BY load_date_time DESC, file_name DESC NULLS LAST, payload_id DESC) AS payload_recency
FROM payloads
