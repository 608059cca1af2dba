-- uses: circuit_occurrences
SELECT * EXCLUDE (payload_recency) FROM circuit_occurrences
