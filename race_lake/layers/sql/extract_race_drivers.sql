-- uses: driver_occurrences
SELECT * EXCLUDE (file_name, recency, birthday_text) FROM driver_occurrences
