-- uses: results
SELECT * EXCLUDE (file_name, recency, rank, retired) FROM results
