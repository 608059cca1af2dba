-- uses: dim_circuits
SELECT * FROM dim_circuits
