-- uses: driver_performance_summary
SELECT row_number() OVER (ORDER BY wins DESC, season_year NULLS LAST, driver_Id, team_Id)::INT AS place, *
FROM driver_performance_summary
QUALIFY place <= 10
