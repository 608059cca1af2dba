-- uses: payloads = payloads_with_newest_race, team_performance_summary
SELECT * FROM team_performance_summary
