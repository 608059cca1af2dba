-- uses: payloads = landed_payloads, track_type_rows = ingest_track_types
-- uses: fact_race_results, driver_performance_summary, team_performance_summary, circuit_summary
SELECT 'raw_race' AS dataset, 'bronze' AS layer, count(*) AS row_count, NULL::DOUBLE AS points FROM payloads
UNION ALL SELECT 'circuit_track_type', 'bronze', count(*), NULL FROM track_type_rows
UNION ALL SELECT 'race_results_unnested', 'bronze', count(*), sum(driver_Race_Points) FROM results
UNION ALL SELECT 'race_drivers', 'bronze', count(*), NULL FROM driver_occurrences
UNION ALL SELECT 'race_teams', 'bronze', count(*), NULL FROM team_occurrences
UNION ALL SELECT 'race_circuits', 'bronze', count(*), NULL FROM circuit_occurrences
UNION ALL SELECT 'fact_race_results', 'curated', count(*), sum(driver_Race_Points) FROM fact_race_results
UNION ALL SELECT 'dim_drivers', 'curated', count(*), NULL FROM dim_drivers
UNION ALL SELECT 'dim_teams', 'curated', count(*), NULL FROM dim_teams
UNION ALL SELECT 'dim_circuits', 'curated', count(*), NULL FROM dim_circuits
UNION ALL SELECT 'driver_performance_summary', 'gold', count(*), sum(total_points) FROM driver_performance_summary
UNION ALL SELECT 'team_performance_summary', 'gold', count(*), sum(total_points) FROM team_performance_summary
UNION ALL SELECT 'circuit_summary', 'gold', count(*), NULL FROM circuit_summary
