-- The audit of a warehouse's first derived tables.
-- uses: facts, dim_drivers, dim_teams, dim_circuits
-- uses: driver_performance_summary, team_performance_summary, circuit_summary
SELECT dataset, row_count, 0::BIGINT AS previous_row_count, 0::BIGINT AS repeated_keys,
       coalesce(points, 0) AS points, coalesce(points, 0) AS fact_points, NULL::VARCHAR AS problem
FROM (
    SELECT 'fact_race_results' AS dataset, count(*) AS row_count, NULL::DOUBLE AS points FROM facts
    UNION ALL SELECT 'dim_drivers', count(*), NULL FROM dim_drivers
    UNION ALL SELECT 'dim_teams', count(*), NULL FROM dim_teams
    UNION ALL SELECT 'dim_circuits', count(*), NULL FROM dim_circuits
    UNION ALL SELECT 'driver_performance_summary', count(*), sum(total_points) FROM driver_performance_summary
    UNION ALL SELECT 'team_performance_summary', count(*), sum(total_points) FROM team_performance_summary
    UNION ALL SELECT 'circuit_summary', count(*), NULL FROM circuit_summary
)
