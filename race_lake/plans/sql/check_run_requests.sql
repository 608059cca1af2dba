SELECT request_id, coalesce(job_mode, 'run') AS run_mode,
       CASE WHEN coalesce(season_requested, '') = '' OR coalesce(round_requested, '') = '' THEN 'missing_parameter'
            WHEN run_mode NOT IN ('run', 'validate') THEN 'bad_mode'
            WHEN full_refresh IS NOT NULL AND full_refresh_all THEN 'two_refreshes'
            WHEN run_mode = 'validate' AND (full_refresh IS NOT NULL OR full_refresh_all) THEN 'refresh_needs_run'
            WHEN full_refresh NOT IN (
                'raw_race', 'circuit_track_type', 'race_results_unnested', 'race_drivers', 'race_teams',
                'race_circuits', 'fact_race_results', 'dim_drivers', 'dim_teams', 'dim_circuits',
                'driver_performance_summary', 'team_performance_summary', 'circuit_summary'
            ) THEN 'unknown_dataset'
       END AS problem,
       CASE WHEN problem IS NULL
            THEN 'https://feed.example/api/' || season_requested || '/' || round_requested || '/race'
       END AS source_url
FROM run_requests
