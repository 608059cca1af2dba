"""Table maintenance: merges, backfills, version histories, compaction and exports."""
