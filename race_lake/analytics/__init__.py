"""Reports over the curated tables: standings, careers, teams, circuits and entity resolution."""
