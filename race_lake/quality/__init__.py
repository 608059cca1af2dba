"""Data quality checks for landed files, loaded history and cross-layer consistency."""
