"""Data sources: input tables, watched folders and landed files."""
