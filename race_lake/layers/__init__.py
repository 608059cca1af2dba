"""Transformations from raw payloads to prepared, curated and summary tables."""
