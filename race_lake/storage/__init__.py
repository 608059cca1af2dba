"""Storage layer: the Parquet warehouse, catalog registration and scratch space."""
