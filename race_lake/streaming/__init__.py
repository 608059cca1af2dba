"""Structured Streaming jobs that process all new data, checkpoint their progress and stop."""
