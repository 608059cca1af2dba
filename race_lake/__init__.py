"""A Spark lakehouse for motor-racing results: ingestion, current state, summaries and analytics."""

__version__ = "0.1.0"
