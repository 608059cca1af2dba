"""Definitions, configuration and entry points for the pipeline runs that update the thirteen datasets."""
