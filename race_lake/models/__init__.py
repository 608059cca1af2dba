"""Ratings and machine learning models for drivers, teams and circuits."""
