"""Spark ML models trained on the archived data."""
