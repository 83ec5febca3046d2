"""Averages, climate summaries and time series of station readings."""
