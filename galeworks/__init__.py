"""Batch and streaming Spark pipelines for weather observations, alerts and the alert changelog."""

__version__ = "0.2.0"
