"""Health reports for the weather service, topics and stations."""
