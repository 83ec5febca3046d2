"""Build observation and alert messages from a city list and weather service responses."""
