"""Sources and sinks: datasets, topics, keyed tables, databases and the weather service."""
