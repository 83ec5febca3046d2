"""Column expressions for timestamps, JSON strings, city names, units and alert severity."""
