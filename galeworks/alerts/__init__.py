"""Weather alert enrichment, analysis and verification against observations."""
