"""Alert severities. Matching is case- and whitespace-sensitive; other values count as unknown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit

# Severities in ascending order. The alert table stores only the serious ones.
SEVERITIES = ("Minor", "Moderate", "Severe", "Extreme")
SERIOUS_SEVERITIES = SEVERITIES[1:]
MIN_SERIOUS_LEVEL = 2


def severity_level(severity: Column | str = "severity") -> Column:
    """Map a severity to a level from 1 (Minor) to 4 (Extreme), or 0 if it is unknown or null."""
    severity = col(severity) if isinstance(severity, str) else severity
    return coalesce(array_position(lit(list(SEVERITIES)), severity), lit(0)).cast("int")


def is_serious(severity: str = "severity") -> Column:
    """Return whether the severity is Moderate, Severe or Extreme; null for a null severity."""
    return col(severity).isin(*SERIOUS_SEVERITIES)
