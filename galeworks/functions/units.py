"""Unit conversions and plausible ranges for weather measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

PLAUSIBLE_TEMPERATURE_C = (-90, 60)
PLAUSIBLE_HUMIDITY_PERCENT = (0, 100)


def _scale(value: Column, divisor: int, zero_is_null: bool) -> Column:
    return when(value != 0, value / divisor) if zero_is_null else value / divisor


def pressure_hpa(pascals: Column, zero_is_null: bool = True) -> Column:
    """Convert pascals to hectopascals. By default, zero is treated as a missing reading."""
    return _scale(pascals, 100, zero_is_null)


def visibility_km(metres: Column, zero_is_null: bool = True) -> Column:
    """Convert metres to kilometres. By default, zero is treated as a missing reading."""
    return _scale(metres, 1000, zero_is_null)
