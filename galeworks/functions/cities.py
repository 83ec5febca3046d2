"""Convert between city keys (used by alerts) and display names (used by observations)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    translate,
)


def display_name(city_key: Column | str) -> Column:
    """Replace underscores with spaces and apply title case: o'dell_bay becomes O'Dell Bay."""
    tokens = regexp_extract_all(translate(city_key, "_", " "), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def city_key(name: Column | str) -> Column:
    """Lowercase a display name and replace spaces with underscores."""
    return replace(lower(name), lit(" "), lit("_"))
