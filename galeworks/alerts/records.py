"""Deduplicate archived poll records into alerts.

An alert appears in every poll of every city it covers, and its revisions share the same id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from galeworks.functions.times import instant
from galeworks.operators.ranking import earliest, latest
from galeworks.operators.rows import with_expensive_columns
from galeworks.schemas import ALERT_KEY


def drop_null_keys(records: DataFrame, keys: Sequence[str] = ALERT_KEY) -> DataFrame:
    """Rename ``id`` to ``alert_id`` and drop records with a null in any of ``keys``."""
    not_null_filter = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return records.withColumnRenamed("id", "alert_id").filter(not_null_filter)


def get_first_records(
    records: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return ``keys``, ``seq`` and ``columns`` from the first record for each key."""
    return earliest(
        drop_null_keys(records, keys).select(*keys, "seq", *columns), keys, ["seq"]
    )


def get_latest_records(
    records: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return ``keys``, ``seq`` and ``columns`` from the latest record for each key."""
    return latest(
        drop_null_keys(records, keys).select(*keys, "seq", *columns), keys, ["seq"]
    )


def get_effective_periods(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest severity and effective period, where ``effective < expires``."""
    latest_records = get_latest_records(
        records, keys, "severity", "effective", "expires"
    ).drop("seq")
    parsed = with_expensive_columns(
        latest_records, effective=instant("effective"), expires=instant("expires")
    )
    return parsed.filter("effective < expires")
