"""Helpers for adding columns without name collisions or repeated evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, struct
from pyspark.sql.types import StructType

from galeworks.functions.json_text import parse_json_object


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_expensive_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating them once per row even if filtered on later.

    Catalyst's predicate pushdown inlines a projected expression into the filter, which evaluates
    it again. Generator output is not inlined, so the columns go through a single-row ``explode``.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    struct_name = unique_column_name(rows, "_computed")
    computed_df = rows.select("*", explode(array(values)).alias(struct_name)).drop(
        *columns
    )
    return computed_df.select("*", f"{struct_name}.*").drop(struct_name)


def with_required_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and drop rows where any of them is null."""
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return with_expensive_columns(rows, **columns).filter(not_null_filter)


def decode_json_objects(
    rows: DataFrame, json_column: str, schema: StructType, any_as_text: bool = False
) -> DataFrame:
    """Keep rows where ``json_column`` is a JSON object and add the ``schema`` fields as columns."""
    parsed_df = with_required_columns(
        rows, _object=parse_json_object(json_column, schema, any_as_text)
    )
    return parsed_df.select("*", "_object.*").drop("_object")
