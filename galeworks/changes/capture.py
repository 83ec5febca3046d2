"""Derive row-level change records.

Each change has a key, an ``op`` (``c`` insert, ``u`` update, ``d`` delete) and full row images in
the ``row_before`` and ``row_after`` structs. ``row_before`` is null for inserts, and ``row_after``
is null for deletes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from galeworks.operators.ordered import SlicedWindow, previous

IS_VALID_OP = "op IN ('c', 'u', 'd')"


def classify_row_changes(row_images: DataFrame) -> DataFrame:
    """Keep rows whose before and after images differ (null-safe comparison) and add ``op``."""
    return row_images.filter("row_before IS DISTINCT FROM row_after").selectExpr(
        "*", "IF(row_before IS NULL, 'c', IF(row_after IS NULL, 'd', 'u')) AS op"
    )


def diff_versions(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the net changes between two table versions, using the columns of ``new``."""
    row = struct(*new.columns)
    before_images = old.select(*keys, row.alias("row_before"))
    return classify_row_changes(
        before_images.join(
            new.select(*keys, row.alias("row_after")), list(keys), "full"
        )
    )


def derive_upsert_changes(
    upserts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Derive the changes from applying ``upserts`` in order to an empty table.

    A row identical to the previous one for its key is a no-op. Rows of the same key that tie on
    ``order_by`` are assumed to be duplicates.
    """
    row = struct(*(name for name in upserts.columns if name not in order_by))
    window = SlicedWindow.measured(upserts, keys, order_by)
    # Deduplicate first: duplicates are no-ops, and those of a hot row cannot be split across slices.
    if window.slices is not None:
        upserts = window.without_copies(upserts)
    versions = upserts.select(*keys, *order_by, row.alias("row_after"))
    return classify_row_changes(window.scan(versions, row_before=previous("row_after")))


def explode_row_images(changes: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten each non-null image into a row of ``keep_cols``, ``op``, ``image`` and its fields."""
    stack_expr = "stack(2, 'before', row_before, 'after', row_after) AS (image, row)"
    row_images = changes.selectExpr(*keep_cols, "op", stack_expr).filter(
        "row IS NOT NULL"
    )
    return row_images.select(*keep_cols, "op", "image", "row.*")
