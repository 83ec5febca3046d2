"""Select the first or last rows by sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from galeworks.schemas import BOOLEAN, DOUBLE, INT, LONG, TIMESTAMP

_FIXED_WIDTH_TYPES = (BOOLEAN, DOUBLE, INT, LONG, TIMESTAMP)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep_last: bool,
    extra: Sequence[Column],
) -> DataFrame:
    """Select one row per key with the cheapest of three strategies, all of which reduce map-side."""
    agg_name = "max_by" if keep_last else "min_by"
    value_columns = {
        field.name: field.dataType for field in rows.schema if field.name not in keys
    }
    if len(order) == 1 and all(
        data_type in _FIXED_WIDTH_TYPES for data_type in value_columns.values()
    ):
        agg_exprs = (
            expr(f"{agg_name}({name}, {order[0]}) AS {name}") for name in value_columns
        )
        return rows.groupBy(*keys).agg(*agg_exprs, *extra)

    # The other strategies sort by key. A leading hash avoids comparing IDs with a long common prefix.
    hashed_df = rows.withColumn("_hash", xxhash64(*keys))
    if extra:
        row_expr = f"{agg_name}(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS _row"
        aggregated_df = hashed_df.groupBy("_hash", *keys).agg(expr(row_expr), *extra)
        return aggregated_df.selectExpr(
            *keys, "_row.*", *aggregated_df.columns[-len(extra) :]
        )
    window = Window.partitionBy("_hash", *keys).orderBy(
        *map(desc if keep_last else asc, order)
    )
    ranked_df = hashed_df.withColumn("_rank", row_number().over(window))
    return ranked_df.filter("_rank = 1").selectExpr(*keys, *value_columns)


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra: Column
) -> DataFrame:
    """Return the latest row for each key, plus any ``extra`` aggregates over all its rows.

    Rows that tie on ``order`` must be duplicates. A single order column must be non-null; with
    several, nulls sort first. Rows are reduced map-side, so a hot key shuffles one row per task.
    """
    return _select_row_per_key(rows, keys, order, True, extra)


def earliest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra: Column
) -> DataFrame:
    """Return the earliest row for each key; see :func:`latest`."""
    return _select_row_per_key(rows, keys, order, False, extra)


def preview(df: DataFrame, keys: Sequence[str], num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows by key with a 1-based ``row_no``, avoiding a full sort."""
    fields = [*keys, *(name for name in df.columns if name not in keys)]
    head_df = df.orderBy(*keys).limit(num_rows)
    collected_df = head_df.agg(sort_array(collect_list(struct(*fields))).alias("head"))
    numbered_df = collected_df.selectExpr("posexplode(head)").selectExpr(
        "pos + 1 AS row_no", "col.*"
    )
    return numbered_df.select("row_no", *df.columns)
