"""Rolling statistics over a trailing time window for every row of a time series.

Time is bucketed into blocks of the window length, so every window is a suffix of one block followed
by a prefix of the next. Both parts are running aggregates. This takes linear time where a sliding
frame takes quadratic time, and a task never holds more than two blocks of a key.

A series must have at most one row per key and whole second.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    unix_seconds,
    var_pop,
    when,
)

from galeworks.functions.times import time_bucket
from galeworks.operators.ordered import SUM

_Aggregates = Mapping[str, tuple[Callable[[Column], Column], str]]


def _with_partial_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    window_seconds: int,
    aggregates: _Aggregates,
    with_own_row: bool,
) -> DataFrame:
    """Add partial aggregates ``_old_<name>`` (previous block) and ``_new_<name>`` (current block).

    The window is (t - window_seconds, t] if ``with_own_row``, otherwise [t - window_seconds, t).
    """
    is_carryover = col("_carried")
    exploded_df = df.withColumn("_carried", explode(lit([False, True]))).withColumns(
        {
            "_block": time_bucket(time_column, window_seconds)
            + is_carryover.cast("int"),
            "_phase": pmod(unix_seconds(time_column), window_seconds),
        }
    )
    block_window = Window.partitionBy(*keys, "_block")
    desc_window = block_window.orderBy(
        desc("_phase"), is_carryover.asc() if with_own_row else is_carryover.desc()
    )
    desc_window = desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asc_window = block_window.orderBy("_phase")
    asc_window = asc_window.rowsBetween(
        Window.unboundedPreceding, 0 if with_own_row else -1
    )
    previous_block_aggs = {
        f"_old_{name}": agg_func(when(is_carryover, col(column))).over(desc_window)
        for name, (agg_func, column) in aggregates.items()
    }
    current_block_aggs = {
        f"_new_{name}": agg_func(col(column)).over(asc_window)
        for name, (agg_func, column) in aggregates.items()
    }
    return (
        exploded_df.withColumns(previous_block_aggs)
        .filter(~is_carryover)
        .withColumns(current_block_aggs)
    )


def _partial_columns(name: str) -> tuple[Column, Column]:
    return col(f"_old_{name}"), col(f"_new_{name}")


def _sum_partials(name: str) -> Column:
    return SUM.of_pair(*_partial_columns(name))


def with_trailing_means(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    window_seconds: int,
    output_names: Mapping[str, str],
) -> DataFrame:
    """Add ``span_count`` and rolling means over the trailing window, including the current row.

    ``output_names`` maps each input column to the name of its mean column. Nulls are ignored.
    """
    aggregates = {"rows": (F.count, time_column)}
    for column in output_names:
        aggregates |= {
            f"sum_{column}": (F.sum, column),
            f"count_{column}": (F.count, column),
        }
    return _with_partial_aggregates(
        df, keys, time_column, window_seconds, aggregates, with_own_row=True
    ).select(
        *df.columns,
        _sum_partials("rows").alias("span_count"),
        *(
            try_divide(
                _sum_partials(f"sum_{column}"), _sum_partials(f"count_{column}")
            ).alias(name)
            for column, name in output_names.items()
        ),
    )


def with_preceding_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    window_seconds: int,
    value_column: str,
) -> DataFrame:
    """Add rolling ``span_count``, ``span_mean`` and ``span_stddev``, excluding the current row.

    The sample standard deviation is null for fewer than two values and exactly 0 if all are equal.
    """
    agg_funcs = {
        "count": F.count,
        "sum": F.sum,
        "variance": var_pop,
        "min": F.min,
        "max": F.max,
    }
    aggregates = {
        name: (agg_func, value_column) for name, agg_func in agg_funcs.items()
    }
    old_count, new_count = _partial_columns("count")
    old_sum, new_sum = _partial_columns("sum")
    old_variance, new_variance = _partial_columns("variance")
    count = old_count + new_count

    # The total sum of squares is the within-block term plus a term for the difference in means.
    ss_within = SUM.of_pair(old_variance * old_count, new_variance * new_count)
    mean_diff = try_divide(old_sum, old_count) - try_divide(new_sum, new_count)
    ss_between = try_divide(mean_diff * mean_diff * old_count * new_count, count)
    is_constant = least(*_partial_columns("min")) == greatest(*_partial_columns("max"))
    ss_total = when(is_constant, 0.0).otherwise(SUM.of_pair(ss_within, ss_between))
    return _with_partial_aggregates(
        df, keys, time_column, window_seconds, aggregates, with_own_row=False
    ).select(
        *df.columns,
        count.alias("span_count"),
        try_divide(_sum_partials("sum"), count).alias("span_mean"),
        sqrt(try_divide(ss_total, count - 1)).alias("span_stddev"),
    )
