"""Lag, lead and running aggregates per key, without sending all rows of a key to one task.

A plain window sorts all rows of a key in one task. Here a key's rows are split into consecutive
slices. Each slice has its own window and is also aggregated to one summary row. A second window,
over the summaries only, gives each slice the contribution of the key's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from galeworks.functions.times import DAY, time_bucket
from galeworks.operators.skew import HotKeys
from galeworks.schemas import TIMESTAMP

_SLICE_COLUMN = "_slice"
_FIRST_SLICE = -(2**63)
_SAMPLES_PER_SLICE = 64

_WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class Fold:
    """An associative aggregate that ignores nulls, with a function to merge two partial results."""

    over_rows: Callable[[Column], Column]
    of_pair: Callable[[Column, Column], Column]


SUM = Fold(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = Fold(F.min, least)
MAX = Fold(F.max, greatest)


@dataclass(frozen=True)
class Scan:
    """The definition of one output column of :meth:`SlicedWindow.scan`.

    Attributes:
        value: Input expression evaluated for each row.
        within: Window function over the values in the row's own slice.
        summary: Aggregates a slice, given its value and ordering columns.
        beyond: Window function over the summaries of the key's other slices.
        combine: Merges the ``within`` and ``beyond`` results.
        finish: Converts the merged result to the output value.
    """

    value: Column
    within: _WindowFunction
    summary: Callable[[Column, Column], Column]
    beyond: _WindowFunction
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result


def _offset_scan(
    value: Column | str, offset_func: Callable, summary_func: Callable
) -> Scan:
    def apply_offset(wrapped: Column, window: WindowSpec) -> Column:
        return offset_func(wrapped).over(window)

    # Wrap the value in a struct to distinguish a null in the adjacent row from a missing row.
    value = col(value) if isinstance(value, str) else value
    return Scan(
        value=struct(value.alias("boxed")),
        within=apply_offset,
        summary=summary_func,
        beyond=apply_offset,
        combine=coalesce,
        finish=lambda wrapped: wrapped["boxed"],
    )


def _running_window_function(fold: Fold, frame_end: int) -> _WindowFunction:
    frame = (Window.unboundedPreceding, frame_end)
    return lambda value, window: fold.over_rows(value).over(window.rowsBetween(*frame))


def _fold_scan(
    fold: Fold, value: Column | str, within: _WindowFunction, beyond: _WindowFunction
) -> Scan:
    return Scan(
        value=col(value) if isinstance(value, str) else value,
        within=within,
        summary=lambda column, _order: fold.over_rows(column),
        beyond=beyond,
        combine=fold.of_pair,
    )


def previous(value: Column | str) -> Scan:
    """Build a lag scan: ``value`` from the key's previous row, or null for its first row."""
    return _offset_scan(value, lag, max_by)


def following(value: Column | str) -> Scan:
    """Build a lead scan: ``value`` from the key's next row, or null for its last row."""
    return _offset_scan(value, lead, min_by)


def before(fold: Fold, value: Column | str) -> Scan:
    """Build a scan that aggregates the key's preceding rows, excluding the current row."""
    return _fold_scan(
        fold,
        value,
        within=_running_window_function(fold, -1),
        beyond=_running_window_function(fold, -1),
    )


def running_aggregate(fold: Fold, value: Column | str) -> Scan:
    """Build a scan that aggregates the key's preceding rows and the current row."""
    return _fold_scan(
        fold,
        value,
        within=_running_window_function(fold, 0),
        beyond=_running_window_function(fold, -1),
    )


def total_aggregate(fold: Fold, value: Column | str) -> Scan:
    """Build a scan that aggregates all rows of the key."""
    aggregate_preceding = _running_window_function(fold, -1)

    def aggregate_other_slices(summary: Column, window: WindowSpec) -> Column:
        desc_window = window.orderBy(desc(_SLICE_COLUMN))
        return fold.of_pair(
            aggregate_preceding(summary, window),
            aggregate_preceding(summary, desc_window),
        )

    return _fold_scan(
        fold,
        value,
        within=_running_window_function(fold, Window.unboundedFollowing),
        beyond=aggregate_other_slices,
    )


def row_number() -> Scan:
    """Build a scan that numbers the rows of each key, starting at 1."""
    return running_aggregate(SUM, lit(1))


def _position(df: DataFrame, order: Sequence[str]) -> Column:
    """Build a sort key from numeric and timestamp ``order`` columns, as a struct of numbers."""
    is_timestamp = {name: df.schema[name].dataType == TIMESTAMP for name in order}
    return struct(
        *(unix_micros(name) if is_timestamp[name] else name for name in order)
    )


def _estimate_slice_bounds(
    df: DataFrame, position: Column, row_count: int, num_slices: int
) -> list[Row]:
    """Estimate bounds that split ``df`` into roughly equal slices, using a bounded sample."""
    sample_df = df.sample(min(1.0, _SAMPLES_PER_SLICE * num_slices / row_count), seed=0)
    positions_df = sample_df.select(sort_array(collect_list(position)).alias("drawn"))
    bounds_expr = (
        f"filter(drawn, (position, n) -> n % ceil(size(drawn) / {num_slices}) = 0)"
    )
    return positions_df.selectExpr(bounds_expr).first()[0]


def _to_struct_literal(position: Row) -> str:
    literals = (
        f"{number!r}{'D' if isinstance(number, float) else 'L'}" for number in position
    )
    return f"struct({', '.join(literals)})"


def _count_bounds_below(position: Column, bounds: Sequence[Row]) -> Column:
    """Count the sorted ``bounds`` that are less than ``position``, using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = expr(f"array({', '.join(map(_to_struct_literal, bounds))})")
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def bisect(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds_array, index + step) < target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(-1), advance) + 1

    # Wrap the position in a single-element array so it is evaluated once, not at every step.
    return transform(array(position), bisect)[0]


@dataclass(frozen=True)
class SlicedWindow:
    """An ordered window partitioned by non-null ``keys`` and optionally split into slices.

    ``slices`` must be non-decreasing along ``order``. It is null for keys that are not split, and
    ``None`` if no key is split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slices: Column | None

    @classmethod
    def by_day(cls, keys: Sequence[str], order: Sequence[str]) -> SlicedWindow:
        """Slice by the day of ``order[0]``. Slice size is bounded if rows are unique per second."""
        # A non-nullable slice adds no filter, so both sides of the scan's join share their input.
        return cls(keys, order, coalesce(time_bucket(order[0], DAY), lit(_FIRST_SLICE)))

    @classmethod
    def measured(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SlicedWindow:
        """Slice only the hot keys of ``df``, at quantiles of a numeric or timestamp ``order``."""
        hot_keys = HotKeys.of(df, keys)
        if not hot_keys.row_count:
            return cls(keys, order, None)
        position = _position(df, order)
        bounds = _estimate_slice_bounds(
            df.filter(hot_keys.holds_row()),
            position,
            hot_keys.row_count,
            hot_keys.pieces,
        )
        return cls(
            keys,
            order,
            when(hot_keys.holds_row(), _count_bounds_below(position, bounds)),
        )

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` on the key and order columns.

        Without hot keys this shares its shuffle with the scan. With hot keys, each task
        deduplicates before any shuffle, since duplicates cannot be split across slices.
        """
        if self.slices is None:
            return df.repartition(*self.keys).dropDuplicates([*self.keys, *self.order])
        return df.dropDuplicates([*self.order, *self.keys])

    def scan(self, df: DataFrame, **outputs: Scan) -> DataFrame:
        """Add a column to ``df`` for each scan in ``outputs``."""
        if self.slices is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {
                    name: spec.finish(spec.within(spec.value, window))
                    for name, spec in outputs.items()
                }
            )

        sliced_df = df.withColumn(_SLICE_COLUMN, self.slices)
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        partial_df = sliced_df.withColumns(
            {
                name: spec.within(spec.value, slice_window)
                for name, spec in outputs.items()
            }
        )
        joined_df = partial_df.join(
            self._beyond_slices(sliced_df, outputs), [*self.keys, _SLICE_COLUMN], "left"
        )
        results = {
            name: spec.finish(spec.combine(col(name), col(f"_beyond.{name}")))
            for name, spec in outputs.items()
        }
        return joined_df.withColumns(results).drop(_SLICE_COLUMN, "_beyond")

    def _beyond_slices(
        self, sliced_df: DataFrame, outputs: dict[str, Scan]
    ) -> DataFrame:
        """Compute, per slice, the contribution of the key's other slices to each output."""
        sort_key = col(self.order[0]) if len(self.order) == 1 else struct(*self.order)
        summaries_df = (
            sliced_df.filter(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *(
                    spec.summary(spec.value, sort_key).alias(name)
                    for name, spec in outputs.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        cross_slice_columns = (
            spec.beyond(col(name), summary_window).alias(name)
            for name, spec in outputs.items()
        )
        return summaries_df.select(
            *self.keys, _SLICE_COLUMN, struct(*cross_slice_columns).alias("_beyond")
        )
