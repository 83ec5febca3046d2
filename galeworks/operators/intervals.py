"""Per-key temporal joins and aggregations on points and periods, without all-pairs comparison.

Times are whole seconds. A period runs from ``start`` (inclusive) to ``end`` (exclusive). Inputs are
first reduced to one row per key and second, which bounds the work per key and day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from galeworks.functions.times import (
    DAY,
    MINUTE,
    elapsed_time,
    add_seconds,
    time_bucket,
)
from galeworks.operators.ordered import (
    MAX,
    Fold,
    SlicedWindow,
    before,
    running_aggregate,
)
from galeworks.operators.skew import skew_join, salted_join
from galeworks.session import checkpoint_dataframe

# Widths in seconds of the cells in which points are pre-aggregated. Each divides the next.
_CELL_WIDTHS = (1, 5 * MINUTE, DAY, 128 * DAY)
# Sentinel end time, in epoch seconds, for open-ended periods.
_UNBOUNDED_TIME = 2**53


def merge_periods(
    periods: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge overlapping or adjacent periods per key into ``start``, ``end``, ``period_count``."""
    periods_by_start = checkpoint_dataframe(
        periods.groupBy(*keys, start).agg(
            F.max(end).alias(end), count("*").alias("period_count")
        )
    )
    window = SlicedWindow.measured(periods_by_start, keys, [start])
    max_end_df = window.scan(periods_by_start, _reach=before(MAX, end))
    merged_start = expr(
        f"CASE WHEN _reach IS NULL OR _reach < {start} THEN {start} END"
    )
    return (
        window.scan(max_end_df, _opened=running_aggregate(MAX, merged_start))
        .groupBy(*keys, col("_opened").alias(start))
        .agg(F.max(end).alias(end), F.sum("period_count").alias("period_count"))
    )


def find_uncovered_points(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
) -> DataFrame:
    """Return the ``points`` not covered by any period with the same key.

    A null ``start`` or ``end`` is unbounded. A point is covered if it precedes the maximum end of
    the periods that start at or before it.
    """
    period_starts = periods.groupBy(*keys, col(start).alias(time)).agg(
        F.max(coalesce(unix_seconds(end), lit(_UNBOUNDED_TIME))).alias("_end")
    )
    events = checkpoint_dataframe(
        points.unionByName(period_starts, allowMissingColumns=True)
    )
    max_end_df = SlicedWindow.by_day(keys, [time, "_is_point"]).scan(
        events.withColumn("_is_point", isnull("_end")),
        _reach=running_aggregate(MAX, "_end"),
    )
    is_uncovered = f"_is_point AND (_reach IS NULL OR _reach <= unix_seconds({time}))"
    return max_end_df.filter(is_uncovered).select(*points.columns)


def as_of_join(
    rows: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    time: str,
    salt_col: str,
) -> DataFrame:
    """Left-join each row to the latest point with the same key at or before ``as_of_col``.

    ``rows`` is read several times. ``salt_col`` salts the join and should distinguish rows that
    share a key and lookup time.
    """
    value_cols = [time, *(name for name in points.columns if name not in (*keys, time))]
    point_events = points.select(
        *keys, col(time).alias(as_of_col), struct(*value_cols).alias("_point")
    )
    lookup_keys = rows.select(*keys, as_of_col).distinct()
    events = point_events.unionByName(lookup_keys, allowMissingColumns=True)
    events = events.withColumn("_is_question", col("_point").isNull())
    lookup_df = (
        SlicedWindow.by_day(keys, [as_of_col, "_is_question"])
        .scan(events, _answer=running_aggregate(MAX, "_point"))
        .filter("_is_question")
        .select(*keys, as_of_col, "_answer.*")
    )
    return salted_join(rows, lookup_df, [*keys, as_of_col], salt_col, "left")


def with_next_point(
    points: DataFrame, keys: Sequence[str], time: str, seconds: int
) -> DataFrame:
    """Add a ``next`` struct with the key's following point, if it is at most ``seconds`` later.

    The window is partitioned into time buckets of ``4 * seconds``. Each bucket also receives a copy
    of the first quarter of the next one, so that ``lead`` works across bucket boundaries.
    """
    bucket_width = 4 * seconds
    bucket = time_bucket(time, bucket_width)
    target_buckets = explode(
        sequence(time_bucket(add_seconds(time, -seconds), bucket_width), bucket)
    )
    point_struct = struct(*(name for name in points.columns if name not in keys))
    next_point = lead(point_struct).over(
        Window.partitionBy(*keys, "_block").orderBy(time)
    )
    paired_df = points.withColumn("_block", target_buckets).withColumn(
        "next", next_point
    )
    next_in_range = when(elapsed_time(time, f"next.{time}") <= seconds, col("next"))
    return (
        paired_df.filter(col("_block") == bucket)
        .withColumn("next", next_in_range)
        .drop("_block")
    )


def _cells_of_point(time: str) -> Column:
    """Explode ``time`` into its cell at each width, with the next wider cell as the parent."""
    cells = []
    for width, parent_width in zip(_CELL_WIDTHS, (*_CELL_WIDTHS[1:], None)):
        parent = (
            f"floor(unix_seconds({time}) / {parent_width})" if parent_width else "0L"
        )
        cell = f"floor(unix_seconds({time}) / {width})"
        cells.append(f"struct({width} AS _width, {parent} AS _parent, {cell} AS _cell)")
    return expr(f"inline(array({', '.join(cells)}))")


def _split_period_into_cell_ranges(start: str, end: str) -> Column:
    """Split a period into disjoint, possibly empty ranges ``[_first, _stop)`` of sibling cells.

    Each width covers the head and tail of the period that the next wider cells do not cover.
    """
    start_sec = f"unix_seconds({start})"
    end_sec = f"unix_seconds({end})"
    ranges = []
    for width, parent_width in zip(_CELL_WIDTHS, _CELL_WIDTHS[1:]):
        first = f"ceil({start_sec} / {width})"
        stop = f"floor({end_sec} / {width})"
        head_stop = f"least({stop}, ceil({start_sec} / {parent_width}) * {parent_width // width})"
        tail_first = f"greatest({head_stop}, floor({end_sec} / {parent_width}) * {parent_width // width})"
        ranges.append((width, f"floor({start_sec} / {parent_width})", first, head_stop))
        ranges.append((width, f"floor({end_sec} / {parent_width})", tail_first, stop))
    max_width = _CELL_WIDTHS[-1]
    ranges.append(
        (
            max_width,
            "0L",
            f"ceil({start_sec} / {max_width})",
            f"floor({end_sec} / {max_width})",
        )
    )
    template = "struct({} AS _width, {} AS _parent, {} AS _first, {} AS _stop)"
    return expr(
        f"inline(array({', '.join(template.format(*cell_range) for cell_range in ranges)}))"
    )


def aggregate_over_periods(
    periods: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    aggregates: Mapping[str, tuple[Fold, Column | str]],
) -> DataFrame:
    """Add to each distinct period the aggregates over the points within it that share its key.

    Points are pre-aggregated into cells of one second, five minutes, one day and 128 days. A period
    then joins to a few hundred cells at each end, regardless of how many points it contains, and
    salting distributes the periods of a hot key across tasks. Aggregates are null for periods with
    no points. Every period must start before it ends.
    """
    cell_aggregates = (
        points.select("*", _cells_of_point(time))
        .groupBy(*keys, "_width", "_parent", "_cell")
        .agg(
            *(
                agg.over_rows(value).alias(name)
                for name, (agg, value) in aggregates.items()
            )
        )
    )
    periods = checkpoint_dataframe(periods)
    cell_ranges = periods.select(
        "*", xxhash64("*").alias("_period"), _split_period_into_cell_ranges(start, end)
    )
    # Catalyst pushes the range filter below into the join condition.
    joined_df = salted_join(
        cell_ranges.filter("_first < _stop"),
        cell_aggregates,
        [*keys, "_width", "_parent"],
        "_period",
    )
    return (
        joined_df.filter("_cell >= _first AND _cell < _stop")
        .unionByName(periods, allowMissingColumns=True)
        .groupBy(*periods.columns)
        .agg(
            *(
                agg.over_rows(col(name)).alias(name)
                for name, (agg, _) in aggregates.items()
            )
        )
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    seconds: int,
) -> DataFrame:
    """Join rows with the same key whose timestamps are at most ``seconds`` apart.

    The join key includes a time bucket of ``seconds // 3``, so a hot key is distributed across its
    buckets and about six in seven candidate pairs match. A bucket that is skewed on either side is
    split further.
    """
    bucket_width = max(seconds // 3, 1)
    bucket_bounds = [
        time_bucket(add_seconds(left_time, offset), bucket_width)
        for offset in (-seconds, seconds)
    ]
    left_buckets = explode(sequence(*bucket_bounds))
    right_bucket = time_bucket(right_time, bucket_width)
    left = left.select("*", xxhash64("*").alias("_left"), left_buckets.alias("_slot"))
    right = right.select(
        "*", xxhash64("*").alias("_right"), right_bucket.alias("_slot")
    )
    return (
        skew_join(left, right, [*keys, "_slot"], ("_left", "_right"))
        .filter(F.abs(unix_seconds(left_time) - unix_seconds(right_time)) <= seconds)
        .drop("_slot", "_left", "_right")
    )
