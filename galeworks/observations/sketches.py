"""Single-pass, bounded-memory approximate aggregations over the observation archive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from galeworks.functions.times import utc_day
from galeworks.observations.averages import filter_known_cities
from galeworks.schemas import AVG_COLUMN_BY_MEASURE

# Partial sketches are merged in two stages so that no single task receives them all.
_MERGING_TASKS = 256


def estimate_measure_quantiles(
    observations: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate p05, p50 and p95 of the four averaged measures per UTC arrival date."""
    accuracy = math.ceil(1 / rank_error)
    agg_exprs = (
        expr(
            f"struct(count({measure}) AS value_count, "
            f"percentile_approx({measure}, array(0.05, 0.5, 0.95), {accuracy}) AS points) AS {measure}"
        )
        for measure in AVG_COLUMN_BY_MEASURE
    )
    return (
        observations.groupBy(utc_day("arrival_ts").alias("utc_day"))
        .agg(*agg_exprs)
        .unpivot("utc_day", list(AVG_COLUMN_BY_MEASURE), "measure", "summary")
        .filter("summary.value_count > 0")
        .selectExpr(
            "utc_day",
            "measure",
            "summary.value_count",
            "summary.points[0] AS p05",
            "summary.points[1] AS p50",
            "summary.points[2] AS p95",
        )
    )


def find_hot_cities(
    observations: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all cities with at least ``min_share`` of the rows, none below ``min_share - error``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. Both
    guarantees hold because the sketch is sized for less than half of ``error`` and the threshold
    is midway between the two bounds.
    """
    num_counters = math.ceil(10 / error)
    top_k = math.ceil(1 / (min_share - error))
    return (
        filter_known_cities(observations)
        .groupBy(spark_partition_id() % _MERGING_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate(city, {num_counters}) AS sketch"),
            count("*").alias("total_rows"),
        )
        # Group by a constant so that empty input, with no sketches to combine, yields no row.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .toDF("city", "estimated_rows", "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * (min_share - error / 2))
    )
