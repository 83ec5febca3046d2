"""Daily HyperLogLog sketches of distinct alerts and cities, mergeable over any date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from galeworks.alerts.records import drop_null_keys
from galeworks.functions.times import utc_day
from galeworks.schemas import ALERT_CITY_KEY

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DISTINCT_COUNT_KEYS = {
    "distinct_alerts": ("alert_id",),
    "distinct_cities": ("city",),
    "distinct_pairs": ALERT_CITY_KEY,
}


def daily_sketches(records: DataFrame) -> DataFrame:
    """Compute the exact ``record_count`` and the three HLL sketches per UTC arrival day."""
    sketch_aggs = (
        hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K).alias(name)
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    )
    by_day = drop_null_keys(records, ALERT_CITY_KEY).groupBy(
        utc_day("arrival_ts").alias("utc_day")
    )
    return by_day.agg(count("*").alias("record_count"), *sketch_aggs)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from ``sketches`` for each day and overall (period ``all``)."""
    daily = sketches.selectExpr(
        "CAST(utc_day AS STRING) AS period", "record_count", *_DISTINCT_COUNT_KEYS
    )
    overall = sketches.agg(
        lit("all").alias("period"),
        expr("coalesce(sum(record_count), 0) AS record_count"),
        *(hll_union_agg(name, True).alias(name) for name in _DISTINCT_COUNT_KEYS),
    )
    return daily.union(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in _DISTINCT_COUNT_KEYS}
    )
