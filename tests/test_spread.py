"""Test that join output partitions stay balanced when one key has a third of the input rows."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from galeworks.operators import intervals, nearest, skew
from galeworks.operators.ordered import SUM

SKEWED_CITY_EXPR = "IF(id % 3 = 0, -1, id % 500) AS city"
MAX_PARTITION_SHARE = 0.3


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    """Use 16 shuffle partitions and disable broadcast joins and AQE, which could mask skew."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def joins(monkeypatch):
    """Capture the results of the operators' internal salted joins."""
    joined_dfs = []

    def record_salted_join(*args):
        joined_dfs.append(skew.salted_join(*args))
        return joined_dfs[-1]

    for module in (intervals, nearest):
        monkeypatch.setattr(module, "salted_join", record_salted_join)
    return joined_dfs


def get_largest_partition_share(*dfs):
    """Return the fraction of all rows that are in the largest partition of their DataFrame."""
    partition_sizes = [
        dict(df.groupBy(spark_partition_id()).count().collect()) for df in dfs
    ]
    largest_partition_rows = sum(max(counts.values()) for counts in partition_sizes)
    return largest_partition_rows / sum(
        sum(counts.values()) for counts in partition_sizes
    )


def test_band_join_is_balanced_with_hot_city_and_hour(spark):
    def make_skewed_df(time_col):
        return spark.range(9_000).selectExpr(
            SKEWED_CITY_EXPR, f"timestamp_millis(id * 100) AS {time_col}"
        )

    joined_df = intervals.band_join(
        make_skewed_df("sent"), make_skewed_df("read"), ["city"], "sent", "read", 10_800
    )
    assert get_largest_partition_share(joined_df) < MAX_PARTITION_SHARE


def test_aggregate_over_periods_is_balanced_with_hot_city_and_day(spark, joins):
    periods_df = spark.range(60_000).selectExpr(
        "id",
        SKEWED_CITY_EXPR,
        "timestamp_seconds(300) AS first",
        "timestamp_seconds(6000) AS last",
    )
    points_df = spark.range(60_000).selectExpr(
        SKEWED_CITY_EXPR, "timestamp_seconds(id div 10) AS time"
    )
    aggs = {"readings": (SUM, lit(1))}
    intervals.aggregate_over_periods(
        periods_df, points_df, ["city"], "time", "first", "last", aggs
    )
    assert get_largest_partition_share(*joins) < MAX_PARTITION_SHARE


def test_find_nearest_sites_is_balanced_with_dense_region(spark, joins):
    def make_locations_df(count, seed):
        extent_expr = "IF(id % 3 = 0, 0.05D, 40D)"
        return spark.range(count, numPartitions=4).selectExpr(
            "id",
            f"10 + {extent_expr} * rand({seed}) AS lat",
            f"10 + {extent_expr} * rand({seed + 50}) AS lon",
        )

    nearest.find_nearest_sites(
        make_locations_df(30_000, 100), make_locations_df(1_500, 200), "id"
    )
    assert get_largest_partition_share(*joins) < MAX_PARTITION_SHARE
