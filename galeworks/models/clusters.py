"""Cluster cities by climate using k-means on their standardised weather averages."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from galeworks.observations.averages import compute_city_averages
from galeworks.schemas import MEANS_SCHEMA
from galeworks.session import checkpoint_dataframe

_SEED = 7
_MIN_TASKS = 8
_CITIES_PER_TASK = 50_000
# Round averages to this many decimals to remove floating-point noise from summation order.
_DECIMALS = 9


def _standardize_features(cities: DataFrame) -> DataFrame | None:
    """Add each city's standardised ``point``, or return ``None`` if no two points differ.

    Initial centroids are sampled per partition, so partitioning and order depend only on the data.
    """
    averages = [f"round({name}, {_DECIMALS})" for name in MEANS_SCHEMA.names]
    stat_exprs = (f"struct(avg({value}), stddev_pop({value}))" for value in averages)
    num_cities, *stats = cities.selectExpr("count(*)", *stat_exprs).first()
    if not any(stddev for _, stddev in stats):
        return None
    z_scores = (
        f"({value} - {mean:.10e}D) / {stddev:.10e}D" if stddev else "0D"
        for value, (mean, stddev) in zip(averages, stats)
    )
    scaled = cities.selectExpr("*", f"array({', '.join(z_scores)}) AS point")
    num_partitions = max(_MIN_TASKS, num_cities // _CITIES_PER_TASK)
    return scaled.repartition(num_partitions, "city").sortWithinPartitions("city")


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Move a point from a multi-point cluster into each empty one, which only lowers the cost."""
    while True:
        bounds = (
            assignments.groupBy("cluster_id")
            .agg(F.min("point"), F.max("point"))
            .collect()
        )
        empty_ids = set(range(num_clusters)) - {
            cluster_id for cluster_id, _, _ in bounds
        }
        candidates = [
            max_point for _, min_point, max_point in bounds if min_point != max_point
        ]
        if not empty_ids or not candidates:
            return assignments
        new_id = when(col("point") == lit(max(candidates)), min(empty_ids))
        assignments = assignments.withColumn(
            "cluster_id", new_id.otherwise(col("cluster_id"))
        )


def cluster_cities_by_climate(
    observations: DataFrame, num_clusters: int = 5, max_iterations: int = 100
) -> DataFrame:
    """Return the cities that have all four averages, each with a zero-based ``cluster_id``."""
    cities = checkpoint_dataframe(
        compute_city_averages(observations).drop("row_count").dropna()
    )
    points = _standardize_features(cities)
    if points is None:
        return cities.withColumn("cluster_id", lit(0))
    points = checkpoint_dataframe(points).withColumn(
        "features", array_to_vector("point")
    )
    kmeans = KMeans(k=num_clusters, seed=_SEED, maxIter=max_iterations, tol=5e-3)
    model = kmeans.setPredictionCol("cluster_id").fit(points)
    if model.summary.numIter >= max_iterations:
        warnings.warn(
            f"k-means had not settled after {max_iterations} iterations", stacklevel=2
        )
    assignments = model.transform(points)
    if sum(size > 0 for size in model.summary.clusterSizes) < num_clusters:
        assignments = _fill_empty_clusters(assignments, num_clusters)
    return assignments.select(*cities.columns, "cluster_id")
