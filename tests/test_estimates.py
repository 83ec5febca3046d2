"""Test that sketches stay within their error bounds and models beat their baselines on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from galeworks.alerts.queries import approx_distinct_alerts
from galeworks.functions.severity import SEVERITIES
from galeworks.functions.sql import IS_SERIOUS, qualify_last_per_key, to_utc
from galeworks.functions.times import timestamp_literal
from galeworks.models import queries as models
from galeworks.models.clusters import cluster_cities_by_climate
from galeworks.models.forecast import forecast_temperatures
from galeworks.models.risk import predict_alert_risks
from galeworks.models.severity import predict_alert_severity
from galeworks.observations.queries import approx_hot_cities, approx_measure_quantiles
from galeworks.observations.sketches import find_hot_cities
from galeworks.observations.sql import ARRIVALS, CITY_MEANS
from galeworks.schemas import (
    ARCHIVED_ALERT_SCHEMA,
    ARCHIVED_OBSERVATION_SCHEMA,
    AVG_COLUMN_BY_MEASURE,
    MEANS_SCHEMA,
)
from galeworks.sources.datasets import read_dataset, read_datasets
from tests.support import assert_same_rows, at, make_df, records, run_sql, values

SPLIT_TIMESTAMP = "TIMESTAMP '2024-01-18'"


def test_quantile_rank_error_is_within_one_percent(spark, rough_data):
    observations_pdf = run_sql(
        f"SELECT arrival_ts::DATE AS utc_day, * FROM {ARRIVALS}", rough_data
    ).to_pandas()
    actual = records(approx_measure_quantiles(spark, rough_data))
    assert len(actual) == observations_pdf.utc_day.nunique() * len(
        AVG_COLUMN_BY_MEASURE
    )
    for row in actual:
        measurements = observations_pdf.loc[
            observations_pdf.utc_day == row["utc_day"], row["measure"]
        ].dropna()
        assert row["value_count"] == len(measurements)
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert (measurements < row[name]).sum() <= (quantile + 0.01) * len(
                measurements
            ) + 1
            assert (measurements <= row[name]).sum() >= (quantile - 0.01) * len(
                measurements
            ) - 1


def test_distinct_counts_are_within_five_percent(spark, rough_data):
    exact_counts_sql = f"""
        SELECT coalesce(day, 'all') AS period, count(*) AS records, count(DISTINCT id) AS alerts,
               count(DISTINCT city) AS cities, count(DISTINCT (id, city)) AS pairs
        FROM (SELECT {to_utc("arrival_ts")}::DATE::TEXT AS day, * FROM alert_records)
        WHERE id IS NOT NULL AND city IS NOT NULL GROUP BY ROLLUP (day) ORDER BY period"""
    expected = [
        tuple(row.values()) for row in run_sql(exact_counts_sql, rough_data).to_pylist()
    ]
    actual = values(approx_distinct_alerts(spark, rough_data), "*")
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:2] == expected_row[:2]
        assert row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def test_finds_hot_cities_within_error_bounds(spark, rough_data):
    counts = {
        row["city"]: row["row_count"]
        for row in run_sql(CITY_MEANS, rough_data).to_pylist()
    }
    total = sum(counts.values())
    actual = values(approx_hot_cities(spark, rough_data), "*")
    assert {city for city, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for city, estimate, reported_total in actual:
        assert counts[city] >= 0.004 * total and reported_total == total
        assert abs(estimate - counts[city]) <= math.ceil(0.001 * total)


def test_finds_hot_cities_when_cardinality_exceeds_sketch_capacity(spark):
    city_expr = "CASE WHEN id % 1000 < 5 THEN 'in' WHEN id % 1000 < 8 THEN 'out' ELSE string(id) END"
    observations = spark.range(400_000).selectExpr(
        f"struct({city_expr} AS city) AS location"
    )
    assert values(find_hot_cities(observations), "*") == [
        ("in", pytest.approx(2000, abs=400), 400_000)
    ]


def test_clusters_are_compact_and_independent_of_partitioning(spark, rough_data):
    clustered = models.city_climate_clusters(spark, rough_data)
    expected_means = (
        run_sql(CITY_MEANS, rough_data).drop_columns("row_count").drop_null()
    )
    assert_same_rows(clustered.drop("cluster_id"), expected_means)

    clusters_pdf = clustered.toArrow().to_pandas()
    points = clusters_pdf[MEANS_SCHEMA.names].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert sorted(clusters_pdf.cluster_id.unique()) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [points[clusters_pdf.cluster_id == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster_id].sum()
        <= 0.7 * (points**2).sum()
    )

    reclustered = cluster_cities_by_climate(
        read_dataset(spark, rough_data, "observations").repartition(7)
    )
    assert values(reclustered, "city", "cluster_id") == values(
        clustered, "city", "cluster_id"
    )


@pytest.mark.parametrize(
    "levels", [[1], [1, 1, 2, 3], [1] * 40 + [1.001, 1.002, 1.003, 900]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, levels):
    default_measures = dict.fromkeys(AVG_COLUMN_BY_MEASURE, 1.0)
    rows = (
        {
            **default_measures,
            "temperature_c": float(level),
            "location": {"city": str(n)},
        }
        for n, level in enumerate(levels)
    )
    clustered = cluster_cities_by_climate(
        make_df(spark, ARCHIVED_OBSERVATION_SCHEMA, *rows)
    )
    pairs = set(values(clustered, "avg_temperature_c", "cluster_id"))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(set(levels))


def perturb_observations_since(observations, cutoff, *measures):
    """Add a fixed offset to ``measures`` in observations that arrived at or after ``cutoff``."""
    should_perturb = col("arrival_ts") >= timestamp_literal(cutoff)
    return observations.withColumns(
        {name: col(name) + when(should_perturb, 7).otherwise(0) for name in measures}
    )


def test_forecasts_beat_persistence_baseline_without_temporal_leakage(
    spark, rough_data
):
    forecasts = models.temperature_forecast(spark, rough_data)
    expected_sql = f"""
        WITH days AS (SELECT city, arrival_ts::DATE AS utc_day, avg(temperature_c) AS mean
                      FROM {ARRIVALS} WHERE temperature_c IS NOT NULL GROUP BY ALL)
        SELECT a.city, a.utc_day, a.mean AS actual_c, b.mean AS previous_c FROM days a JOIN days b
        ON a.city = b.city AND a.utc_day = b.utc_day + 1 WHERE a.utc_day >= {SPLIT_TIMESTAMP}"""
    assert_same_rows(forecasts.drop("forecast_c"), run_sql(expected_sql, rough_data))
    mae_exprs = (
        f"avg(abs({name} - actual_c))" for name in ("forecast_c", "previous_c")
    )
    model_mae, baseline_mae = forecasts.selectExpr(*mae_exprs).first()
    assert model_mae < 0.9 * baseline_mae

    observations = read_dataset(spark, rough_data, "observations")
    perturbed = perturb_observations_since(
        observations, "2024-01-19T00:00:00Z", "temperature_c"
    )
    perturbed_forecasts = forecast_temperatures(
        perturbed, timestamp_literal(models.DEFAULT_SPLIT)
    )
    early_forecasts = [
        df.where("utc_day <= '2024-01-19'").drop("actual_c")
        for df in (perturbed_forecasts, forecasts)
    ]
    assert_same_rows(*early_forecasts)


def test_severity_model_beats_majority_baseline_without_label_leakage(
    spark, rough_data
):
    first_records_sql = f"""SELECT id AS alert_id, severity, {to_utc("arrival_ts")} < {SPLIT_TIMESTAMP} AS past
                FROM alert_records WHERE id IS NOT NULL {qualify_last_per_key("id", "seq")}"""
    predictions = models.alert_severity_model(spark, rough_data)
    holdout = run_sql(
        f"SELECT alert_id, severity FROM ({first_records_sql}) WHERE NOT past",
        rough_data,
    )
    assert_same_rows(predictions.drop("predicted_severity"), holdout)
    majority_class = run_sql(
        f"SELECT mode(severity) FROM ({first_records_sql}) WHERE past", rough_data
    )[0][0]
    labelled = [row for row in records(predictions) if row["severity"] in SEVERITIES]
    accuracy = np.mean(
        [row["predicted_severity"] == row["severity"] for row in labelled]
    )
    assert (
        accuracy
        >= np.mean([row["severity"] == majority_class.as_py() for row in labelled])
        + 0.05
    )

    split = timestamp_literal(models.DEFAULT_SPLIT)
    masked_severity = when(col("arrival_ts") < split, col("severity"))
    masked_alerts = read_dataset(spark, rough_data, "alert_records").withColumn(
        "severity", masked_severity
    )
    assert_same_rows(
        predict_alert_severity(masked_alerts, split).drop("severity"),
        predictions.drop("severity"),
    )


def test_risk_model_ranks_alerted_blocks_higher_without_temporal_leakage(
    spark, rough_data
):
    risks = models.alert_risk_model(spark, rough_data)
    expected_sql = f"""
        WITH onsets AS (
            SELECT city, time_bucket(INTERVAL 6 HOUR, {to_utc("min(arrival_ts)")}) AS onset
            FROM alert_records WHERE {IS_SERIOUS} AND id IS NOT NULL GROUP BY city, id)
        SELECT *, EXISTS (FROM onsets o WHERE o.city = b.city
                          AND onset = block_start + INTERVAL 6 HOUR) AS alerted
        FROM (SELECT DISTINCT replace(lower(city), ' ', '_') AS city,
                     time_bucket(INTERVAL 6 HOUR, arrival_ts) AS block_start FROM {ARRIVALS}) b
        WHERE city IS NOT NULL AND block_start >= {SPLIT_TIMESTAMP}"""
    assert_same_rows(risks.drop("risk"), run_sql(expected_sql, rough_data))
    risks_pdf = risks.toArrow().to_pandas()
    assert risks_pdf.risk.between(0, 1).all()
    positives = risks_pdf.risk[risks_pdf.alerted].to_numpy()
    negatives = risks_pdf.risk[~risks_pdf.alerted].to_numpy()
    assert (positives[:, None] > negatives).mean() >= 0.7

    observations, alerts = read_datasets(
        spark, rough_data, "observations", "alert_records"
    )
    perturbed = perturb_observations_since(
        observations, "2024-01-19T00:00:00Z", "wind_speed_kmh", "pressure_hpa"
    )
    perturbed_risks = predict_alert_risks(
        perturbed, alerts, timestamp_literal(models.DEFAULT_SPLIT)
    )
    is_before_cutoff = col("block_start") < timestamp_literal("2024-01-19T00:00:00Z")
    assert_same_rows(
        perturbed_risks.where(is_before_cutoff), risks.where(is_before_cutoff)
    )


@pytest.mark.parametrize("days", [(18, 19), (16, 17, 18, 19), (14, 15, 16, 17, 18, 19)])
def test_models_return_valid_predictions_with_little_or_no_training_data(spark, days):
    rows = [
        {
            "seq": day,
            "arrival_ts": at(f"2024-01-{day}T06:00:00"),
            "location": {"city": "Ana"},
            "temperature_c": -99.0 if day == 18 else float(day % 3),
        }
        for day in days
    ]
    base_alert = {
        "seq": 0,
        "arrival_ts": at("2024-01-15T12:00:00"),
        "severity": "Severe",
    }
    alerts = make_df(
        spark,
        ARCHIVED_ALERT_SCHEMA,
        {**base_alert, "id": "A", "city": "ana"},
        base_alert,
    )
    observations = make_df(
        spark,
        ARCHIVED_OBSERVATION_SCHEMA,
        *rows,
        rows[0],
        {**rows[0], "location": None},
    )
    split = timestamp_literal(models.DEFAULT_SPLIT)
    forecasts = values(forecast_temperatures(observations, split), "forecast_c")
    assert forecasts and all(math.isfinite(forecast) for (forecast,) in forecasts)
    risks = values(predict_alert_risks(observations, alerts, split), "risk")
    assert len(risks) == 2 and all(0 <= risk <= 1 for (risk,) in risks)


@pytest.mark.parametrize(
    ("known", "predicted"), [("Extreme", "Extreme"), ("Unknown", None)]
)
def test_severity_model_handles_missing_text_or_labels(spark, known, predicted):
    alerts = make_df(
        spark,
        ARCHIVED_ALERT_SCHEMA,
        {
            "seq": 0,
            "arrival_ts": at("2024-01-17T00:00:00"),
            "id": "old",
            "severity": known,
        },
        {
            "seq": 1,
            "arrival_ts": at("2024-01-18T00:00:00"),
            "id": "old",
            "severity": "Minor",
        },
        {"seq": 2, "arrival_ts": at("2024-01-18T00:00:00"), "id": "new"},
    )
    predictions = predict_alert_severity(
        alerts, timestamp_literal(models.DEFAULT_SPLIT)
    )
    assert values(predictions, "*") == [("new", None, predicted)]


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_rare_event_prediction_is_stable_as_training_set_grows(spark, count):
    # Synthetic alerts: 40 training examples of a rare event, plus id 0 held out for prediction.
    alerts = spark.range(count).selectExpr(
        "id AS seq",
        "timestamp_seconds(IF(id = 0, 9, 0)) AS arrival_ts",
        "IF(id <= 40, 'Extreme', 'Minor') AS severity",
        "IF(id <= 40, 'Tornado Emergency', 'Frost Advisory') AS event",
        "concat('Issued for place', id) AS headline",
        *(
            f"'' AS {name}"
            for name in ("description", "instruction", "urgency", "certainty")
        ),
        "'Monitor' AS response",
        "string(id) AS id",
    )
    predictions = predict_alert_severity(
        alerts, timestamp_literal("1970-01-01T00:00:05Z")
    )
    assert values(predictions, "alert_id", "predicted_severity") == [("0", "Extreme")]
