"""Tests for nearest-neighbour screening and gap filling, using synthetic readings."""

import math
import random

import pytest

from galeworks.ingest.stations import enrich_locations
from galeworks.monitoring.queries import temperature_screening_job
from galeworks.observations.gaps import fill_gaps
from galeworks.operators.nearest import find_nearest_sites
from galeworks.schemas import LOCATION_SCHEMA, WINDOW_AVERAGE_SCHEMA
from tests.support import add_parquet_file, at, make_df, values

DEGREES_PER_KM = 180 / (math.pi * 6371)


def test_finds_k_nearest_sites_within_group_and_radius(spark, small_keys_are_hot):
    rng = random.Random(2)

    def sample_point():
        km = rng.randint(0, 400) * rng.choice([0.001, 1])
        return rng.choice("ab"), 0.0, km * DEGREES_PER_KM

    query_points = {sample_point() for _ in range(60)}
    sites = [(*sample_point(), n) for n in range(900)]
    actual = find_nearest_sites(
        spark.createDataFrame(query_points, "kind string, lat double, lon double"),
        spark.createDataFrame(sites, "kind string, lat double, lon double, site long"),
        "site",
        count=4,
        max_km=2.5,
        within=["kind"],
    )
    expected = []
    for kind, lat, lon in query_points:
        group_sites = (site for site in sites if site[0] == kind)
        candidates = sorted(
            (round(abs(site_lon - lon) / DEGREES_PER_KM, 6), n)
            for _, _, site_lon, n in group_sites
        )
        expected += [
            (kind, lat, lon, site_id) for km, site_id in candidates[:4] if km <= 2.5
        ]
    assert values(actual.drop("distance_km"), "*") == sorted(expected)


def test_screening_assigns_verdicts_and_partitions_output_by_outcome(spark, tmp_path):
    def make_reading(
        station_id, temperature, km, observation_time="2024-01-08T10:00:00Z"
    ):
        location = {"latitude": 0.0, "longitude": km * DEGREES_PER_KM}
        fields = {
            "temperature_c": temperature,
            "observation_time": observation_time,
            "location": location,
        }
        return {"seq": 1, "station_id": station_id, **fields}

    rows = [
        *map(make_reading, "abcdefg", (10, 11, 12, 30, 61, None, 0), (*range(6), 200))
    ]
    rows += [
        make_reading("h", 4, 1, f"2024-01-0{day}T10:00:00Z") for day in (5, 6, 7, 8)
    ]
    add_parquet_file(
        tmp_path,
        "observations",
        [*rows, make_reading(None, 1, 1), make_reading("a", 1, 1, "soon")],
    )
    output_dir = str(tmp_path / "out")
    screened = temperature_screening_job(spark, str(tmp_path), output_dir)
    assert values(
        screened, "station_id", "verdict", "neighbour_count", "neighbour_median_c"
    ) == [
        ("a", "confirmed", 3, 12.0),
        ("b", "confirmed", 3, 12.0),
        ("c", "confirmed", 3, 11.0),
        ("d", "contradicted", 3, 11.0),
        ("e", "implausible", 0, None),
        ("f", "missing", 0, None),
        ("g", "unchecked", 0, None),
        *[("h", "stuck", 0, None)] * 4,
    ]
    assert values(spark.read.parquet(f"{output_dir}/outcome=usable"), "station_id") == [
        *zip("abcg")
    ]
    reasons = (
        spark.read.parquet(f"{output_dir}/outcome=rejected").select("reason").distinct()
    )
    expected = (
        "contradicted",
        "implausible",
        "invalid_time",
        "missing",
        "no_station",
        "stuck",
    )
    assert values(reasons, "*") == [*zip(expected)]


def test_fill_gaps_uses_weighted_mean_of_stored_values_only(spark):
    km_by_city = {"gap": 0, "close_by": 0.5, "near": 2, "edge": 101, "far": 200}
    locations = (
        {"city_key": key, "lat": 0.0, "lon": km * DEGREES_PER_KM}
        for key, km in km_by_city.items()
    )
    base_row = {"window_start": at("2024-01-01T00:00:00")}
    humidity_by_city = {"Close By": 10.0, "Near": 60.0, "Gap": None, "GAP": 99.0}
    averages = (
        {**base_row, "city": city, "avg_humidity": value}
        for city, value in humidity_by_city.items()
    )
    filled = fill_gaps(
        make_df(spark, LOCATION_SCHEMA, *locations),
        make_df(spark, WINDOW_AVERAGE_SCHEMA, *averages),
    )
    assert filled.count() == 5 * 4
    filled_humidity = filled.filter("measure = 'avg_humidity'")
    assert values(
        filled_humidity, "city_key", "filled_value", "origin", "donor_count"
    ) == [
        ("close_by", 10.0, "stored", 0),
        ("edge", 60.0, "estimated", 1),
        ("far", None, "missing", 0),
        ("gap", pytest.approx((10 + 60 / 4) / 1.25), "estimated", 2),
        ("near", 60.0, "stored", 0),
    ]


def test_enrich_locations_counts_cities_with_same_coordinates(spark):
    cities = (
        {"city_key": key, "lat": 1.0, "lon": lon}
        for key, lon in zip("abc", (2.0, 2.0, 3.0))
    )
    enriched = enrich_locations(make_df(spark, LOCATION_SCHEMA, *cities))
    assert values(enriched, "city", "cities_at_point") == [("A", 2), ("B", 2), ("C", 1)]
