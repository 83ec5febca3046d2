"""Tests for multi-tile nearest-site search and its callers' shuffle size, using synthetic locations."""

import math
import random
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import array_size

from galeworks.monitoring.queries import temperature_screening_job
from galeworks.observations.queries import averages_gap_fill_job
from galeworks.operators import nearest, tile_search
from galeworks.schemas import MEANS_SCHEMA
from tests.support import add_parquet_file, at, values


def haversine_km(point, site):
    lat, lon, site_lat, site_lon = map(math.radians, (*point, *site))
    lon_term = math.cos(lat) * math.cos(site_lat) * math.sin((site_lon - lon) / 2) ** 2
    haversine = min(1, math.sin((site_lat - lat) / 2) ** 2 + lon_term)
    return round(2 * 6371 * math.asin(math.sqrt(haversine)), 6)


def generate_dense_coordinates(count):
    rng = random.Random(7)
    return [
        (round(rng.uniform(40, 42), 4), round(rng.uniform(8, 10), 4))
        for _ in range(count)
    ]


def measure_shuffle_bytes(spark, job):
    """Run ``job`` and return its result and the total bytes of shuffle files created during the run."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [*map(Path, block_manager.localDirsString())]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    sizes = {}
    done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not done:
            done = wait([future], timeout=0.2).done
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
    return future.result(), sum(sizes.values())


@pytest.mark.parametrize("count, max_km", [(1, math.inf), (5, 300.0)])
def test_finds_nearest_sites_across_tile_boundaries(
    spark, monkeypatch, small_keys_are_hot, count, max_km
):
    monkeypatch.setattr(nearest, "TILE_SITES", 120)
    monkeypatch.setattr(tile_search, "_MAX_COMPARISONS", 500)
    rng = random.Random(3)

    def sample_points(kind, lat, lon, stddev, num_points):
        return [
            (kind, rng.gauss(lat, stddev), rng.gauss(lon, stddev))
            for _ in range(num_points)
        ]

    polar_points = [("a", 89.0, float(lon)) for lon in range(-180, 180, 10)]
    site_points = (
        sample_points("a", 0, 0, 3, 500)
        + sample_points("a", 0, 180, 2, 60)
        + sample_points("b", 0, 0, 3, 40)
    )
    site_points += polar_points + [("a", 0.5, 0.5)] * 200
    sites = [
        (*point, n) for n, point in enumerate(rng.sample(site_points, len(site_points)))
    ]
    valid_points = (
        sample_points("a", 0, 0, 3, 300)
        + sample_points("a", 0, 0, 25, 40)
        + sample_points("b", 0, 0, 5, 200)
    )
    valid_points += [
        ("a", 90.0, 0.0),
        ("a", 0.0, -179.9),
        ("c", 0.0, 0.0),
        *[("a", 0.5, 0.5)] * 2,
    ]
    points_with_nulls = [("a", None, 0.0), (None, 0.0, 0.0)]
    query_points = [
        (*point, n) for n, point in enumerate(valid_points + points_with_nulls)
    ]
    actual = nearest.find_nearest_sites(
        spark.createDataFrame(
            query_points * 2, "kind string, lat double, lon double, place long"
        ),
        spark.createDataFrame(sites, "kind string, lat double, lon double, site long"),
        "site",
        count,
        max_km,
        ["kind"],
        lambda neighbours: {
            "sites": neighbours["site"],
            "size": array_size(neighbours),
        },
    )
    expected = []
    for kind, *point in valid_points:
        candidates = sorted(
            (haversine_km(point, site[1:3]), site[3])
            for site in sites
            if site[0] == kind
        )
        expected.append([site_id for km, site_id in candidates[:count] if km <= max_km])
    expected += [[]] * len(points_with_nulls)
    assert sorted(
        map(tuple, actual.select("place", "sites", "size").collect())
    ) == sorted(
        [(n, site_ids, len(site_ids)) for n, site_ids in enumerate(expected)] * 2
    )


def test_screening_dense_network_bounds_shuffle_bytes_per_reading(spark, tmp_path):
    rows = [
        {
            "seq": n,
            "station_id": f"s{n}",
            "observation_time": "2024-01-08T10:00:00Z",
            "temperature_c": n % 40 / 10,
            "location": {"latitude": lat, "longitude": lon},
        }
        for n, (lat, lon) in enumerate(generate_dense_coordinates(6_000))
    ]
    add_parquet_file(tmp_path, "observations", rows)
    screened, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: temperature_screening_job(spark, str(tmp_path))
    )
    assert values(screened, "verdict", "neighbour_count") == [("confirmed", 5)] * len(
        rows
    )
    assert 0 < shuffle_bytes / len(rows) < 450


def test_gap_filling_dense_cities_bounds_shuffle_bytes_per_value(spark, tmp_path):
    points = enumerate(generate_dense_coordinates(6_000))
    cities = [{"city_key": f"c{n}", "lat": lat, "lon": lon} for n, (lat, lon) in points]
    base_row = {
        "window_start": at("2024-01-01T00:00:00"),
        **dict.fromkeys(MEANS_SCHEMA.names, 10.0),
    }
    add_parquet_file(tmp_path, "locations", cities)
    add_parquet_file(
        tmp_path,
        "stored_averages",
        ({**base_row, "city": f"C{n}"} for n in range(0, 6_000, 2)),
    )
    filled, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: averages_gap_fill_job(spark, str(tmp_path))
    )
    assert values(
        filled.groupBy("origin", "filled_value", "donor_count").count(), "*"
    ) == [
        ("estimated", 10.0, 5, 12_000),
        ("stored", 10.0, 0, 12_000),
    ]
    assert 0 < shuffle_bytes / 24_000 < 150
