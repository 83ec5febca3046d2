"""Compare the generic operators with brute-force results on random data with one hot key."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros

from galeworks.functions.times import DAY, HOUR
from galeworks.operators import intervals, nearest, ordered
from galeworks.operators.components import connected_components
from galeworks.operators.ordered import MAX, MIN, SUM, SlicedWindow
from galeworks.operators.ranking import earliest, latest, preview
from galeworks.operators.skew import HotKeys, skew_join, salted_join
from galeworks.operators.trailing import with_preceding_stats, with_trailing_means
from galeworks.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from tests.support import at, make_df, records, values

# Start before the Unix epoch to cover negative time bucket indexes.
ORIGIN = at("1969-12-29T00:00:00")
POINT_SCHEMA = record(key=STRING, time=TIMESTAMP, value=DOUBLE)
PERIOD_SCHEMA = record(key=STRING, start=TIMESTAMP, end=TIMESTAMP)


def random_key(rng):
    return rng.choice(["hot"] * 12 + list("abcdef"))


def random_time(rng):
    """Return a random timestamp, often hour- or day-aligned to hit window and bucket boundaries."""
    granularity = rng.choice([1, 300, HOUR, HOUR, DAY])
    return ORIGIN + timedelta(
        seconds=rng.randrange(8 * DAY // granularity) * granularity
    )


def random_points(count=500):
    rng = random.Random(1)
    key_times = sorted({(random_key(rng), random_time(rng)) for _ in range(count)})
    key_times.append(("lone", ORIGIN))
    choices = [None, *(n / 4 for n in range(-8, 20))]
    return [
        {"key": key, "time": time, "value": rng.choice(choices)}
        for key, time in key_times
    ]


def random_periods(count=120):
    rng = random.Random(2)
    periods = []
    for _ in range(count):
        start = random_time(rng)
        duration = timedelta(
            seconds=rng.choice([1, 299, 300, 4000, HOUR, HOUR, 6 * HOUR])
        )
        periods.append(
            {"key": random_key(rng), "start": start, "end": start + duration}
        )
    long_period = {
        "key": "a",
        "start": ORIGIN + timedelta(hours=5),
        "end": ORIGIN + timedelta(days=5.3),
    }
    return [*periods, periods[0], long_period, {**long_period, "key": "no points"}]


POINTS = random_points()
PERIODS = random_periods()


def get_non_null_values(points):
    return [point["value"] for point in points if point["value"] is not None]


def get_points_for_key(key):
    return [point for point in POINTS if point["key"] == key]


def is_in_period(point, period):
    has_started = period["start"] is None or period["start"] <= point["time"]
    is_before_end = period["end"] is None or point["time"] < period["end"]
    return point["key"] == period["key"] and has_started and is_before_end


@pytest.fixture
def points(spark):
    return make_df(
        spark, POINT_SCHEMA, *random.Random(3).sample(POINTS, len(POINTS))
    ).repartition(3)


@pytest.mark.parametrize("slicing", ["whole", "by day", "measured"])
def test_scan_matches_window_partitioned_by_key(points, small_keys_are_hot, slicing):
    window = {
        "whole": SlicedWindow(["key"], ["time"], None),
        "by day": SlicedWindow.by_day(["key"], ["time"]),
        "measured": SlicedWindow.measured(points, ["key"], ["time"]),
    }[slicing]
    result_df = window.scan(
        window.without_copies(points.union(points)),
        number=ordered.row_number(),
        previous=ordered.previous("value"),
        following=ordered.following("value"),
        peak=ordered.before(MAX, "value"),
        running=ordered.running_aggregate(SUM, "value"),
        least=ordered.total_aggregate(MIN, "value"),
        total=ordered.total_aggregate(SUM, "value"),
    )
    expected = []
    for point in POINTS:
        series = get_points_for_key(point["key"])
        n = series.index(point)
        expected.append(
            {
                **point,
                "number": n + 1,
                "previous": series[n - 1]["value"] if n else None,
                "following": series[n + 1]["value"] if n + 1 < len(series) else None,
                "peak": max(get_non_null_values(series[:n]), default=None),
                "running": (
                    sum(get_non_null_values(series[: n + 1]))
                    if get_non_null_values(series[: n + 1])
                    else None
                ),
                "least": min(get_non_null_values(series), default=None),
                "total": (
                    sum(get_non_null_values(series))
                    if get_non_null_values(series)
                    else None
                ),
            }
        )
    assert records(result_df, "key", "time") == expected


def test_hot_key_is_sliced_evenly_despite_tied_timestamps_and_outlier(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key",
        "IF(id = 0, 4000000000000000000, id) AS seq",
    )
    df = df.withColumn("time", timestamp_micros(lit(1_700_000_000_000_001)))
    slices = SlicedWindow.measured(df, ["key"], ["time", "seq"]).slices
    assert df.groupBy("key", slices).count().agg(F.max("count")).first()[0] < 2_500
    assert SlicedWindow.measured(df.filter("key >= 0"), ["key"], ["seq"]).slices is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, points, small_keys_are_hot, how):
    lookup_rows = [
        {"key": key, "name": key + suffix}
        for key in ("hot", "a", "z")
        for suffix in "12"
    ]
    lookup_df = make_df(spark, record(key=STRING, name=STRING), *lookup_rows)
    assert HotKeys.of(points, ["key"]).row_count >= len(get_points_for_key("hot"))
    joined_df = salted_join(points, lookup_df, ["key"], "time", how)
    assert values(joined_df, "*") == values(points.join(lookup_df, "key", how), "*")


def test_skew_join_matches_plain_join_with_hot_keys_on_both_sides(
    spark, small_keys_are_hot
):
    left_df = spark.range(300).selectExpr(
        "IF(id % 3 < 2, id % 3, id) AS key", "id AS poll"
    )
    right_df = spark.range(200).selectExpr(
        "IF(id % 3 > 0, id % 3, id + 2) AS key", "id AS city"
    )
    joined_df = skew_join(left_df, right_df, ["key"], ("poll", "city"))
    assert values(joined_df, "*") == values(left_df.join(right_df, "key"), "*")


@pytest.mark.parametrize("payload", ["value", "CAST(value AS STRING)"])
@pytest.mark.parametrize("counted", [False, True])
def test_earliest_and_latest_preserve_nulls(points, payload, counted):
    df = points.selectExpr("time", f"{payload} AS value", "key")
    extra_aggs = [F.count("*").alias("rows")] if counted else []
    for deduplicate, index in ((latest, -1), (earliest, 0)):
        result_df = deduplicate(df.union(df), ["key"], ["time"], *extra_aggs)
        assert result_df.columns == ["key", "time", "value"] + ["rows"] * counted
        actual = records(
            result_df.selectExpr("key", "time", "double(value) AS value"), "key"
        )
        assert actual == [
            get_points_for_key(key)[index] for key in sorted({p["key"] for p in POINTS})
        ]


def test_preview_returns_first_rows_with_row_numbers(points):
    expected = [{"row_no": n + 1, **point} for n, point in enumerate(POINTS[:7])]
    assert records(preview(points, ["key", "time"], 7)) == expected
    assert preview(points.limit(0), ["key", "time"]).count() == 0


def test_trailing_means_exclude_window_lower_bound(points):
    actual = records(
        with_trailing_means(points, ["key"], "time", DAY, {"value": "mean"}),
        "key",
        "time",
    )
    for point, row in zip(POINTS, actual, strict=True):
        start = point["time"] - timedelta(days=1)
        frame = [
            p
            for p in get_points_for_key(point["key"])
            if start < p["time"] <= point["time"]
        ]
        mean = (
            statistics.mean(get_non_null_values(frame))
            if get_non_null_values(frame)
            else None
        )
        assert (row["span_count"], row["mean"]) == (len(frame), pytest.approx(mean))


def test_preceding_stats_include_window_lower_bound(points):
    actual = records(
        with_preceding_stats(points, ["key"], "time", DAY, "value"), "key", "time"
    )
    for point, row in zip(POINTS, actual, strict=True):
        start = point["time"] - timedelta(days=1)
        frame = get_non_null_values(
            p
            for p in get_points_for_key(point["key"])
            if start <= p["time"] < point["time"]
        )
        assert row["span_count"] == len(frame)
        assert row["span_mean"] == pytest.approx(
            statistics.mean(frame) if frame else None
        )
        assert row["span_stddev"] == pytest.approx(
            statistics.stdev(frame) if frame[1:] else None
        )


def test_constant_values_have_exactly_zero_stddev(points):
    constant_df = points.withColumn("value", lit(0.1))
    stats_df = with_preceding_stats(constant_df, ["key"], "time", DAY, "value")
    assert set(values(stats_df, "span_stddev")) == {(None,), (0.0,)}


def test_merge_periods_combines_overlapping_and_adjacent_periods(spark):
    expected = []
    for key, start, end in sorted(tuple(period.values()) for period in PERIODS):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            _, merged_start, merged_end, count = expected.pop()
            expected.append((key, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    merged_df = intervals.merge_periods(
        make_df(spark, PERIOD_SCHEMA, *PERIODS), ["key"], "start", "end"
    )
    assert values(merged_df, "key", "start", "end", "period_count") == expected


def test_find_uncovered_points_handles_unbounded_periods(spark, points):
    midpoint = ORIGIN + timedelta(days=4)
    periods = [
        *PERIODS,
        {"key": "b", "start": None, "end": midpoint},
        {"key": "c", "start": midpoint, "end": None},
        {"key": "d", "start": midpoint, "end": ORIGIN},
    ]
    periods_df = make_df(spark, PERIOD_SCHEMA, *periods)
    uncovered_df = intervals.find_uncovered_points(
        points, periods_df, ["key"], "time", "start", "end"
    )
    expected = [
        p for p in POINTS if not any(is_in_period(p, period) for period in periods)
    ]
    assert records(uncovered_df, "key", "time") == expected


def test_as_of_join_matches_latest_point_with_unbounded_lookback(
    spark, points, small_keys_are_hot
):
    periods_df = make_df(spark, PERIOD_SCHEMA, *PERIODS)
    actual = records(
        intervals.as_of_join(periods_df, points, ["key"], "start", "time", "end")
    )
    assert len(actual) == len(PERIODS)
    for row in actual:
        candidates = [
            p for p in get_points_for_key(row["key"]) if p["time"] <= row["start"]
        ]
        expected = candidates[-1] if candidates else {}
        assert (row["time"], row["value"]) == (
            expected.get("time"),
            expected.get("value"),
        )


def test_next_point_is_found_across_time_buckets_within_max_gap(points):
    actual = records(
        intervals.with_next_point(points, ["key"], "time", HOUR), "key", "time"
    )
    for point, row in zip(POINTS, actual, strict=True):
        end = point["time"] + timedelta(hours=1)
        candidates = [
            p
            for p in get_points_for_key(point["key"])
            if point["time"] < p["time"] <= end
        ]
        expected = (
            {"time": candidates[0]["time"], "value": candidates[0]["value"]}
            if candidates
            else None
        )
        assert row == {**point, "next": expected}


def test_aggregate_over_periods_counts_each_point_once(spark, points):
    periods_df = make_df(spark, PERIOD_SCHEMA, *PERIODS).distinct()
    aggs = {"rows": (SUM, lit(1)), "low": (MIN, "value")}
    actual = records(
        intervals.aggregate_over_periods(
            periods_df, points, ["key"], "time", "start", "end", aggs
        )
    )
    assert len(actual) == periods_df.count()
    for row in actual:
        matches = [point for point in POINTS if is_in_period(point, row)]
        assert (row["rows"], row["low"]) == (
            len(matches) or None,
            min(get_non_null_values(matches), default=None),
        )


def test_band_join_includes_both_bounds(spark, points):
    periods_df = make_df(spark, PERIOD_SCHEMA, *PERIODS)
    joined_df = intervals.band_join(
        periods_df, points, ["key"], "start", "time", 3 * HOUR
    )
    assert values(joined_df, "key", "start", "time") == sorted(
        (period["key"], period["start"], point["time"])
        for period in PERIODS
        for point in get_points_for_key(period["key"])
        if abs(point["time"] - period["start"]) <= timedelta(hours=3)
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    edge_rows = [
        {"a": a, "b": b}
        for a, b in [*chain, *star, (2000, 2001), (2001, 2000), (7000, 7000)]
    ]
    edges_df = make_df(spark, record(a=LONG, b=LONG), *edge_rows)
    members = {}
    for node, component in values(connected_components(edges_df), "node", "component"):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
    assert all(component in nodes for component, nodes in members.items())
    assert connected_components(edges_df.limit(0)).count() == 0


def test_long_chain_converges_to_one_component(spark):
    components_df = connected_components(
        spark.range(300_000).selectExpr("id", "id + 1")
    )
    assert values(components_df.groupBy("component").count(), "count") == [(300_001,)]


def haversine_km(location, site):
    lat, lon, site_lat, site_lon = map(math.radians, (*location, *site))
    lon_term = math.cos(lat) * math.cos(site_lat) * math.sin((site_lon - lon) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((site_lat - lat) / 2) ** 2 + lon_term)))
    )


def test_find_nearest_sites_handles_antimeridian_pole_and_dense_cluster(spark):
    rng = random.Random(4)

    def sample_coords(lat, lon, stddev, count):
        return [(rng.gauss(lat, stddev), rng.gauss(lon, stddev)) for _ in range(count)]

    tied_sites = [(-30.0, 9.0), (-30.0, 11.0), (-30.0, 11.0)]
    sites = (
        sample_coords(40, -100, 0.01, 700)
        + sample_coords(40, -100, 8, 200)
        + tied_sites
    )
    sites += [(0.0, -179.9), (0.0, 178.0), (89.5, 180.0)]
    locations = sample_coords(40, -100, 0.02, 30) + sample_coords(10, 0, 20, 30)
    locations += [(0.0, 179.9), (89.5, 0.0), (-30.0, 10.0), (-40.0, 80.0), sites[0]]
    sites_by_name = {f"s{len(sites) - n:04d}": site for n, site in enumerate(sites)}
    schema = record(lat=DOUBLE, lon=DOUBLE, name=STRING)
    sites_df = spark.createDataFrame(
        [(*site, name) for name, site in sites_by_name.items()], schema
    )
    locations_df = make_df(
        spark, schema, *({"lat": a, "lon": b} for a, b in locations * 2)
    )

    actual = values(nearest.find_nearest_sites(locations_df, sites_df, "name"), "*")
    assert len(actual) == len(locations)
    for lat, lon, name, distance in actual:
        closest = min(
            sites_by_name,
            key=lambda n: (round(haversine_km((lat, lon), sites_by_name[n]), 6), n),
        )
        assert (name, distance) == (
            closest,
            pytest.approx(haversine_km((lat, lon), sites_by_name[closest])),
        )
    assert (
        nearest.find_nearest_sites(locations_df, sites_df.limit(0), "name").count() == 0
    )
