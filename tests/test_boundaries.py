"""Boundary condition tests for the reports, using synthetic readings and alerts."""

from datetime import timedelta

import pytest

from galeworks.alerts import exposure, history
from galeworks.monitoring import feeds, stations
from galeworks.observations import averages, climate, readings, series
from galeworks.schemas import (
    ARCHIVED_ALERT_SCHEMA,
    ARCHIVED_OBSERVATION_SCHEMA,
    MESSAGE_SCHEMA,
)
from tests.support import at, make_df, make_message, values

START = at("2024-01-10T00:00:00")


def after(minutes):
    return START + timedelta(minutes=minutes)


@pytest.fixture
def archive(spark):
    """Return a factory for observation archives.

    Rows are (minutes after START, temperature[, column overrides]) tuples in sequence order.
    """

    def make_observations(*rows):
        observation_rows = (
            {
                "seq": n,
                "arrival_ts": START,
                "station_id": "K1",
                "location": {"city": "Ana"},
                "observation_time": after(minutes).isoformat(),
                "temperature_c": temperature,
                **(overrides[0] if overrides else {}),
            }
            for n, (minutes, temperature, *overrides) in enumerate(rows)
        )
        return make_df(spark, ARCHIVED_OBSERVATION_SCHEMA, *observation_rows)

    return make_observations


@pytest.fixture
def alerts(spark):
    """Return a factory for alert archives.

    Rows are (id, city, start hour, end hour[, severity]) tuples in sequence order.
    """

    def make_alerts(*rows):
        alert_rows = (
            {
                "seq": n,
                "arrival_ts": after(n),
                "id": alert_id,
                "city": city,
                "effective": after(60 * start_hour).isoformat(),
                "expires": after(60 * end_hour).isoformat(),
                "severity": severity[0] if severity else "Severe",
            }
            for n, (alert_id, city, start_hour, end_hour, *severity) in enumerate(rows)
        )
        return make_df(spark, ARCHIVED_ALERT_SCHEMA, *alert_rows)

    return make_alerts


def test_correction_replaces_reading_despite_different_utc_offset(archive):
    correction = (0, None, {"observation_time": "2024-01-09T19:00:00-05:00"})
    df = archive(
        (0, 5.0), correction, (-60, 7.0), (0, 9.0, {"observation_time": "N/A"})
    )
    assert values(readings.get_latest_readings(df), "seq", "temperature_c") == [
        (1, None)
    ]
    assert values(readings.get_station_temperatures(df), "temperature_c") == [(7.0,)]


def test_winds_are_averaged_as_vectors(archive):
    def make_wind(minutes, direction):
        return minutes, None, {"wind_speed_kmh": 10.0, "wind_direction_deg": direction}

    df = archive(
        make_wind(0, 350.0),
        make_wind(1, 10.0),
        make_wind(1440, 90.0),
        make_wind(1441, 270.0),
    )
    assert values(
        climate.compute_daily_winds(df), "resultant_speed_kmh", "direction_deg"
    ) == [
        (0.0, None),
        (pytest.approx(9.848, abs=1e-3), 0),
    ]


def test_gap_of_exactly_two_poll_intervals_is_interpolated_and_not_an_outage(archive):
    df = archive((0, 0.0), (724, 724.0), (1449, 0.0), (2220, 1.0, {"station_id": "K2"}))
    assert values(stations.find_outages(df), "gap_start", "gap_end", "gap_minutes") == [
        (after(724), after(1449), 725.0),
        (after(1449), None, 771.0),
    ]
    hourly_rows = values(
        series.interpolate_hourly_temperatures(df),
        "hour_ts",
        "temperature_c",
        "interpolated",
    )
    interpolated_rows = [
        (after(minutes), minutes, minutes > 0) for minutes in range(0, 724, 60)
    ]
    assert hourly_rows == [*interpolated_rows, (after(2220), 1.0, False)]


def test_single_different_reading_ends_stuck_thermometer_run(archive):
    full_day_run = [(0, 5.0), (600, 5.0), (700, None), (1200, 5.0), (1440, 5.0)]
    short_run = [(minutes, 5.0) for minutes in (1600, 2000, 2500, 3039)]
    runs_df = stations.find_stuck_thermometers(
        archive(*full_day_run, (1500, 6.0), *short_run)
    )
    assert values(runs_df, "run_start", "run_end", "reading_count") == [
        (after(0), after(1440), 4)
    ]


def test_both_temperature_rankings_break_ties_by_city_name(archive):
    temperatures = [("B", 0.1), ("B", 0.2), ("A", 0.15), ("C", 0.15)]
    df = archive(
        *((0, value, {"location": {"city": city}}) for city, value in temperatures)
    )
    ranked = values(
        averages.rank_cities_by_temperature(df, places=2), "side", "rank_no", "city"
    )
    assert [city for _, _, city in ranked] == ["A", "B", "A", "B"]


def test_adjacent_alerts_merge_into_one_interval_but_cluster_separately(alerts):
    df = alerts(("a", "x", 0, 2), ("b", "x", 2, 5), ("c", "x", 3, 4), ("c", "y", 3, 30))
    assert values(exposure.compute_time_under_alert(df), "*") == [
        ("x", 3, 1, 5.0, 5.0),
        ("y", 1, 1, 27.0, 27.0),
    ]
    clusters_df = exposure.cluster_overlapping_alerts(
        df.union(alerts(("d", "y", 29, 31, "Minor")))
    )
    assert dict(values(clusters_df, "alert_id", "system_id")) == {
        "a": "a",
        **dict.fromkeys("bcd", "b"),
    }


def test_only_final_downgrade_is_reported_as_masked(alerts):
    severities = {
        "a": ["Severe", "Minor", "Moderate", None, "Minor"],
        "b": ["Minor", "Severe"],
    }
    df = alerts(
        *(
            (alert_id, "x", 0, 1, s)
            for alert_id, levels in severities.items()
            for s in levels
        )
    )
    assert values(history.find_masked_downgrades(df), "*") == [
        ("a", "Moderate", 2, "Minor", after(3))
    ]


def test_message_exactly_at_watermark_is_not_late(spark):
    times = ["00:01:00", "00:00:50", "00:00:49.999999", "later", "00:00:00"]
    messages = [
        make_message(n, {"fetched_at": f"2024-01-22T{time}"})
        for n, time in enumerate(times)
    ]
    messages[-1]["msg_partition"] = 1
    late_df = feeds.find_late_alerts(make_df(spark, MESSAGE_SCHEMA, *messages))
    assert values(late_df, "msg_offset", "seconds_late") == [(2, 0.000001)]
