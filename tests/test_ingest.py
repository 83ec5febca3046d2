"""Tests for polling and ingestion, using synthetic API responses."""

import io
import json
import urllib.error
import urllib.request
from dataclasses import replace

import pytest

from galeworks.ingest import polling, stations
from galeworks.ingest.decoding import decode_observations, find_malformed_messages
from galeworks.ingest.messages import (
    count_alerts_per_poll,
    alert_messages,
    observation_messages,
)
from galeworks.plans.queries import observation_ingest_job
from galeworks.schemas import (
    ALERT_RESPONSE_SCHEMA,
    LOCATION_SCHEMA,
    MESSAGE_SCHEMA,
    STATION_RESPONSE_SCHEMA,
    STRING,
    record,
)
from galeworks.sources.datasets import read_dataset, read_locations
from galeworks.sources.service import ServiceConfig, fetch_responses, http_transport
from galeworks.sources.tables import ParquetTable
from tests.support import add_parquet_file, at, make_df, make_message, records, values

FETCHED_AT = at("2024-01-25T12:00:00")


def cities(spark, **latitudes):
    rows = (
        {"city_key": key, "lat": float(lat), "lon": 0.0}
        for key, lat in latitudes.items()
    )
    return make_df(spark, LOCATION_SCHEMA, *rows)


def make_responses(spark, schema, *rows):
    """Build a DataFrame of responses, defaulting to HTTP 200 and sequential response IDs."""
    defaults = {"url": "url", "lon": 0.0, "status": 200, "fetched_at": FETCHED_AT}
    responses = [{**defaults, "response_id": n, **row} for n, row in enumerate(rows)]
    for row in responses:
        if isinstance(row.get("body"), dict):
            row["body"] = json.dumps(row["body"])
    return make_df(spark, schema, *responses)


def point(lat, stations_url, **overrides):
    body = {"properties": {"observationStations": stations_url}}
    return {"endpoint": "point", "lat": float(lat), "body": body, **overrides}


def make_stations_response(url, *features):
    return {"endpoint": "stations", "url": url, "body": {"features": features}}


def station(identifier):
    return {"id": "stations/FROM_ID//", "properties": {"stationIdentifier": identifier}}


def test_station_map_uses_latest_successful_responses(spark):
    responses = make_responses(
        spark,
        STATION_RESPONSE_SCHEMA,
        point(1, "outdated"),
        point(1, "one"),
        point(1, "refused", status=503),
        point(2, "two"),
        point(3, "empty"),
        point(4, "one"),
        point(4, None, body={"title": "no properties"}),
        point(5, "never listed"),
        point(6, "odd"),
        make_stations_response("one", station("K1"), station("K2")),
        {**make_stations_response("one"), "body": '{"features": [{"id": "cut off'},
        make_stations_response("two", station("")),
        make_stations_response("empty"),
        make_stations_response("odd", 7, station("K2")),
    )
    locations = cities(spark, a=1, twin=1, b=2, c=3, d=4, e=5, f=6, unasked=9)
    resolved = stations.resolve_stations(locations, responses)
    assert dict(values(resolved, "city_key", "station_id")) == {
        "a": "K1",
        "twin": "K1",
        "b": "FROM_ID",
        **dict.fromkeys("cef"),
    }
    assert values(stations.summarize_coverage(locations, resolved), "*") == [
        (8, 6, 3, 2, True)
    ]


def test_save_station_map_drops_removed_cities(spark, tmp_path):
    responses = make_responses(
        spark,
        STATION_RESPONSE_SCHEMA,
        point(1, "one"),
        make_stations_response("one", station("K1")),
    )
    table = ParquetTable(spark, str(tmp_path), stations.STATION_MAP)
    stations.save_station_map(cities(spark, a=1, b=1), responses, table)
    stations.save_station_map(cities(spark, b=1, c=1), responses, table)
    assert values(table.read(), "city_key") == [("b",), ("c",)]


def test_ingestion_raises_if_no_city_has_a_station(spark, tmp_path):
    add_parquet_file(tmp_path, "locations", records(cities(spark, a=1)))
    add_parquet_file(tmp_path, "station_responses", [])
    with pytest.raises(stations.NoStationError):
        observation_ingest_job(spark, str(tmp_path))


def test_observation_message_nests_location_and_includes_nulls(spark):
    properties = {
        "temperature": {"value": 0},
        "dewpoint": 5,
        "windSpeed": {"value": "12"},
        "presentWeather": [{"raw": "RA"}, {}, None, "fog", {"raw": "SN"}],
        "barometricPressure": {"value": 101325},
        "visibility": {"value": 0},
    }
    response = {
        "endpoint": "observation",
        "station_id": "K1",
        "body": {"properties": properties},
    }
    responses = make_responses(
        spark, STATION_RESPONSE_SCHEMA, response, {**response, "status": None}
    )
    station_row = {
        "city_key": "île_a",
        "city": "Île A",
        "lat": 1.5,
        "lon": 2.5,
        "station_id": "K1",
    }
    station_map = make_df(spark, stations.STATION_MAP.schema, station_row)
    (message,) = records(observation_messages(responses, station_map))
    assert (message["msg_key"], message["arrival_ts"]) == ("île_a", FETCHED_AT)
    payload = json.loads(message["msg_value"])
    assert len(payload) == 15
    assert {name: value for name, value in payload.items() if value is not None} == {
        "station_id": "K1",
        "temperature_c": 0.0,
        "pressure_hpa": 1013.25,
        "present_weather": ["RA", None, None, None, "SN"],
        "fetched_at": "2024-01-25T12:00:00.000000Z",
        "location": {"city": "Île A", "latitude": 1.5, "longitude": 2.5},
    }


def test_malformed_features_do_not_affect_valid_features(spark):
    valid_feature = {"id": "A", "properties": {"id": "inner", "areaDesc": "X; Y"}}
    malformed_features = [5, None, {"id": "B"}, {"properties": "text"}, [valid_feature]]
    features = [valid_feature, *malformed_features, valid_feature, {"properties": {}}]
    responses = make_responses(
        spark,
        ALERT_RESPONSE_SCHEMA,
        {"lat": 1.0, "body": {"features": features}},
        {"lat": 1.0, "body": {"features": {"not": "a list"}}},
        {"lat": 1.0, "body": {"features": [valid_feature]}, "status": 404},
        {"lat": 2.0, "body": {"features": [valid_feature]}},
    )
    locations = cities(spark, a=1, twin=1)
    messages = records(alert_messages(responses, locations), "msg_key", "position")
    payloads = [json.loads(row["msg_value"]) for row in messages]
    assert [(p["city"], p["id"], p["areaDesc"]) for p in payloads] == [
        (city, *alert)
        for city in ("a", "twin")
        for alert in [("A", "X; Y")] * 2 + [(None, None)]
    ]
    counts = count_alerts_per_poll(responses, locations).filter("city_key = 'a'")
    assert values(counts, "response_id", "succeeded", "alert_count") == [
        (0, True, 8),
        (1, True, 0),
        (2, False, 0),
    ]


def test_every_message_is_either_decoded_or_quarantined(spark):
    payloads = [
        "{}",
        '{"temperature_c": "warm"}',
        None,
        " \t\n",
        "null",
        "[{}]",
        '{"a":',
        "{} x",
    ]
    messages = make_df(
        spark,
        MESSAGE_SCHEMA,
        *(make_message(n, payload) for n, payload in enumerate(payloads)),
    )
    assert values(decode_observations(messages), "msg_offset") == [(0,), (1,)]
    reasons = [
        row["reason"]
        for row in records(find_malformed_messages(messages), "msg_offset")
    ]
    assert reasons == ["empty"] * 2 + ["not_object"] * 2 + ["malformed"] * 2


def test_read_locations_validates_header_and_format(spark, tmp_path):
    valid_csv = tmp_path / "good.csv"
    swapped_csv = tmp_path / "swapped.csv"
    valid_csv.write_text(
        'city_key,lat,lon\n"o\'dell, ""île""",1,-2.5\n', encoding="utf-8"
    )
    swapped_csv.write_text("city_key,lon,lat\na,1,2\n")
    assert values(read_locations(spark, str(valid_csv), "csv"), "*") == [
        ('o\'dell, "île"', 1.0, -2.5)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_locations(spark, str(swapped_csv), "csv").collect()
    with pytest.raises(ValueError):
        read_locations(spark, str(valid_csv), "xlsx")


def test_request_failures_are_isolated(spark):
    def fake_transport(url, headers, timeout):
        if url == "slow":
            raise TimeoutError("timed out")
        return (404 if url == "gone" else 200), f"{headers['User-Agent']} {timeout}"

    urls = ["slow", "gone", *(f"ok{n}" for n in range(40))]
    requests = make_df(spark, record(url=STRING), *({"url": url} for url in urls))
    service = ServiceConfig(
        "unused", user_agent="tester", tasks=1, threads=2, transport=fake_transport
    )
    actual = values(
        fetch_responses(requests, service), "url", "status", "body", "error"
    )
    assert actual[0] == ("gone", 404, "tester 10", "HTTP 404")
    assert actual[1:-1] == [(url, 200, "tester 10", None) for url in sorted(urls[2:])]
    assert actual[-1] == ("slow", None, None, "TimeoutError: timed out")


def test_http_transport_returns_error_responses_and_rejects_file_urls(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.get_header("Accept"), timeout) == ("text/plain", 10)
        raise urllib.error.HTTPError(
            request.full_url, 429, "busy", {}, io.BytesIO("ñ".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_transport()(
        "https://weather.example/a", {"Accept": "text/plain"}, 10
    ) == (429, "ñ")
    with pytest.raises(ValueError):
        http_transport()("file:///some/file", {}, 10)


def test_polling_deduplicates_requests_and_reuses_station_map(spark, tmp_path):
    bodies_by_path = {
        "/points/1.0,0.0": {
            "properties": {"observationStations": "https://weather.example/list"}
        },
        "/points/2.0,0.0": {
            "properties": {"observationStations": "https://weather.example/list"}
        },
        "/list": {"features": [station("K1")]},
        "/stations/K1/observations/latest": {
            "properties": {"temperature": {"value": 4}}
        },
        "/alerts/active?point=1.0,0.0": {"features": []},
    }

    def fake_transport(url, _headers, _timeout):
        return 200, json.dumps(
            bodies_by_path[url.removeprefix("https://weather.example")]
        )

    service = ServiceConfig(
        "https://weather.example/", tasks=1, transport=fake_transport
    )
    locations = cities(spark, a=1, twin=1, b=2)
    data_dir = str(tmp_path)
    unavailable_service = replace(service, base_url="https://down.example")
    with pytest.raises(stations.NoStationError):
        polling.poll_observations(locations, unavailable_service, data_dir)
    for _ in range(2):
        polling.poll_observations(locations, service, data_dir)
    polling.poll_alerts(locations, service, data_dir)

    station_responses = records(
        read_dataset(spark, data_dir, "station_responses"), "response_id"
    )
    assert [row["endpoint"] for row in station_responses] == ["point"] * 4 + [
        "stations"
    ] + ["observation"] * 2
    assert len({row["response_id"] for row in station_responses}) == 7
    alert_responses = read_dataset(spark, data_dir, "alert_responses")
    assert values(alert_responses, "lat", "status") == [(1.0, 200), (2.0, None)]
    add_parquet_file(data_dir, "locations", records(locations))
    assert (
        values(observation_ingest_job(spark, data_dir), "temperature_c") == [(4.0,)] * 6
    )
