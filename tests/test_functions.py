"""Tests for column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from galeworks.functions import times
from galeworks.functions.cities import city_key, display_name
from galeworks.functions.json_text import (
    STRING_ARRAY,
    is_json,
    is_json_object,
    to_json_object,
    parse_json_object,
)
from galeworks.functions.severity import is_serious, severity_level
from galeworks.functions.units import pressure_hpa, visibility_km
from galeworks.schemas import DOUBLE, INT, STRING, TIMESTAMP, record
from tests.support import at, make_df, records


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, input_type=STRING):
        rows = ({"n": n, "x": value} for n, value in enumerate(cases))
        input_df = make_df(spark, record(n=INT, x=input_type), *rows)
        actual = records(input_df.select("n", column_fn(col("x")).alias("y")), "n")
        assert dict(zip(cases, (row["y"] for row in actual))) == cases

    return assert_cases


INVALID_TIMES = dict.fromkeys(
    [
        None,
        "",
        "soon",
        "2024-01-15",
        "2024-02-30T10:00:00Z",
        "2024-01-15T24:00:00Z",
        "2024-01-15T10:00:60Z",
        "2024-01-15 10:00:00Z",
        "2024-01-15T10:00:00+0500",
        "2024-01-15T10:00:00+25:00",
        "2024-01-15T10:00:00.5Z",
        " 2024-01-15T10:00:00Z",
        "2024-01-15T10:00:00Z\n",
    ]
)


def test_instant_requires_and_applies_utc_offset(check):
    valid = {
        "2024-01-15T10:00:00Z": at("2024-01-15T10:00:00"),
        "2024-01-15T22:30:00-05:00": at("2024-01-16T03:30:00"),
        "2024-02-29T00:00:00+05:45": at("2024-02-28T18:15:00"),
    }
    check(times.instant, {**valid, **INVALID_TIMES, "2024-01-15T10:00:00": None})


def test_wall_clock_ignores_utc_offset(check):
    check(
        times.wall_clock_as_utc,
        {"2024-03-10T02:30:00-05:00": at("2024-03-10T02:30:00"), **INVALID_TIMES},
    )


def test_fetch_instant_accepts_optional_microseconds_and_offset(check):
    valid = {
        "2024-01-15T10:00:00": at("2024-01-15T10:00:00"),
        "2024-01-15T10:00:00.000123": at("2024-01-15T10:00:00.000123"),
        "2024-01-15T10:00:00.500000Z": at("2024-01-15T10:00:00.500000"),
        "2024-01-15T10:00:00+01:00": at("2024-01-15T09:00:00"),
    }
    check(times.fetch_instant, {**valid, **INVALID_TIMES})


def test_utc_conversions_handle_session_timezone_dst_gap(check):
    dst_gap = at("2024-03-10T02:30:00")
    pre_epoch = at("1969-12-31T23:59:59.250000")
    format_cases = {
        dst_gap: "2024-03-10T02:30:00.000000",
        pre_epoch: "1969-12-31T23:59:59.250000",
    }
    check(times.fetch_text, format_cases, TIMESTAMP)
    check(
        times.utc_day,
        {dst_gap: date(2024, 3, 10), pre_epoch: date(1969, 12, 31)},
        TIMESTAMP,
    )
    check(times.utc_clock, {dst_gap: datetime(2024, 3, 10, 2, 30)}, TIMESTAMP)
    round_trip_cases = {dst_gap: dst_gap, pre_epoch: pre_epoch, None: None}
    check(
        lambda ts: times.from_utc_clock(times.utc_clock(ts)),
        round_trip_cases,
        TIMESTAMP,
    )


def test_converts_between_city_keys_and_display_names(check):
    names = {
        "st_ana": "St Ana",
        "o'dell-on-sea": "O'Dell-On-Sea",
        "île_ver": "Île Ver",
        "zone_3b": "Zone 3B",
        "LOUD__town": "Loud  Town",
        "": "",
    }
    check(display_name, names)
    check(city_key, {"Île Ver": "île_ver", "ST ANA ": "st_ana_", None: None})


def test_severity_requires_exact_match(check):
    levels = {
        "Extreme": 4,
        "Severe": 3,
        "Moderate": 2,
        "Minor": 1,
        "severe": 0,
        "": 0,
        None: 0,
    }
    check(severity_level, levels)
    check(
        lambda _: is_serious("x"), {"Moderate": True, "Minor": False, "Severe ": False}
    )


def test_zero_pressure_and_visibility_are_null_by_default(check):
    check(pressure_hpa, {101325.0: 1013.25, 0.0: None, None: None}, DOUBLE)
    check(visibility_km, {16090.0: 16.09, 0.0: None}, DOUBLE)
    check(lambda metres: visibility_km(metres, zero_is_null=False), {0.0: 0.0}, DOUBLE)


MALFORMED_JSON = [
    None,
    "",
    "plain text",
    '{"a": 1',
    '{"a": "warm", "s": "cut',
    '{"a": 1} tail',
    '{"a": 1}{"a": 2}',
    '{"a": 1}}',
    '{"a": 1,}',
    '{"n": {"x": 1,}, "a": 2}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"s": "raw\nbreak"}',
]
NON_OBJECT_JSON = ["null", "5", '"text"', '[{"a": 1}]']
JSON_SCHEMA = record(
    a=DOUBLE, s=STRING, list=STRING_ARRAY, n=record(x=DOUBLE, y=STRING)
)
NULL_RECORD = dict.fromkeys(JSON_SCHEMA.names)


def test_detects_malformed_and_non_object_json(check):
    valid_objects = {"{}": True, ' \n{"a": []} ': True}
    check(
        is_json_object,
        {**valid_objects, **dict.fromkeys(MALFORMED_JSON + NON_OBJECT_JSON, False)},
    )
    check(
        is_json,
        {
            **dict.fromkeys(NON_OBJECT_JSON, True),
            **dict.fromkeys(MALFORMED_JSON, False),
        },
    )
    check(
        lambda text: parse_json_object(text, JSON_SCHEMA),
        dict.fromkeys(MALFORMED_JSON + NON_OBJECT_JSON),
    )


def test_invalid_json_field_does_not_affect_other_fields(check):
    cases = {
        "{}": NULL_RECORD,
        '{"a": "1.5", "s": 3, "extra": {"a": 1}}': {**NULL_RECORD, "s": "3"},
        '{"a": "NaN", "s": true}': {**NULL_RECORD, "s": "true"},
        '{"n": [1, {"y": "q"}], "a": 2}': {**NULL_RECORD, "a": 2.0},
        '{"n": {"x": "far", "y": "k"}, "a": 2}': {
            **NULL_RECORD,
            "a": 2.0,
            "n": {"x": None, "y": "k"},
        },
        '{"list": "RA", "s": "\\u00e9\\n"}': {**NULL_RECORD, "s": "é\n"},
        '{"list": ["RA", null, "RA"], "A": 1}': {
            **NULL_RECORD,
            "list": ["RA", None, "RA"],
        },
    }
    check(lambda text: parse_json_object(text, JSON_SCHEMA, any_as_text=True), cases)


def test_to_json_object_includes_nulls_and_uses_utc(check):
    cases = {
        at("2024-03-10T02:30:00"): '{"x":"2024-03-10 02:30:00"}',
        None: '{"x":null}',
    }
    check(lambda ts: to_json_object(struct(ts)), cases, TIMESTAMP)
