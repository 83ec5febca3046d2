"""Tests for type mismatches and malformed JSON, using deliberately corrupted messages."""

from galeworks.changes.envelopes import decode_changes
from galeworks.ingest.decoding import (
    decode_alerts,
    decode_observations,
    find_malformed_messages,
)
from galeworks.schemas import MESSAGE_SCHEMA
from galeworks.streaming import queries
from tests.support import add_parquet_file, make_df, make_message, values


def topic(spark, *payloads):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        *(make_message(n, value) for n, value in enumerate(payloads))
    )


def test_every_message_is_either_decoded_or_quarantined(spark):
    expected_reasons = {
        '{"station_id":"A"},"temperature_c":2': "malformed",
        '"K1","icon":"x"': "malformed",
        '1,"value":{"station_id":"B"}': "malformed",
        '{},"complete":true} trailing': "malformed",
        '{}],"more":[{}': "malformed",
        "{},{}": "malformed",
        "{} {}": "malformed",
        "{}]": "malformed",
        "1,2": "malformed",
        "[{}]": "not_object",
        "null": "not_object",
        " ": "empty",
        ' {"a":1,"a":2} ': None,
        '{"temperature_c":[{}],"location":7,"id":{}}': None,
    }
    messages_df = topic(spark, *expected_reasons)
    quarantined = dict(
        values(find_malformed_messages(messages_df), "msg_offset", "reason")
    )
    assert [quarantined.get(n) for n in range(len(expected_reasons))] == [
        *expected_reasons.values()
    ]
    for decode in (decode_observations, decode_alerts):
        assert values(decode(messages_df), "msg_offset") == [(12,), (13,)]


def test_mistyped_string_fields_decode_to_null_except_in_raw_alerts(spark):
    reading = {
        "station_id": 7,
        "icon": "7",
        "present_weather": ["RA", 1, None],
        "dewpoint_c": 2,
    }
    decoded_df = decode_observations(
        topic(spark, reading | {"location": {"city": {"a": 1}}})
    )
    assert values(decoded_df, *reading, "location.city") == [
        (None, "7", ["RA", None, None], 2, None)
    ]

    change_df = decode_changes(
        topic(spark, {"op": "c", "after": {"alert_id": {"x": 1}, "city": "a"}})
    )
    assert values(change_df, "row_after.alert_id", "row_after.city") == [(None, "a")]

    alert_df = topic(spark, {"id": 9, "severity": True})
    assert values(decode_alerts(alert_df), "id", "severity") == [("9", "true")]


def test_jobs_do_not_use_mistyped_string_fields_as_keys(spark, tmp_path):
    data_dir = str(tmp_path)
    timestamp = "2024-01-22T10:00:00Z"
    readings = [
        {"station_id": 7, "observation_time": timestamp, "location": {"city": city}}
        for city in (5, {"a": 1}, "a")
    ]
    add_parquet_file(
        data_dir,
        "observation_messages",
        [make_message(*args) for args in enumerate(readings)],
    )
    alert = {"id": 9, "city": "a", "severity": "Severe", "sent": timestamp}
    add_parquet_file(data_dir, "alert_messages", [make_message(0, alert)])
    add_parquet_file(
        data_dir,
        "changelog_messages",
        [make_message(0, {"op": "c", "after": {"alert_id": {"x": 1}}})],
    )
    add_parquet_file(data_dir, "stored_averages", [])
    assert values(queries.daily_averages_job(spark, data_dir), "city") == [("a",)]
    assert queries.stream_unique_readings(spark, data_dir).count() == 0
    assert queries.stream_alert_readings(spark, data_dir).count() == 0
    assert queries.stream_alert_replica(spark, data_dir).count() == 0
