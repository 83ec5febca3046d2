"""Test streaming windows, watermarks and live mode, using synthetic messages."""

from datetime import datetime, timedelta, timezone

import pytest

from galeworks.ingest.decoding import decode_observations
from galeworks.plans.queries import averages_backfill
from galeworks.sources.datasets import read_dataset, stream_dataset
from galeworks.sources.specs import AVERAGES_SPEC
from galeworks.sources.tables import ParquetTable
from galeworks.streaming import alerts, averages, queries
from galeworks.streaming.runner import finish, start_stream
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at,
    make_message,
    records,
    values,
)

DAY = at("2024-01-22T00:00:00")


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "data"), str(tmp_path / "out")


def make_observation_message(
    offset, temperature, city="Ana", arrival="2024-01-22T10:00:00"
):
    return make_message(
        offset, {"temperature_c": temperature, "location": {"city": city}}, arrival
    )


def make_alert_records(*fetch_times):
    return [
        {
            "seq": 0,
            "city": "a",
            "severity": "Severe",
            "fetched_at": f"2024-01-22T{fetch_time}",
        }
        for fetch_time in fetch_times
    ]


def test_averages_replace_stored_rows_and_recover_from_checkpoint_loss(spark, folders):
    data_dir, output_dir = folders
    stale_row = {
        "window_start": DAY,
        "city": "Ana",
        "avg_temperature_c": 99.0,
        "avg_humidity": 9.0,
    }
    add_parquet_file(data_dir, "stored_averages", [stale_row])
    add_parquet_file(
        data_dir,
        "observation_messages",
        [
            make_observation_message(0, 10),
            make_observation_message(1, "20"),
            make_observation_message(2, 20, arrival="2024-01-22T23:59:59.999"),
            make_observation_message(3, 7, arrival="2024-01-23T00:00:00"),
            make_observation_message(4, 1, city=None),
            make_observation_message(5, 1, city="x" * 101),
        ],
    )
    result_df = queries.daily_averages_job(spark, data_dir, output_dir)
    assert values(result_df, "window_start", "avg_temperature_c", "avg_humidity") == [
        (DAY, 15.0, None),
        (DAY + timedelta(days=1), 7.0, None),
    ]
    table = ParquetTable(spark, output_dir, AVERAGES_SPEC)
    rejected_df = spark.read.parquet(f"{table.rejects_path}/*")
    assert values(rejected_df, "reasons") == [(["city_null"],), (["city_too_long"],)]

    add_parquet_file(
        data_dir, "observation_messages", [make_observation_message(6, 60)]
    )
    messages_df = stream_dataset(spark, data_dir, "observation_messages")
    finish(averages.average_messages(messages_df, table, f"{output_dir}/new-progress"))
    assert values(table.read(), "avg_temperature_c") == [(7.0,), (30.0,)]


def test_backfill_preserves_open_window_state(spark, folders):
    data_dir, output_dir = folders
    add_parquet_file(data_dir, "stored_averages", [])
    add_parquet_file(
        data_dir, "observation_messages", [make_observation_message(0, 10)]
    )
    queries.daily_averages_job(spark, data_dir, output_dir)
    archived_row = {
        "seq": 0,
        "arrival_ts": DAY,
        "temperature_c": 11.0,
        "location": {"city": "Ana"},
    }
    add_parquet_file(data_dir, "observations", [archived_row])
    merged_df = averages_backfill(spark, data_dir, output_dir)
    assert values(merged_df, "avg_temperature_c", "outcome") == [(11.0, "replaced")]
    add_parquet_file(
        data_dir, "observation_messages", [make_observation_message(1, 20)]
    )
    assert values(
        queries.daily_averages_job(spark, data_dir, output_dir), "avg_temperature_c"
    ) == [(15.0,)]


def test_processing_time_assigns_backlog_to_current_window(spark, folders):
    data_dir, output_dir = folders
    table = ParquetTable(spark, output_dir, AVERAGES_SPEC).create()
    for batch in (
        [make_observation_message(0, 10), make_observation_message(1, 1, city=None)],
        [make_observation_message(2, 20)],
    ):
        add_parquet_file(data_dir, "observation_messages", batch)
        messages_df = stream_dataset(spark, data_dir, "observation_messages")
        finish(
            averages.average_on_wall_clock(
                messages_df, table, f"{output_dir}/progress", "100 days"
            )
        )
    (row,) = records(table.read())
    assert row["window_start"] <= datetime.now(timezone.utc) < row["window_end"]
    assert row["avg_temperature_c"] == 15.0


def test_live_job_stays_active_and_processes_new_input(spark, folders):
    data_dir, output_dir = folders
    add_parquet_file(
        data_dir, "observation_messages", [make_observation_message(0, 10)]
    )
    table = ParquetTable(spark, output_dir, AVERAGES_SPEC).create()
    messages_df = stream_dataset(spark, data_dir, "observation_messages")
    query = averages.average_messages(
        messages_df, table, f"{output_dir}/progress", live=True
    )
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(1)
        add_parquet_file(
            data_dir, "observation_messages", [make_observation_message(1, 20)]
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(table.read(), "avg_temperature_c") == [(15.0,)]


def test_watermark_evicts_expired_minute_windows(spark, folders):
    data_dir, output_dir = folders
    table = ParquetTable(spark, output_dir, alerts.MINUTE_COUNTS_SPEC).create()
    for fetch_times in (
        ["00:00:05", "00:01:09"],
        ["00:00:30", "00:02:00"],
        ["00:00:40", "00:01:01"],
    ):
        add_parquet_file(data_dir, "alert_records", make_alert_records(*fetch_times))
        alerts_df = stream_dataset(spark, data_dir, "alert_records")
        query = alerts.count_per_minute(alerts_df, table, f"{output_dir}/progress")
        finish(query)
    assert [row["row_count"] for row in records(table.read(), "window_start")] == [
        2,
        2,
        1,
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_late_record_merges_two_episodes(spark, folders):
    data_dir, output_dir = folders
    add_parquet_file(
        data_dir,
        "alert_records",
        make_alert_records("01:00:00", "05:00:00", "07:00:00.000001"),
    )
    assert queries.stream_alert_episodes(spark, data_dir, output_dir).count() == 3
    add_parquet_file(data_dir, "alert_records", make_alert_records("03:00:00"))
    episodes_df = queries.stream_alert_episodes(spark, data_dir, output_dir)
    assert values(episodes_df, "first_seen", "record_count") == [
        (at("2024-01-22T01:00:00"), 3),
        (at("2024-01-22T07:00:00.000001"), 1),
    ]


def test_stream_decoding_matches_batch_decoding(spark, small_data, tmp_path):
    batches = []
    stream_df = decode_observations(
        stream_dataset(spark, small_data, "observation_messages")
    )
    finish(
        start_stream(
            stream_df, lambda df, _: batches.append(df.toArrow()), str(tmp_path)
        )
    )
    expected_df = decode_observations(
        read_dataset(spark, small_data, "observation_messages")
    )
    assert_same_rows(*batches, expected_df)
