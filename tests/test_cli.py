"""End-to-end tests for the command-line interface."""

import uuid

import pytest

from galeworks import cli
from galeworks.plans.sql import FRESH_ALERT_TABLE, OUTPUT_COUNTS
from galeworks.plans.stack import Stack
from galeworks.sources.datasets import read_dataset
from galeworks.sources.specs import AVERAGES_SPEC
from galeworks.streaming.changelog import REPLICA_SPEC, maintain_replica
from galeworks.streaming.runner import finish
from tests.support import values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_runs_individual_jobs_with_custom_cities_and_window(
    spark, small_data, tmp_path, capsys
):
    cities_path = str(tmp_path / "cities.json")
    home_args = ["--home", str(tmp_path / "home")]
    spark.read.parquet(f"{small_data}/locations.parquet").write.json(cities_path)
    cli.main(
        [
            "run",
            "observation-ingest",
            "--data",
            small_data,
            "--cities",
            cities_path,
            *home_args,
        ]
    )
    cli.main(
        ["run", "averages", "--data", small_data, "--window", "1 hour", *home_args]
    )
    cli.main(["show", AVERAGES_SPEC.name, "--rows", "1", *home_args])
    assert "avg_temperature_c" in capsys.readouterr().out
    cli.main(["export", AVERAGES_SPEC.name, str(tmp_path / "exported"), *home_args])
    windows_df = spark.read.parquet(str(tmp_path / "exported"))
    durations_df = windows_df.selectExpr(
        "unix_seconds(window_end) - unix_seconds(window_start)"
    )
    assert [tuple(row) for row in durations_df.distinct().collect()] == [(3600,)]


@pytest.mark.parametrize(
    ("feed", "dataset"), [("observation", "observations"), ("alert", "alert_records")]
)
def test_archives_each_message_exactly_once_in_order(
    spark, small_data, tmp_path, feed, dataset
):
    home_dir = str(tmp_path / "home")
    data_dir = str(tmp_path / "data")
    cli.main(["run", f"{feed}-ingest", "--data", small_data, "--home", home_dir])
    for _ in range(2):
        cli.main(["run", f"{feed}-archive", "--data", data_dir, "--home", home_dir])
    archived = dict(values(read_dataset(spark, data_dir, dataset), "seq", "arrival_ts"))
    published = values(
        getattr(Stack(spark, home_dir), f"{feed}_topic").read(), "arrival_ts"
    )
    assert (
        published and [(arrival_ts,) for arrival_ts in archived.values()] == published
    )


def test_queries_are_listed_and_accept_options(spark, small_data, tmp_path, capsys):
    cli.main(["queries"])
    assert "daily_averages_job" in capsys.readouterr().out
    preview_args = ["query", "table_preview", "--data", small_data]
    result_path = str(tmp_path / "result")
    cli.main([*preview_args, "--set", "count=3", "--write", result_path])
    assert spark.read.parquet(result_path).count() == 3
    with pytest.raises(SystemExit):
        cli.main([*preview_args, "--set", "unknown=3"])


def test_run_options_are_passed_to_stack(small_data, tmp_path, monkeypatch):
    stacks = []
    monkeypatch.setattr(Stack, "start_alerts", lambda stack: stack)
    monkeypatch.setattr(cli, "finish", stacks.append)
    # Dummy credential for this test.
    monkeypatch.setenv("GALEWORKS_KAFKA_JAAS", "made up")
    options = """--kafka host:1 --kafka-setting acks=all --kafka-setting group.id=a=b
        --database-url jdbc:derby:unused --capture-interval 30 --reorder-delay 5
        --messages-per-batch 9 --alert-wall-clock --drop-offsets"""
    cli.main(
        [
            "run",
            "alerts",
            "--data",
            small_data,
            "--home",
            str(tmp_path),
            *options.split(),
        ]
    )
    settings = stacks[0].settings
    assert (settings.capture_interval, settings.reorder_delay) == (30, 5)
    assert (
        settings.alert_wall_clock and settings.drop_offsets and not settings.wall_clock
    )
    assert settings.batch_limit.for_kafka() == {"maxOffsetsPerTrigger": 9}
    assert stacks[0].alert_topic.options == {
        "kafka.bootstrap.servers": "host:1",
        "kafka.acks": "all",
        "kafka.group.id": "a=b",
        "kafka.sasl.jaas.config": "made up",
    }
