"""Command-line interface to poll the weather service, run jobs, maintain tables and run queries."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession

from galeworks.catalog import get_all_queries
from galeworks.changes.outside import MirrorMonitor
from galeworks.functions.times import timestamp_literal
from galeworks.ingest import polling
from galeworks.operators.ranking import preview
from galeworks.plans import maintenance
from galeworks.plans.stack import Settings, Stack
from galeworks.schemas import ARRIVAL_ORDER
from galeworks.session import build_session
from galeworks.sources.datasets import BatchLimit, read_dataset, read_locations
from galeworks.sources.service import ServiceConfig
from galeworks.sources.specs import ALERTS_SPEC, AVERAGES_SPEC
from galeworks.sources.topics import ALERT_TOPIC, CHANGELOG_TOPIC, OBSERVATION_TOPIC
from galeworks.streaming.runner import finish

# Read credentials from environment variables to keep them out of process listings.
_DB_CREDENTIAL_ENV_VARS = {
    "user": "GALEWORKS_DB_USER",
    "password": "GALEWORKS_DB_PASSWORD",
}
_KAFKA_CREDENTIAL_ENV_VARS = {"sasl.jaas.config": "GALEWORKS_KAFKA_JAAS"}
_POLLERS = {
    "stations": polling.discover_stations,
    "observations": polling.poll_observations,
    "alerts": polling.poll_alerts,
}
_MAIN_JOBS = ("observation-ingest", "alert-ingest", "averages", "alerts", "changelog")
_JOBS = ("all", *_MAIN_JOBS, "observation-archive", "alert-archive")
_OUTPUT_SORT_KEYS = {
    AVERAGES_SPEC.name: AVERAGES_SPEC.keys,
    ALERTS_SPEC.name: ALERTS_SPEC.keys,
    **dict.fromkeys((OBSERVATION_TOPIC, ALERT_TOPIC, CHANGELOG_TOPIC), ARRIVAL_ORDER),
}


def _read_cities(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.cities is None:
        return read_dataset(spark, args.data, "locations")
    return read_locations(
        spark, args.cities, PurePosixPath(args.cities).suffix.lstrip(".")
    )


def _read_env_options(env_vars: dict[str, str]) -> dict[str, str]:
    return {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }


def _build_stack(
    spark: SparkSession, args: argparse.Namespace, **running: object
) -> Stack:
    kafka_config = dict(setting.split("=", 1) for setting in args.kafka_setting)
    settings = Settings(
        window=args.window,
        split_updates=not args.full_updates,
        kafka_servers=args.kafka,
        kafka_client=kafka_config | _read_env_options(_KAFKA_CREDENTIAL_ENV_VARS),
        database_url=args.database_url,
        database_properties=_read_env_options(_DB_CREDENTIAL_ENV_VARS),
        **running,
    )
    return Stack(spark, args.home, settings)


def _get_as_of_timestamp(args: argparse.Namespace) -> Column:
    return timestamp_literal(args.as_of or datetime.now(timezone.utc).isoformat())


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    service_config = ServiceConfig(
        args.base_url, args.user_agent, tasks=args.tasks, threads=args.threads
    )
    _POLLERS[args.what](_read_cities(spark, args), service_config, args.data)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.capture_interval is not None and not args.database_url:
        raise SystemExit("--capture-interval needs --database-url")
    stack = _build_stack(
        spark,
        args,
        live=args.live,
        batch_limit=BatchLimit(
            args.bytes_per_batch, args.files_per_batch, args.messages_per_batch
        ),
        reorder_delay=args.reorder_delay,
        wall_clock=args.wall_clock,
        alert_wall_clock=args.alert_wall_clock,
        drop_offsets=args.drop_offsets,
        capture_interval=args.capture_interval,
    )
    load_cities = partial(_read_cities, spark, args)
    if args.job == "all":
        stack.run(load_cities(), args.data)
        stack.output_counts().show(truncate=False)
        return
    job_launchers = {
        "observation-ingest": lambda: stack.start_observation_ingest(
            load_cities(), args.data
        ),
        "alert-ingest": lambda: stack.start_alert_ingest(load_cities(), args.data),
        "averages": stack.start_averages,
        "alerts": stack.start_alerts,
        "changelog": stack.start_changelog,
        "observation-archive": lambda: stack.start_observation_archive(args.data),
        "alert-archive": lambda: stack.start_alert_archive(args.data),
    }
    finish(job_launchers[args.job]())


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    stack = _build_stack(spark, args)
    if args.table == "averages":
        observations = read_dataset(spark, args.data, "observations")
        maintenance.backfill_averages(observations, stack.averages, args.window)
    else:
        records = read_dataset(spark, args.data, "alert_records")
        maintenance.backfill_alerts(
            records, stack.alerts, _get_as_of_timestamp(args), stack.journal.record
        )


def _sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    stack = _build_stack(spark, args)
    sweep_results = maintenance.sweep_alerts(
        stack.alerts, stack.journal, _get_as_of_timestamp(args)
    )
    sweep_results.groupBy("action").count().show()


def _capture(spark: SparkSession, args: argparse.Namespace) -> None:
    if not args.database_url:
        raise SystemExit("capture needs --database-url")
    stack = _build_stack(spark, args)
    MirrorMonitor(stack.alerts, stack.journal, interval=0).poll()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    rows = _build_stack(spark, args).read_output(args.output)
    preview(rows, _OUTPUT_SORT_KEYS[args.output], args.rows).show(
        args.rows, truncate=args.width
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    _build_stack(spark, args).read_output(args.output).write.parquet(args.path)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_all_queries()[args.name]
    parameters = list(inspect.signature(query).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in parameters}
    options = {}
    for setting in args.set:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{args.name} has the options {list(defaults)}, not {name!r}"
            )
        options[name] = (
            raw_value if defaults[name] is None else type(defaults[name])(raw_value)
        )
    result = query(spark, args.data, **options)
    if args.write:
        result.write.parquet(args.write)
    else:
        result.show(args.rows, truncate=args.width)


def _build_option_groups() -> dict[str, argparse.ArgumentParser]:
    """Build parent parsers for the options shared between subcommands."""
    names = ("data", "cities", "stack", "clock", "display")
    groups = {name: argparse.ArgumentParser(add_help=False) for name in names}
    groups["data"].add_argument("--data", required=True, help="the data folder")
    groups["cities"].add_argument(
        "--cities",
        help="a .csv, .json or .parquet city list (default: the data folder's)",
    )
    add_stack_option = groups["stack"].add_argument
    add_stack_option(
        "--home", required=True, help="the folder for topics, tables and saved progress"
    )
    add_stack_option(
        "--window", default="1 day", help="the length of the averages' windows"
    )
    add_stack_option(
        "--full-updates", action="store_true", help="publish an update as one message"
    )
    add_stack_option(
        "--kafka", metavar="SERVERS", help="keep the topics on these Kafka brokers"
    )
    add_stack_option(
        "--kafka-setting",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a client setting such as acks=all; may be repeated",
    )
    add_stack_option(
        "--database-url",
        metavar="URL",
        help="also deliver both tables to this JDBC database",
    )
    groups["clock"].add_argument(
        "--as-of", help="an ISO time with its zone (default: now)"
    )
    groups["display"].add_argument("--rows", type=int, default=10, help="rows to print")
    groups["display"].add_argument(
        "--width", type=int, default=40, help="per cell; 0 for all"
    )
    return groups


def _add_run_options(run: argparse.ArgumentParser) -> None:
    add_limit = partial(run.add_argument, type=int, metavar="N")
    add_limit(
        "--bytes-per-batch", default=BatchLimit.size, help="of a backlog in folders"
    )
    add_limit("--files-per-batch", help="instead of --bytes-per-batch")
    add_limit(
        "--messages-per-batch",
        default=BatchLimit.messages,
        help="of a backlog on Kafka",
    )
    add_duration = partial(run.add_argument, type=int, metavar="SECONDS")
    add_duration(
        "--reorder-delay",
        default=0,
        help="when live, wait for messages that are out of order",
    )
    add_duration(
        "--capture-interval",
        help="publish other writers' changes to the database's alerts",
    )
    add_flag = partial(run.add_argument, action="store_true")
    add_flag("--wall-clock", help="average by processing time")
    add_flag("--alert-wall-clock", help="judge alerts active by processing time")
    add_flag("--drop-offsets", help="store the wall clocks of an alert's times")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="galeworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    groups = _build_option_groups()

    def add_command(
        name: str, summary: str, *group_names: str
    ) -> argparse.ArgumentParser:
        parents = [groups[group] for group in group_names]
        return subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )

    poll = add_command("poll", "poll the weather service once", "data", "cities")
    poll.add_argument("what", choices=_POLLERS)
    poll.add_argument("--base-url", required=True, help="the service's address")
    poll.add_argument(
        "--user-agent", default="galeworks", help="best with a contact address"
    )
    poll.add_argument("--tasks", type=int, help="Spark tasks that make requests")
    poll.add_argument("--threads", type=int, default=20, help="open requests per task")

    run = add_command("run", "run the stream jobs", "data", "cities", "stack")
    run.add_argument(
        "job", choices=_JOBS, nargs="?", default="all", help="all: the first five"
    )
    run.add_argument(
        "--live", action="store_true", help="keep running when the input is used up"
    )
    _add_run_options(run)

    backfill = add_command(
        "backfill", "merge an archive into a table", "data", "stack", "clock"
    )
    backfill.add_argument("table", choices=("averages", "alerts"))

    add_command(
        "sweep", "delete expired alerts and refresh the active flag", "stack", "clock"
    )
    add_command(
        "capture",
        "log what other writers changed in the database's alert table",
        "stack",
    )

    show = add_command(
        "show", "print the first rows of a table or topic", "stack", "display"
    )
    show.add_argument("output", choices=_OUTPUT_SORT_KEYS)

    export = add_command(
        "export", "write a table or topic as plain Parquet for other tools", "stack"
    )
    export.add_argument("output", choices=_OUTPUT_SORT_KEYS)
    export.add_argument("path", help="a path that does not exist yet")

    add_command("queries", "list the ready-made queries")
    query = add_command("query", "run a ready-made query", "data", "display")
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    query.add_argument("--write", metavar="PATH", help="write Parquet to this new path")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in get_all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    handlers = {
        "poll": _poll,
        "run": _run,
        "backfill": _backfill,
        "sweep": _sweep,
        "capture": _capture,
        "show": _show,
        "export": _export,
        "query": _query,
    }
    handlers[args.command](build_session(), args)
