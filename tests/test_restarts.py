"""Test that streaming results do not depend on input batching or failure points.

The input arrives in two parts, with a restart between them. While the second is processed, a
failure is injected immediately after each write and the job is restarted.
"""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from galeworks.plans import queries as plans
from galeworks.schemas import ARRIVAL_ORDER
from galeworks.sources.datasets import DATASETS, dataset_path
from galeworks.sources.files import Folder
from galeworks.streaming import queries as streaming
from tests.stated_results import REFERENCE_SQL
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    run_sql,
    get_selected_param_values,
)

ANY_ORDER = ()
FETCH_ORDER = ("fetched_at", "response_id")

# Maps each job to its streaming datasets and their required sort order.
JOBS = {
    streaming.daily_averages_job: {"observation_messages": ANY_ORDER},
    streaming.stream_minute_averages: {"observations": ANY_ORDER},
    streaming.stream_sliding_averages: {"observations": ANY_ORDER},
    streaming.alerts_job: {"alert_messages": ANY_ORDER},
    streaming.alerts_takeover_job: {"alert_messages": ANY_ORDER},
    streaming.changelog_job: {"alert_binlog": ANY_ORDER},
    streaming.alerts_to_changelog_job: {"alert_messages": ARRIVAL_ORDER},
    streaming.stream_current_conditions: {"station_responses": ANY_ORDER},
    streaming.stream_unique_readings: {"observation_messages": ANY_ORDER},
    streaming.stream_alert_readings: {
        "alert_messages": ANY_ORDER,
        "observation_messages": ANY_ORDER,
    },
    streaming.stream_city_alerts: {"alert_records": ANY_ORDER},
    streaming.stream_alert_escalations: {"alert_records": ("seq",)},
    streaming.stream_alert_episodes: {"alert_records": ANY_ORDER},
    streaming.stream_alert_replica: {"changelog_messages": ANY_ORDER},
    streaming.stream_severity_totals: {"alert_binlog": ANY_ORDER},
    plans.responses_to_averages_job: {"station_responses": ANY_ORDER},
    plans.responses_to_alerts_job: {"alert_responses": FETCH_ORDER},
    plans.full_stack_job: {"alert_responses": FETCH_ORDER},
}


def split_dataset(table, order_by):
    """Split a dataset in two. Station lookups happen at startup, so all go in the first part."""
    if order_by:
        table = table.sort_by([(column, "ascending") for column in order_by])
    mask = [n < len(table) / 2 if order_by else n % 2 == 0 for n in range(len(table))]
    if "endpoint" in table.column_names:
        endpoints = table["endpoint"].to_pylist()
        mask = [
            in_first or endpoint != "observation"
            for in_first, endpoint in zip(mask, endpoints)
        ]
    return table.filter(mask), table.filter([not in_first for in_first in mask])


@pytest.fixture(scope="module")
def results(request, spark, rough_data, tmp_path_factory):
    failing_dirs = set()
    original_commit = Folder.reveal

    def commit_then_fail(folder, staged, name):
        original_commit(folder, staged, name)
        if folder.path.startswith(tuple(failing_dirs)) and not folder.path.endswith(
            "station_map"
        ):
            raise RuntimeError("a made-up stop")

    def run_with_restarts(job, base_dir):
        data_dir = str(base_dir / "data")
        output_dir = str(base_dir / "out")
        second_parts = {}
        for name in DATASETS:
            table = pq.read_table(dataset_path(rough_data, name))
            if name in JOBS[job]:
                table, second_parts[name] = split_dataset(table, JOBS[job][name])
            add_parquet_file(data_dir, name, table)
        job(spark, data_dir, output_dir)
        for name, table in second_parts.items():
            add_parquet_file(data_dir, name, table)
        failing_dirs.add(output_dir)
        for failure_count in range(20):
            try:
                return job(spark, data_dir, output_dir).toArrow(), failure_count
            except (StreamingQueryException, RuntimeError) as error:
                assert "a made-up stop" in str(error)
        raise AssertionError("the job writes again on every start")

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Folder, "reveal", commit_then_fail)
        yield {
            job: pool.submit(run_with_restarts, job, tmp_path_factory.mktemp("job"))
            for job in get_selected_param_values(request, "job")
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restarts_do_not_lose_or_duplicate_rows(results, rough_data, job):
    actual, failure_count = results[job].result()
    assert failure_count > 0
    assert_same_rows(actual, run_sql(REFERENCE_SQL[job], rough_data))
