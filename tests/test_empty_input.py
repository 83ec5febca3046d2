"""Tests that every query handles empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from galeworks.catalog import get_all_queries
from galeworks.ingest.stations import NoStationError
from galeworks.sources.datasets import DATASETS
from tests.support import add_parquet_file, get_selected_param_values, values

QUERIES = get_all_queries()
JOBS_REQUIRING_STATION = (
    "observation_ingest_job",
    "responses_to_averages_job",
    "full_stack_job",
)
EMPTY_INPUT_ROW_COUNTS = {
    "station_coverage": 1,
    "approx_distinct_alerts": 1,
    "changed_column_counts": 18,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for dataset in DATASETS:
        add_parquet_file(data_dir, dataset, [])

    def run_query(name):
        return values(QUERIES[name](spark, data_dir), "*")

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in get_selected_param_values(request, "name")
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, name):
    if name in JOBS_REQUIRING_STATION:
        assert isinstance(results[name].exception(), NoStationError)
        return
    rows = results[name].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(value == 0 for row in rows for value in row[1:])
