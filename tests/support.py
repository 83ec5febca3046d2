"""Test helpers for building small inputs and comparing results."""

import json
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from galeworks.sources.datasets import DATASETS, dataset_path


def at(iso_string):
    """Parse an ISO timestamp without a time zone as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def make_df(spark, schema, *rows):
    """Create a DataFrame from dictionaries, filling omitted columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def records(df, *order_by):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def values(df, *columns):
    """Collect the selected columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns))), key=_rank
    )


def add_parquet_file(data_dir, dataset, rows):
    """Write dictionaries or an Arrow table to a dataset as one new Parquet file."""
    dataset_dir = Path(dataset_path(str(data_dir), dataset))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), to_arrow_schema(DATASETS[dataset]))
    pq.write_table(
        rows, dataset_dir / f"part-{len(list(dataset_dir.iterdir())):03d}.parquet"
    )


def make_message(
    offset, value, arrival_ts="2024-01-22T10:00:00", partition=0, key=None
):
    """Build a topic message. Dictionaries are serialized as JSON; other values are used as is."""
    return {
        "msg_key": key,
        "msg_value": json.dumps(value) if isinstance(value, dict) else value,
        "topic": "topic",
        "msg_partition": partition,
        "msg_offset": offset,
        "arrival_ts": at(arrival_ts),
    }


def get_selected_param_values(request, param_name):
    """Return a parameter's values for the tests selected to run in the requesting module."""
    items = (item for item in request.session.items if item.module is request.module)
    return [item.callspec.params[param_name] for item in items]


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the datasets in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _rank(row):
    """Return a null-safe sort key, rounded so that floating-point noise does not reorder rows."""

    def to_sortable(value):
        if isinstance(value, float):
            return round(value, 6)
        return repr(value) if isinstance(value, (list, dict)) else value

    return [(value is not None, to_sortable(value)) for value in row]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have equal columns and rows, ignoring row order."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        sorted(
            (
                [_normalize_value(value) for value in row.values()]
                for row in table.to_pylist()
            ),
            key=_rank,
        )
        for table in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"{row} differs from {expected_row}"
