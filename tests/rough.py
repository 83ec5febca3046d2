"""Build a dirty copy of the sample data: nulls in all nullable columns, duplicates and key skew."""

import duckdb

from galeworks.sources.datasets import DATASETS, dataset_path
from tests.support import add_parquet_file

_MESSAGE_COLUMNS = ("msg_offset", "msg_partition", "topic", "arrival_ts")
# Non-nullable columns of each dataset. The first two form the row key.
REQUIRED_COLUMNS = {
    "locations": ("city_key", "lat", "lon"),
    "station_responses": ("response_id", "endpoint", "url", "fetched_at"),
    "alert_responses": ("response_id", "url", "lat", "lon", "fetched_at"),
    "observations": ("seq", "arrival_ts"),
    "alert_records": ("seq", "arrival_ts"),
    "observation_messages": _MESSAGE_COLUMNS,
    "alert_messages": _MESSAGE_COLUMNS,
    "changelog_messages": _MESSAGE_COLUMNS,
    "stored_averages": ("window_start", "city"),
    "stored_alerts": ("alert_id", "alert_id"),
    "alert_snapshot": ("alert_id", "snapshot_pos"),
    "alert_binlog": ("log_pos", "committed_at", "op", "alert_id"),
}
_HOT_ALERT_EXPR = "regexp_replace(msg_value, 'urn:alert:[0-9a-f]+', 'hot', 'g')"
_SKEW_EXPRS = {
    "station_responses": {
        "station_id": "IF(station_id IS NULL, NULL, mode(station_id) OVER ())"
    },
    "alert_records": {"id": "'hot'"},
    "alert_messages": {"msg_value": _HOT_ALERT_EXPR},
    "changelog_messages": {"msg_value": _HOT_ALERT_EXPR},
    "alert_binlog": {"alert_id": "'hot'"},
}
_DATASETS_ALLOWING_DUPLICATES = ("observations", "alert_records", "alert_binlog")


def _build_dirty_data_sql(dataset, source_dir):
    row_key = ", ".join(REQUIRED_COLUMNS[dataset][:2])
    select_exprs = []
    for column in DATASETS[dataset].names:
        expr = column
        if column in _SKEW_EXPRS.get(dataset, {}):
            expr = (
                f"IF(hash({row_key}) % 3 = 0, {_SKEW_EXPRS[dataset][column]}, {expr})"
            )
        if column not in REQUIRED_COLUMNS[dataset]:
            expr = f"IF(hash(hash({row_key}) || '{column}') % 40 = 0, NULL, {expr})"
        select_exprs.append(f"{expr} AS {column}")
    query = (
        f"SELECT {', '.join(select_exprs)} FROM '{dataset_path(source_dir, dataset)}'"
    )
    if dataset in _DATASETS_ALLOWING_DUPLICATES:
        query += f" UNION ALL FROM ({query}) WHERE hash({row_key}) % 7 = 0"
    return f"FROM ({query}) ORDER BY hash({row_key})"


def write_dirty_copy(source_dir, target_dir):
    """Write a dirty, reordered copy of every dataset in ``source_dir`` to ``target_dir``."""
    with duckdb.connect() as connection:
        for dataset in DATASETS:
            add_parquet_file(
                target_dir,
                dataset,
                connection.sql(
                    _build_dirty_data_sql(dataset, source_dir)
                ).to_arrow_table(),
            )
