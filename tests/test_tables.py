"""Test keyed tables, batch folders and topics."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BinaryType

from galeworks.changes.publishing import LOG_HEADERS
from galeworks.schemas import (
    ARRIVAL_ORDER,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from galeworks.sources import tables
from galeworks.sources.batches import Batch, BatchFolder
from galeworks.sources.specs import AVERAGES_SPEC, TableSpec
from galeworks.sources.tables import DELETED_COLUMN, ParquetTable
from galeworks.sources.topics import (
    ALERT_TOPIC,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.support import at, make_df, records, values

NOTES_TABLE = TableSpec(
    "notes", record(name=STRING, note=STRING), ("name",), limits={"note": 3}
)


@pytest.fixture
def notes(spark):
    def make_notes_df(**notes_by_name):
        rows = ({"name": name, "note": note} for name, note in notes_by_name.items())
        return make_df(spark, NOTES_TABLE.schema, *rows).withColumn(
            DELETED_COLUMN, col("note") == "del"
        )

    return make_notes_df


def content(table):
    return dict(values(table.read(), "name", "note"))


def test_upsert_replaces_whole_rows_and_preserves_earlier_snapshots(
    spark, tmp_path, notes
):
    table = ParquetTable(spark, str(tmp_path), NOTES_TABLE).create(
        notes(a="1", b="1", c="1")
    )
    snapshot_df = table.read()
    table.upsert(notes(a=None, b="del", d="2"))
    assert content(table) == {"a": None, "c": "1", "d": "2"}
    table.upsert(notes(b="3", d="del"))
    assert content(ParquetTable(spark, str(tmp_path), NOTES_TABLE)) == {
        "a": None,
        "b": "3",
        "c": "1",
    }
    assert snapshot_df.count() == 3


def test_create_does_not_overwrite_existing_table(spark, tmp_path, notes):
    assert content(ParquetTable(spark, str(tmp_path), NOTES_TABLE).create()) == {}
    assert (
        content(ParquetTable(spark, str(tmp_path), NOTES_TABLE).create(notes(a="1")))
        == {}
    )


def test_upsert_is_idempotent_per_batch(spark, tmp_path, notes):
    table = ParquetTable(spark, str(tmp_path), NOTES_TABLE).create()
    table.upsert(notes(a="1"), Batch("stream", 0))
    table.upsert(notes(a="2"), Batch("stream", 0))
    table.upsert(notes(b="3"), Batch("other", 0))
    assert content(table) == {"a": "1", "b": "3"}


def test_failed_write_leaves_table_unchanged(spark, tmp_path, notes):
    table = ParquetTable(spark, str(tmp_path), NOTES_TABLE).create(notes(a="1"))
    failing_df = spark.range(9).selectExpr(
        "'a' AS name", "string(raise_error('made up')) AS note"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert content(table) == {"a": "1"}


def test_compaction_preserves_rows_and_tombstones(spark, tmp_path, notes, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    large_df = spark.range(20_000).selectExpr("concat('n', id) AS name", "'0' AS note")
    table = ParquetTable(spark, str(tmp_path), NOTES_TABLE).create(large_df)
    changes = [notes(n1="del", n2="1"), notes(n2="2"), notes(n3="3"), notes(n3="4")]
    for batch_id, change_df in enumerate(changes):
        table.upsert(change_df, Batch("stream", batch_id))
    expected = {f"n{n}": "0" for n in range(20_000) if n != 1} | {"n2": "2", "n3": "4"}
    reopened = ParquetTable(spark, str(tmp_path), NOTES_TABLE)
    assert content(reopened) == expected
    assert reopened.has_applied(Batch("stream", 3))
    assert values(reopened.matching(notes(n1="").select("name")), DELETED_COLUMN) == [
        (True,)
    ]
    assert len(table.obsolete_paths()) == 4
    assert not any("v0000000001" in path for path in table.obsolete_paths())


def test_averages_are_partitioned_by_day_and_lookups_prune_partitions(spark, tmp_path):
    daily_rows = [
        {"window_start": at(f"2024-01-0{day}T00:00:00"), "city": "A"}
        for day in (1, 2, 3)
    ]
    table = ParquetTable(spark, str(tmp_path), AVERAGES_SPEC)
    table.create(make_df(spark, AVERAGES_SPEC.schema, *daily_rows))
    assert len(list(tmp_path.glob("*/data/*/day=2024-01-0[123]"))) == 3
    pruned_df = table.around(make_df(spark, AVERAGES_SPEC.schema, daily_rows[1]))
    assert values(pruned_df, "window_start") == [(daily_rows[1]["window_start"],)]
    assert table.around(make_df(spark, AVERAGES_SPEC.schema)).count() == 0


def test_validation_counts_characters_and_lists_all_rejection_reasons(spark):
    rows = [{"name": "", "note": "é😀é"}, {"name": "a"}, {"name": "b", "note": "abc "}]
    valid_df, rejected_df = NOTES_TABLE.validate(
        make_df(spark, NOTES_TABLE.schema, *rows, {"note": "long"})
    )
    assert values(valid_df, "name") == [("",), ("a",)]
    assert values(rejected_df, "name", "reasons") == [
        (None, ["name_null", "note_too_long"]),
        ("b", ["note_too_long"]),
    ]


def test_positions_increase_across_alternating_writers_and_empty_batches(
    spark, tmp_path
):
    writer_a, writer_b = (
        BatchFolder(spark, str(tmp_path), record(id=LONG), "id") for _ in range(2)
    )
    writer_a.append(spark.range(2), "first")
    writer_b.append(spark.range(1), "second")
    writer_b.append(spark.range(0), "empty")
    writer_a.append(spark.range(5), "second")
    writer_a.append(spark.range(2), "the_last")
    assert values(writer_b.read(), "id") == [(n,) for n in range(5)]
    assert values(writer_b.read("the_last"), "id") == [(3,), (4,)]


def test_folder_topic_preserves_order_and_compresses_alerts(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), ALERT_TOPIC)
    df = spark.range(200).repartition(4)
    messages_df = topic.arrange(df, "id", ["id"]).selectExpr(
        "'key' AS msg_key",
        "string(id) AS msg_value",
        "timestamp_seconds(0) AS arrival_ts",
    )
    topic.publish(messages_df, "first")
    topic.publish(messages_df, "first")
    actual = [row["msg_value"] for row in records(topic.read(), *ARRIVAL_ORDER)]
    assert actual == [str(n) for n in range(200)]
    for path in tmp_path.rglob("*.parquet"):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "GZIP"


def test_messages_map_to_and_from_kafka_records(spark):
    binary = BinaryType()
    schema = record(
        key=binary,
        value=binary,
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
    )
    kafka_rows = [
        {"key": "île".encode(), "value": b"%d" % n, "offset": n} for n in (2, 0, 1)
    ]
    messages_df = from_kafka_records(make_df(spark, schema, *kafka_rows))
    assert messages_df.schema == MESSAGE_SCHEMA
    sorted_df = KafkaTopic(spark, "unused", "topic").arrange(
        messages_df, "msg_key", ["msg_offset"]
    )
    assert records(to_kafka_records(sorted_df, "b-1")) == [
        {"key": "île", "value": str(n), "headers": [{"key": "batch", "value": b"b-1"}]}
        for n in range(3)
    ]


def test_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 1_000)
    large_df = spark.range(30_000).selectExpr("concat('n', id) AS name", "'0' AS note")
    table = ParquetTable(spark, str(tmp_path), NOTES_TABLE).create(large_df)
    table.upsert(
        large_df.filter("name LIKE '%15'").withColumn("note", lit("1")).coalesce(1)
    )
    keys_df = spark.range(10, 20).selectExpr("concat('n', id) AS name")
    actual = values(table.matching(keys_df), "name", "note")
    assert actual == [(f"n{n}", str(int(n == 15))) for n in range(10, 20)]
    assert table._candidates(keys_df).count() < 30_000 / 6
    assert table.read().count() == 30_000


def test_folder_topic_offsets_are_contiguous(spark, tmp_path):
    for batch_id, (count, num_partitions) in enumerate(
        [(7, 3), (9, 1), (0, 1), (6, 3)]
    ):
        df = spark.range(0, count, 1, num_partitions).selectExpr(
            "string(id) AS msg_value"
        )
        FolderTopic(spark, str(tmp_path), "topic").publish(df, str(batch_id))
    actual = values(
        FolderTopic(spark, str(tmp_path), "topic").read(), "msg_partition", "msg_offset"
    )
    assert actual == [
        (partition, n)
        for partition, count in enumerate((13, 4, 5))
        for n in range(count)
    ]


def test_log_positions_round_trip_through_kafka_headers(spark):
    messages_df = spark.range(7, 8).selectExpr(
        "'k' AS msg_key", "'v' AS msg_value", "id AS log_pos"
    )
    kafka_df = to_kafka_records(messages_df, "b-1", LOG_HEADERS.names).selectExpr(
        "*", "'t' AS topic", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    assert values(from_kafka_records(kafka_df, LOG_HEADERS), *LOG_HEADERS.names) == [
        (7, None, None)
    ]
