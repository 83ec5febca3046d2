"""Tests that BatchFolder detects other writers' batches without redundant directory listings."""

import pytest

from galeworks.schemas import LONG, record
from galeworks.sources.batches import BatchFolder
from galeworks.sources.files import Folder
from tests.support import values


@pytest.fixture
def handles(spark, tmp_path):
    """Return two handles to the same directory, both of which have seen its first batch."""
    writer, reader = (
        BatchFolder(spark, str(tmp_path), record(id=LONG)) for _ in range(2)
    )
    writer.append(spark.range(1), "first")
    assert reader.last_label() == "first"
    return writer, reader


def test_lists_directory_only_after_another_writer_appends(spark, handles, monkeypatch):
    (writer, reader), list_calls, original_names = handles, [], Folder.names

    def spy_names(folder, subfolder=""):
        list_calls.append(subfolder)
        return original_names(folder, subfolder)

    monkeypatch.setattr(Folder, "names", spy_names)
    writer.append(spark.range(1, 2), "second")
    assert (writer.last_label(), list_calls) == ("second", [])
    assert (reader.last_label(), reader.last_label(), list_calls) == (
        "second",
        "second",
        [""],
    )


def test_reserved_but_uncommitted_batch_can_be_retried(spark, handles, monkeypatch):
    failed_writer, retry_writer = handles

    def fail_commit(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "reveal", fail_commit)
        failed_writer.append(spark.range(1, 2), "second")
    assert retry_writer.last_label() == "first"
    for writer in (retry_writer, failed_writer):
        writer.append(spark.range(1, 2), "second")
    assert values(failed_writer.read(), "id") == [(0,), (1,)]
