"""Test that a scratch context removes only its own intermediate tables on exit."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from galeworks.operators.components import connected_components
from galeworks.session import scratch, get_shared_folder, new_scratch_path
from galeworks.sources.files import Folder
from tests.support import values


def new_folder(spark):
    folder = Folder(spark, new_scratch_path(spark, "table"))
    folder.create()
    return folder


def test_scratch_cleanup_is_scoped_to_its_context_and_thread(spark):
    earlier = new_folder(spark)
    with ThreadPoolExecutor(1) as pool, scratch(spark):
        outer = new_folder(spark)
        other_thread_folder = pool.submit(new_folder, spark).result()
        with scratch(spark):
            inner = new_folder(spark)
        assert outer.holds("") and not inner.holds("")
    later = new_folder(spark)
    assert not outer.holds("")
    assert all(folder.holds("") for folder in (earlier, other_thread_folder, later))


def test_scratch_cleans_up_on_exception(spark):
    with pytest.raises(KeyError), scratch(spark):
        folder = new_folder(spark)
        raise KeyError
    assert not folder.holds("")


def test_connected_components_removes_intermediate_tables(spark):
    components_df = connected_components(spark.range(40).selectExpr("id", "id + 1"))
    assert len(set(values(components_df, "component"))) == 1
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("**/edges-*")
    )
