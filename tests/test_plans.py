"""Test physical plan properties that matter at scale, and scratch directory selection."""

import re
from types import SimpleNamespace

import pytest

from galeworks.changes.queries import changes_from_upserts
from galeworks.ingest.queries import observations_decode
from galeworks.observations import queries as observations
from galeworks.session import get_shared_folder


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_window_averages_read_six_columns_and_shuffle_once(plan_of):
    plan = plan_of(observations.hourly_averages)
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert read_schema.count(",") == 5 and "location:struct<city:string>" in read_schema
    assert "PushedFilters: [IsNotNull(location.city)" in plan
    assert count_plan_nodes(plan, "Exchange") == 1


def test_filters_do_not_reparse_messages_or_timestamps(plan_of):
    parsers = {observations_decode: "from_json", observations.rolling_averages: "RLIKE"}
    for query, parser in parsers.items():
        plan = plan_of(query)
        assert parser in plan
        assert not any(parser in line for line in re.findall(r"Condition : .*", plan))


def test_latest_and_ranking_queries_apply_group_limit_before_shuffle(plan_of):
    for query in (
        observations.latest_observation,
        observations.warmest_and_coldest_cities,
    ):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_changes_from_upserts_shuffles_once_without_hot_keys(plan_of):
    assert count_plan_nodes(plan_of(changes_from_upserts), "Exchange") == 1


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
