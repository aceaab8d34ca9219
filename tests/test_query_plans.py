"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from waylake.catalog import all_queries


@pytest.fixture
def plan_of(session_with, sample_dir, capsys):
    """Return a function that gets a query's physical plan with auto broadcast joins disabled."""
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain(name: str) -> str:
        all_queries()[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_labelling_runs_in_jvm_without_shuffle(plan_of):
    plan = plan_of("position_labels")
    assert count_shuffles(plan) == 0
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize("name", ["trip_legs"])
def test_per_trip_queries_shuffle_once(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1


@pytest.mark.parametrize(
    "name", ["message_parse", "route_document_scan", "route_simplify"]
)
def test_documents_are_parsed_once_and_not_shuffled(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("from_json(StructField"), count_shuffles(plan)) == (1, 0)


@pytest.mark.parametrize("name", ["vehicle_encounters", "route_deviation"])
def test_bucketed_join_shuffles_each_side_and_result_once(plan_of, name):
    assert count_shuffles(plan_of(name)) == 3


@pytest.mark.parametrize("name", ["density_tiles", "model_progress_funnel"])
def test_reports_without_windows_trigger_no_sampling_job(spark, sample_dir, name):
    spark.sparkContext.setJobGroup(name, "planning only")
    try:
        all_queries()[name](spark, sample_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)


def test_offset_gaps_query_prunes_payload_column(plan_of):
    assert "value" not in plan_of("topic_offset_gaps")
