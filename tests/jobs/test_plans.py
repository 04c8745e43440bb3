"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from fleetwake.schemas import ALERT
from fleetwake.sources.messages import (
    derive_alerts,
    parse_raw_events,
    rover_reports,
    to_records,
)
from fleetwake.sources.tables import read_table
from tests.comparing import get_physical_plan
from tests.scenarios import JOBS


def _count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("map_markers", 0),
        ("rover_list_rows", 0),
        ("aqi_trace", 0),
        ("latest_alerts_view", 0),
        ("aqi_index_check", 0),
        ("fleet_summary_counters", 1),
        ("heading_rose", 1),
        ("impossible_jumps", 1),
        ("dead_reckoning_check", 1),
        ("track_resample", 1),
        ("track_outlier_filter", 1),
        ("track_simplification", 1),
        ("rolling_aqi", 1),
        ("distance_travelled", 2),
        ("status_history", 2),
        ("rover_trips", 2),
    ],
)
def test_job_has_expected_shuffle_count_and_prunes_json_text(
    spark, scenarios, name, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, scenarios.folders["sample"]))
    assert _count_operators("Exchange", plan) == shuffles
    assert "json_text" not in plan
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)


def test_only_rows_of_sliced_keys_are_shuffled_twice(awkward, scenarios):
    plan = get_physical_plan(
        JOBS["impossible_jumps"](awkward, scenarios.folders["made_up"])
    )
    scan_filter_ids = re.findall(r"Filter \((\d+)\)\n[ :+-]*Scan", plan)
    conditions = [
        re.search(rf"\({node_id}\) Filter.*\n.*\nCondition : (.*)", plan)[1]
        for node_id in scan_filter_ids
    ]
    assert sorted("xxhash64" in condition for condition in conditions) == [False, True]
    assert (
        _count_operators("BroadcastHashJoin", plan),
        _count_operators("SortMergeJoin", plan),
    ) == (1, 0)


@pytest.mark.parametrize("name", ["alert_episodes", "track_simplification"])
def test_sliced_sessionization_pushes_hot_key_filter_into_one_of_two_lake_scans(
    awkward, scenarios, name
):
    scans = re.findall(
        r"Scan parquet.*\n(?:.+\n)+",
        get_physical_plan(JOBS[name](awkward, scenarios.folders["made_up"])),
    )
    lake_scans = [scan for scan in scans if "event_id" in scan]
    assert sorted(
        bool(re.search(r"(In|EqualTo)\(rover_id,", scan)) for scan in lake_scans
    ) == [False, True]


def test_filters_do_not_reparse_messages(spark, scenarios):
    messages = read_table(spark, scenarios.folders["sample"], "raw_topic")
    for df in (
        to_records(derive_alerts(parse_raw_events(messages)), ALERT),
        rover_reports(messages),
    ):
        plan = get_physical_plan(df)
        assert sum("from_json" in line for line in plan.splitlines()) == 1
        assert _count_operators("Exchange", plan) == 0
