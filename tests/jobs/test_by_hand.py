"""Small test cases with hand-computed expected results. All input rows are synthetic."""

import json
from datetime import timedelta

from fleetwake.operators.timeline import SLICE_ROWS_SETTING
from fleetwake.plans.alerts.cross_checks import publish_missing
from fleetwake.plans.quality.losses import find_dead_spots
from fleetwake.plans.readings import positions
from fleetwake.plans.serving.dashboard import build_change_feed
from fleetwake.plans.tracks.cleaning import filter_outliers
from fleetwake.plans.tracks.simplification import simplify_tracks
from fleetwake.plans.tracks.trips import find_trips
from fleetwake.sources.topics import FolderTopic
from tests.comparing import assert_same_rows, records, collect_rows
from tests.made_up import DUMP_TIME, make_table

DEGREES_PER_METER = 1 / 111_320


def _at(seconds):
    return DUMP_TIME + timedelta(seconds=seconds)


def _make_reading(seconds, meters_north, **fields):
    coordinates = {"latitude": meters_north * DEGREES_PER_METER, "longitude": 0.0}
    return {
        "rover_id": "a",
        "event_id": str(seconds),
        "event_time": _at(seconds),
        **coordinates,
        **fields,
    }


def _make_messages_df(spark, *payloads):
    rows = [
        {
            "msg_value": json.dumps(payload).encode(),
            "msg_time": _at(offset),
            "partition_id": 0,
            "msg_offset": offset,
        }
        for offset, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(make_table("clean_topic", rows))


def _make_track_df(spark, num_readings, step_micros, latitude_expr):
    return spark.range(num_readings).selectExpr(
        "'a' AS rover_id",
        "string(id) AS event_id",
        f"timestamp_micros(1741500000000000 + id * {step_micros}) AS event_time",
        "timestamp_micros(0) AS kafka_timestamp",
        f"double({latitude_expr}) AS latitude",
        "21D AS longitude",
    )


def test_find_trips_ignores_jumps_and_charging_and_splits_on_outage(spark):
    points = [
        (0, 0, 90.0),
        (10, 40, 88.0),
        (20, 5000, 95.0),
        (50, 5030, 94.0),
        (81, 5030, 50.0),
    ]
    lake = make_table(
        "telemetry_lake",
        [
            _make_reading(time, north, battery_percent=battery)
            for time, north, battery in points
        ],
    )
    trips_df = find_trips(spark.createDataFrame(lake)).select(
        "readings", "distance_m", "battery_used"
    )
    assert_same_rows(collect_rows(trips_df), [(4, 70.0, 3.0), (1, 0.0, 0.0)])


def test_lost_reports_are_attributed_to_last_known_cell(spark):
    readings = [
        _make_reading(seq, north, sequence_no=seq)
        for seq, north in [(1, 0), (2, 0), (6, 900), (7, 900)]
    ]
    dead_spots_df = find_dead_spots(
        spark.createDataFrame(make_table("telemetry_lake", readings))
    )
    assert_same_rows(collect_rows(dead_spots_df), [(0, 0, 2, 1, 3, 1, 0.6)])


def test_change_feed_emits_only_visible_changes(spark):
    states = [
        (0, "leaves", 50.0),
        (0, "same", 50.0),
        (0, "drains", 50.0),
        (2, "same", 50.0),
        (2, "drains", 49.0),
    ]
    polls = [
        {
            "poll_time": _at(time),
            "rover_id": rover,
            "battery_percent": battery,
            "processed_sequence": time,
        }
        for time, rover, battery in states
    ]
    changes_df = build_change_feed(
        spark.createDataFrame(make_table("dashboard_polls", polls))
    )
    first_changes = [(rover, "added", 50.0) for rover in ("leaves", "same", "drains")]
    second_changes = [("leaves", "removed", None), ("drains", "updated", 49.0)]
    assert_same_rows(
        collect_rows(changes_df.select("rover_id", "change", "battery_percent")),
        first_changes + second_changes,
    )


def test_missing_alert_is_published_once_at_new_offset(spark, tmp_path):
    missed = {"eventId": "lost", "airQualityIndex": 100}
    alerted = {"eventId": "sent", "batteryPercent": 20}
    clean_df = _make_messages_df(
        spark, missed, missed, alerted, {"eventId": "fine", "airQualityIndex": 99}
    )
    topic = FolderTopic(str(tmp_path / "repairs"))
    for _ in range(2):
        publish_missing(
            _make_messages_df(spark, {"alertId": "sent:LOW_BATTERY"}), clean_df, topic
        )
        (record,) = records(topic.read(spark))
        assert (json.loads(record.msg_value)["alertId"], record.msg_offset) == (
            "lost:HIGH_AIR_POLLUTION",
            1,
        )


def test_long_straight_track_simplifies_to_endpoints(spark):
    assert (
        simplify_tracks(_make_track_df(spark, 400_000, 1000, "52 + id * 1e-8")).count()
        == 2
    )


def test_burst_within_one_horizon_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "5000")
    burst_df = _make_track_df(
        session, 60_000, 480, "IF(id % 100 = 50, 53 + id * 1e-4, 52)"
    )
    assert len(positions(burst_df).timeline.cuts) > 8
    outliers_df = (
        filter_outliers(burst_df).where("NOT is_kept").selectExpr("int(event_id)")
    )
    assert sorted(collect_rows(outliers_df)) == [
        (event_id,) for event_id in range(50, 60_000, 100)
    ]
