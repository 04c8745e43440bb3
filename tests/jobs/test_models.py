"""Evaluate the models on held-out data and on synthetic tracks with known ground truth."""

import math
import random
from datetime import timedelta
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetwake.plans.models.anomalies import score_anomalies
from fleetwake.plans.models.battery import forecast_battery_life
from fleetwake.plans.models.early_warning import FEATURES, build_labelled_examples
from fleetwake.plans.models.imputation import evaluate_imputation
from fleetwake.plans.models.smoothing import smooth_tracks
from fleetwake.plans.tracks.simplification import simplify_tracks
from fleetwake.sources.tables import read_lake_table
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    group_records,
    records,
    collect_rows,
    select,
)
from tests.made_up import DUMP_TIME, make_table
from tests.scenarios import parametrize_job

DEGREES_PER_METER = 1 / 111_320


def _build_readings_query(condition):
    return f"""-- uses: timed_rows
        SELECT DISTINCT ON (rover_id, event_time) rover_id, event_time, air_quality_index, air_quality_raw,
            minute(event_time) % 5 = 0 AS is_held_out, event_time >= TIMESTAMPTZ '2025-03-08 00:00:00Z' AS is_scored
        FROM timed_rows WHERE {condition} ORDER BY event_time, kafka_timestamp, event_id"""


def _rms(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def _make_northbound_track(rover_id, seconds, fix_noise_meters, rng):
    """Generate one reading per second for a rover driving due north at 2 m/s."""
    return [
        {
            "rover_id": rover_id,
            "event_id": f"{rover_id}/{second}",
            "event_time": DUMP_TIME + timedelta(seconds=second),
            "kafka_timestamp": DUMP_TIME + timedelta(seconds=second),
            "latitude": (2 * second + rng.gauss(0, fix_noise_meters))
            * DEGREES_PER_METER,
            "longitude": rng.gauss(0, fix_noise_meters) * DEGREES_PER_METER,
            "heading_degrees": 0.0,
            "speed_meters_per_second": 2.0,
            "air_quality_raw": 0.5 + 0.2 * math.sin(second / 100),
            "air_quality_index": round(95 + 10 * math.sin(second / 100)),
            "battery_percent": 90 - 0.03 * second,
            "is_alive": True,
        }
        for second in range(seconds)
    ]


def _make_lake_df(spark, rows):
    return spark.createDataFrame(make_table("telemetry_lake", rows))


@parametrize_job("air_quality_imputation_model", "sample", "large")
def test_imputation_beats_mean_baseline_on_held_out_minutes(result, data_dir):
    valid_condition = "air_quality_raw BETWEEN 0 AND 1 AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    splits = group_records(
        select(data_dir, _build_readings_query(valid_condition)), "is_held_out"
    )
    held_out = [
        (row.rover_id, row.event_time, row.air_quality_raw) for row in splits[True]
    ]
    assert_same_rows([row[:3] for row in collect_rows(result)], held_out)
    train_mean = fmean(row.air_quality_raw for row in splits[False])
    predictions = records(result)
    assert all(0 <= row.predicted_raw <= 1 for row in predictions)
    rmse = _rms(row.predicted_raw - row.observed_raw for row in predictions)
    assert rmse <= 0.8 * _rms(train_mean - row.observed_raw for row in predictions)


def test_imputation_does_not_leak_held_out_values(spark):
    rows = _make_northbound_track("a", 900, 0, random.Random(1))
    modified_rows = [
        row | {"air_quality_raw": 0.01} if row["event_time"].minute % 5 == 0 else row
        for row in rows
    ]
    original_df, modified_df = (
        evaluate_imputation(_make_lake_df(spark, lake_rows)).drop("observed_raw")
        for lake_rows in (rows, modified_rows)
    )
    assert_same_rows(collect_rows(original_df), collect_rows(modified_df))


@parametrize_job("pollution_early_warning_model", "large", "made_up")
def test_warnings_have_correct_labels_and_meet_auc_threshold(
    result, data_dir, scenario
):
    expected = []
    for series in group_records(
        select(data_dir, _build_readings_query("air_quality_index IS NOT NULL")),
        "rover_id",
    ).values():
        series = [row for row in series if row.is_scored]
        for index, row in enumerate(series):
            future_flags = [
                x.air_quality_index >= 100
                for x in series[index + 1 :]
                if x.event_time - row.event_time <= 120e6
            ]
            if future_flags and row.air_quality_index < 100:
                expected.append(
                    (
                        row.rover_id,
                        row.event_time,
                        2 * sum(future_flags) > len(future_flags),
                    )
                )
    assert_same_rows([row[:3] for row in collect_rows(result)], expected)
    label, probability = (
        pd.Series(result[name].to_pylist()) for name in ("label", "probability")
    )
    assert probability.between(0, 1).all()
    if scenario == "large":
        roc_auc = (probability.rank()[label].mean() - (label.sum() + 1) / 2) / (
            ~label
        ).sum()
        assert roc_auc >= 0.8


def test_warning_features_do_not_leak_future_readings(awkward):
    rows = _make_northbound_track("a", 600, 0, random.Random(2))
    modified_rows = rows[:450] + [
        row | {"air_quality_index": 120} for row in rows[450:]
    ]
    is_before_change = F.col("event_time") < rows[450]["event_time"]
    original_features, modified_features = (
        collect_rows(
            build_labelled_examples(_make_lake_df(awkward, lake_rows))
            .where(is_before_change)
            .select("event_time", *FEATURES)
        )
        for lake_rows in (rows, modified_rows)
    )
    assert original_features
    assert_same_rows(original_features, modified_features)


@parametrize_job("telemetry_anomaly_scores", "large", "made_up")
def test_every_event_gets_a_finite_score(result, data_dir, scenario):
    events = select(data_dir, "SELECT event_id FROM telemetry_lake")
    scores = records(result)
    assert sorted(row.event_id for row in scores) == sorted(
        row.event_id for row in events
    )
    assert all(0 <= row.anomaly_score < math.inf for row in scores)
    if scenario == "large":
        assert 0 < fmean(row.is_anomaly for row in scores) < 0.05


def test_injected_anomalies_are_flagged_with_main_signal(awkward):
    rng = random.Random(3)
    rows = {
        row["event_id"]: row
        for rover_id in "abc"
        for row in _make_northbound_track(rover_id, 300, 1, rng)
    }
    rows["a/299"]["latitude"] += 5000 * DEGREES_PER_METER
    rows["b/299"]["battery_percent"] -= 30
    rows["unnamed"] = {"event_id": "unnamed", "speed_meters_per_second": 1.7e308}
    rows["c/299"]["air_quality_index"] += 25
    anomalies = records(
        score_anomalies(_make_lake_df(awkward, list(rows.values()))).where("is_anomaly")
    )
    main_signals = {row.event_id: row.main_signal for row in anomalies}
    assert main_signals == {
        "a/299": "course_error",
        "b/299": "battery_drain",
        "c/299": "index_mismatch",
        "unnamed": "speed",
    }
    assert all(math.isfinite(row.anomaly_score) for row in anomalies)


@parametrize_job("track_smoothing_model", "sample", "made_up")
def test_every_position_gets_a_finite_estimate(result, data_dir):
    fixes = select(data_dir, "-- uses: steps\nFROM steps")
    assert_same_rows(
        [row[:2] for row in collect_rows(result)],
        [(fix.rover_id, fix.event_time) for fix in fixes],
    )
    for row in records(result):
        assert (
            abs(row.smoothed_latitude) <= 90
            and abs(row.smoothed_longitude) <= 180
            and 0 < row.sigma_m < math.inf
        )


def test_smoothing_recovers_true_path_and_estimates_uncertainty(awkward):
    rng = random.Random(4)
    rows = [
        row
        for rover_id in "ab"
        for row in _make_northbound_track(rover_id, 800, 4, rng)
    ]
    rows[300] |= {
        "longitude": 3000 * DEGREES_PER_METER,
        "speed_meters_per_second": 1.7e308,
    }
    smoothed = records(smooth_tracks(_make_lake_df(awkward, rows)))
    start = min(row.event_time for row in smoothed)
    north_errors = [
        row.smoothed_latitude / DEGREES_PER_METER - 2 * (row.event_time - start) / 1e6
        for row in smoothed
    ]
    rmse = _rms(
        north_errors + [row.smoothed_longitude / DEGREES_PER_METER for row in smoothed]
    )
    assert rmse < 2
    assert 0.5 * rmse < fmean(row.sigma_m for row in smoothed) < 4
    assert [
        (row.rover_id, row.event_time - start) for row in smoothed if row.is_outlier
    ] == [("a", 300e6)]


@pytest.mark.parametrize("analysis", [smooth_tracks, simplify_tracks])
def test_track_results_do_not_depend_on_slice_boundaries(
    spark, awkward, scenarios, analysis
):
    unsliced_df, sliced_df = (
        analysis(read_lake_table(session, scenarios.folders["made_up"]))
        for session in (spark, awkward)
    )
    assert_same_table(sliced_df, unsliced_df)


def test_drain_rate_does_not_depend_on_date(awkward):
    rows = _make_northbound_track("now", 200, 0, random.Random(5))
    rows += [
        row
        | {
            "rover_id": "later",
            "event_time": row["event_time"] + timedelta(days=900_000),
        }
        for row in rows
    ]
    forecasts = records(forecast_battery_life(_make_lake_df(awkward, rows)))
    assert [row.drain_per_second for row in forecasts] == pytest.approx(
        [0.03, 0.03], rel=1e-12
    )
