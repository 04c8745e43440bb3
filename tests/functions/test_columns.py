"""Boundary-value tests for the column expressions."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetwake.functions import air, common, display, geo, rules, store, times
from tests.comparing import collect_rows


@pytest.fixture
def check(awkward):
    """Return a helper asserting that ``expression`` maps each key of ``cases`` (a row of ``schema``) to its value."""

    def assert_cases(expression, schema, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        actual = [
            value
            for (value,) in collect_rows(
                awkward.createDataFrame(inputs, schema).select(expression)
            )
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def _utc_micros(*parts):
    return (datetime(*parts, tzinfo=timezone.utc) - times.EPOCH) // timedelta(
        microseconds=1
    )


def test_alert_type_prioritizes_pollution_and_ignores_nulls(check):
    cases = {
        (100, 20.0): "HIGH_AIR_POLLUTION",
        (100, None): "HIGH_AIR_POLLUTION",
        (99, 20.0): "LOW_BATTERY",
        (None, 0.0): "LOW_BATTERY",
        (99, 20.01): None,
        (None, None): None,
    }
    check(rules.alert_type(), "air_quality_index int, battery_percent double", cases)


def test_status_and_active_alerts(check):
    cases = {
        (True, 20.01, 99, "telemetry"): ["Healthy"],
        (True, 50.0, None, None): ["Healthy"],
        (True, 50.0, 70, " rover_died"): ["Healthy"],
        (True, 43.0, 103, "telemetry"): ["Warning", "HIGH_AIR_POLLUTION"],
        (True, 20.0, 100, "telemetry"): [
            "Warning",
            "LOW_BATTERY",
            "HIGH_AIR_POLLUTION",
        ],
        (True, 0.01, 70, "telemetry"): ["Warning", "LOW_BATTERY"],
        (True, 0.0, 100, "telemetry"): [
            "Dead",
            "DEAD_ROVER",
            "LOW_BATTERY",
            "HIGH_AIR_POLLUTION",
        ],
        (True, 50.0, 70, "ROVER_Died"): ["Dead", "DEAD_ROVER"],
        (None, 50.0, 70, "telemetry"): ["Dead", "DEAD_ROVER"],
        (True, None, 70, "telemetry"): ["Dead", "DEAD_ROVER", "LOW_BATTERY"],
    }
    schema = "is_alive boolean, battery_percent double, air_quality_index int, event_type string"
    check(F.array_prepend(rules.active_alerts(), rules.status()), schema, cases)


def test_rover_is_stale_after_thirty_seconds_unless_dead(check):
    cases = {
        (30_000_000, "Healthy"): False,
        (30_000_001, None): True,
        (10**9, "Dead"): False,
        (10**9, "dead"): True,
    }
    check(
        rules.is_stale(times.as_timestamp(times.EPOCH), F.timestamp_micros("age")),
        "age bigint, status string",
        cases,
    )


def test_parse_iso_ignores_session_timezone_and_returns_null_if_invalid(check):
    cases = {
        "2025-03-09T22:00:08.9597719Z": _utc_micros(2025, 3, 9, 22, 0, 8, 959771),
        "2025-03-09T22:00:08": _utc_micros(2025, 3, 9, 22, 0, 8),
        "2025-03-10T00:00:08+02:00": _utc_micros(2025, 3, 9, 22, 0, 8),
        "2025-03-09T16:30-0530": _utc_micros(2025, 3, 9, 22),
        "2025-03-09": _utc_micros(2025, 3, 9),
        "0001-01-01T00:00:00": _utc_micros(1, 1, 1),
        **dict.fromkeys(
            ["2025-02-30T00:00:00Z", "2025", "22:00:08", "now", "1741557608", "", None]
        ),
    }
    check(times.parse_iso("text"), "text string", cases)


def test_utc_date_rolls_over_at_utc_midnight(check):
    cases = {
        -1: date(1969, 12, 31),
        _utc_micros(2025, 3, 10) - 1: date(2025, 3, 9),
        _utc_micros(2025, 3, 10): date(2025, 3, 10),
    }
    check(times.utc_date(F.timestamp_micros("at")), "at bigint", cases | {None: None})


def test_aqi_band_upper_bounds_are_inclusive(check):
    cases = {
        50: "good",
        51: "moderate",
        100: "moderate",
        101: "unhealthy",
        150: "unhealthy",
        151: "hazard",
        None: None,
    }
    check(air.aqi_band(), "air_quality_index int", cases)


def test_aqi_hue_ranges_from_green_to_red(check):
    check(
        air.aqi_hue(),
        "air_quality_index int",
        {-(2**31): 128, 50: 128, 95: 64, 140: 0, 500: 0},
    )


def test_aqi_from_raw_rounds_half_to_even(check):
    check(
        air.aqi_from_raw(),
        "air_quality_raw double",
        {0.0: 70, 0.25: 82, 0.75: 108, 1.0: 120, 1.01: None},
    )


def test_normalize_heading_wraps_at_360_degrees(check):
    check(
        geo.normalize_heading(),
        "heading_degrees double",
        {360.0: 0, -15.5: 344.5, 725.0: 5, -1e-20: 0},
    )


def test_map_position_is_clamped_to_map_bounds(check):
    cases = {
        (52.2297, 21.0122): [50, 50],
        (53.0, 20.0): [3, 3],
        (-90.0, 180.0): [97, 97],
    }
    check(F.array(*display.map_position()), "lat double, lon double", cases)


def test_age_label_rounds_half_up(check):
    cases = {
        -5.0: "0s ago",
        0.5: "1s ago",
        59.4: "59s ago",
        59.5: "1m ago",
        89.4: "1m ago",
        89.5: "2m ago",
        None: "--",
    }
    check(
        display.age_label(
            F.expr("timestamp_seconds(-age)"), times.as_timestamp(times.EPOCH)
        ),
        "age double",
        cases,
    )


def test_round_half_ceiling_breaks_ties_toward_positive_infinity(check):
    check(
        display.round_half_ceiling("value"),
        "value double",
        {0.5: 1, -0.5: 0, -15.5: -15, 0.49999999999999994: 0},
    )


def test_battery_text_has_one_decimal_place(check):
    check(
        display.battery_text(),
        "battery_percent double",
        {57.0: "57.0%", 19.96: "20.0%", -0.04: "0.0%"},
    )


def test_status_class_defaults_to_stale(check):
    check(
        display.status_class(),
        "status string",
        {"DEAD": "dead", " Dead": " dead", "": "stale", None: "stale"},
    )


def test_is_blank_matches_null_empty_and_unicode_whitespace(check):
    cases = {None: True, "": True, " \t\n": True, "\u00a0\u3000": True, " a": False}
    check(common.is_blank("text"), "text string", cases)


def test_alert_key_treats_null_id_as_empty(check):
    check(
        store.alert_key(),
        "alert_id string",
        {"e:LOW_BATTERY": "fleet:alert:e:LOW_BATTERY", None: "fleet:alert:"},
    )
