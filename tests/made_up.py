"""Synthetic test data for a small fleet, with messages deliberately corrupted in many ways.

One rover is a hot key that sends a third of all events, some in sub-millisecond bursts. Gaps, delays
and readings are sampled from boundary values at and near the rule thresholds.
"""

import json
import math
import random
from collections import Counter
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from fleetwake.schemas import (
    ALERT,
    CLEAN_EVENT,
    RAW_EVENT,
    ROVER_STATE,
    TABLE_SCHEMAS,
    TRACE_METADATA,
    Payload,
)

TOPICS = ("raw_topic", "clean_topic", "alert_topic")
HOT_KEY_ROVER = "rover-1"
OTHER_ROVERS = (
    "rover-2",
    "Rover-2",
    "rover-2 ",
    "rover-10",
    "łazik-7",
    'quote"d\\',
    "x" * 300,
    "",
    "\t",
    None,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DUMP_TIME = datetime(2025, 3, 9, 22, tzinfo=timezone.utc)

_GAP_SECONDS = (
    *[1, 2, 5, 10] * 6,
    0,
    0.0004,
    29.999,
    30,
    30.001,
    60,
    120,
    300,
    300.001,
)
_BURST_GAP_SECONDS = (*[0.0003, 0.001, 0.2, 1, 7, 15] * 8, 0, 30, 31)
_DELAY_SECONDS = (*[0, 0, 0.25, 1] * 8, -2, 31, 45, 300, 600, 600.001, -600, -601, 4000)
_EDGE_CASE_VALUES = {
    "event_time": (None, EPOCH, datetime(2031, 1, 1, tzinfo=timezone.utc)),
    "latitude": (None, 0.0, 90.0, 90.01, 52.1697, 52.2897, 52.4),
    "longitude": (None, 0.0, -180.0, -180.01, 21.0722, 21.3),
    "heading_degrees": (None, 360.0, -15.5, 725.0),
    "speed_meters_per_second": (None, 0.0, 0.5, 7.0, 99.0),
    "air_quality_index": (None, 50, 51, 99, 100, 150, 151, -3),
    "air_quality_raw": (None, 0.0, 1.0, 0.61, 1.5),
    "battery_percent": (None, 0.0, 20.0, 20.01, -1.0, 140.0),
    "is_alive": (None, False),
    "event_type": (None, "ROVER_Died", " rover_died"),
    "sequence_no": (None, 0, 2**31 - 1, -(2**31)),
    "station_id": (None, ""),
}
_TYPE_MISMATCH_FIELDS = (
    {"batteryPercent": "low"},
    {"batteryPercent": "2.5"},
    {"airQualityIndex": 104.0},
    {"airQualityIndex": 2**40},
)
_INVALID_PAYLOADS = (
    None,
    b"",
    b" \n",
    b"not json",
    b"[1, 2]",
    b'[{"eventId": "a"}]',
    b"42",
    b"null",
    b"\xff\xfe",
    b"{}",
)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


class Delivery(NamedTuple):
    """An event keyed by column name, with its broker arrival time."""

    event: dict
    arrival: datetime


def generate_tables(with_copies: bool = False) -> dict[str, pa.Table]:
    """Generate the tables for a data directory. Topic rows are in arrival order."""
    rng = random.Random(7)
    history = [
        delivery
        for start in ("03-05T23:55", "03-07T23:53", "03-08T13:04")
        for delivery in _generate_deliveries(
            rng, datetime.fromisoformat(f"2025-{start}Z"), with_copies
        )
    ]
    backlog = _generate_deliveries(rng, DUMP_TIME - timedelta(minutes=15), with_copies)
    new_deliveries = _generate_deliveries(
        rng, DUMP_TIME + timedelta(hours=3, minutes=45), with_copies
    )
    redeliveries = [
        Delivery(original.event, new_deliveries[0].arrival)
        for original in rng.sample(history, 9)
    ]
    alerts = _alerts(rng, backlog)
    states = [_make_state(rng, event) for event, _ in rng.sample(backlog, 80)]
    states += [{**state, "rover_id": f"parked-{i}"} for i, state in enumerate(states)]
    states_by_key = {
        f"fleet:rover:{state['rover_id']}:latest": state for state in states
    }
    rows_by_table = {
        "telemetry_lake": [_make_lake_row(rng, delivery) for delivery in history],
        "raw_topic": _make_topic_messages(
            rng, new_deliveries + redeliveries, RAW_EVENT + TRACE_METADATA
        ),
        "clean_topic": _make_topic_messages(rng, backlog, CLEAN_EVENT),
        "alert_topic": _make_topic_messages(rng, alerts, ALERT),
        "state_store": _make_store_rows(rng, states_by_key, ROVER_STATE),
        "alert_store": _make_store_rows(
            rng, {f"fleet:alert:{a['alert_id']}": a for a, _ in alerts[::5]}, ALERT
        ),
        "active_rovers": [
            {"rover_id": name} for name in (HOT_KEY_ROVER, *OTHER_ROVERS[1:-1], "ghost")
        ]
        + [{"rover_id": f"parked-{i}"} for i in range(70)],
        "dashboard_polls": list(_generate_polls(rng)),
    }
    return {
        name: make_table(name, table_rows) for name, table_rows in rows_by_table.items()
    }


def make_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    fields = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in fields)
    )


def write_folder(
    data_dir: Path, tables: Mapping[str, pa.Table], prefix: str = "part"
) -> Path:
    """Add each table's rows to a data directory, in random order across two Parquet files."""
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        for part in (0, 1):
            rows = table.take(pa.array(shuffled_indices[part::2], pa.int64()))
            pq.write_table(
                rows, data_dir / f"{name}.parquet" / f"{prefix}-{part}.parquet"
            )
    return data_dir


def _generate_deliveries(
    rng: random.Random, start: datetime, with_copies: bool
) -> list[Delivery]:
    events = list(_simulate_drive(rng, HOT_KEY_ROVER, start, 220, _BURST_GAP_SECONDS))
    duplicate_event = events[40] | {
        "event_id": f"copied-{start}",
        "air_quality_index": 111,
    }
    for rover_id in OTHER_ROVERS:
        events += _simulate_drive(rng, rover_id, start, 44, _GAP_SECONDS)
    for event in rng.choices(events, k=120):
        column = rng.choice(list(_EDGE_CASE_VALUES))
        event[column] = rng.choice(_EDGE_CASE_VALUES[column])
    for event, reused_id in zip(events[250::44], ("", "", "reused", "reused")):
        event["event_id"] = reused_id
    deliveries = [
        Delivery(
            event,
            _truncate_to_millis(
                event["sent"] + timedelta(seconds=rng.choice(_DELAY_SECONDS))
            ),
        )
        for event in events + rng.sample(events, 25)
    ]
    duplicates = [
        Delivery(duplicate_event, _truncate_to_millis(duplicate_event["sent"]))
    ] * (len(deliveries) // 2)
    return deliveries + duplicates if with_copies else deliveries


def _simulate_drive(
    rng: random.Random,
    rover_id: str | None,
    time: datetime,
    num_events: int,
    gaps: tuple,
) -> Iterator[dict]:
    latitude, longitude = rng.choice(
        [(52.2297, 21.0122), (52.2301, 21.0131), (52.2893, 21.0715)]
    )
    heading = rng.uniform(0, 360)
    air_quality = rng.uniform(0.5, 0.7)
    sequence_no = 0
    battery = rng.choice([8.0, 26.0, 45.0, 95.0])
    for i in range(num_events):
        gap_seconds = rng.choice(gaps)
        speed = round(rng.uniform(0.5, 7), 2)
        time += timedelta(seconds=gap_seconds)
        heading = round(heading + rng.uniform(-40, 40), 1) % 360
        if battery > 0:
            distance_degrees = speed * min(gap_seconds, 30) / 111_320
            latitude += distance_degrees * math.cos(math.radians(heading))
            longitude += (
                distance_degrees
                * math.sin(math.radians(heading))
                / math.cos(math.radians(latitude))
            )
            sequence_no += rng.choice([1] * 9 + [4])
        battery = max(0.0, round(battery - 0.03 * gap_seconds, 2))
        if i % 40 >= 14:
            air_quality = round(air_quality + rng.uniform(-0.03, 0.03), 3)
        yield {
            "event_id": f"{rng.getrandbits(64):016x}",
            "rover_id": rover_id,
            "sent": time,
            "event_time": time,
            "latitude": round(latitude, 6),
            "longitude": round(longitude, 6),
            "heading_degrees": heading,
            "speed_meters_per_second": speed,
            "air_quality_index": round(70 + 50 * air_quality),
            "air_quality_raw": air_quality,
            "battery_percent": battery,
            "is_alive": battery > 0,
            "event_type": "telemetry" if battery > 0 else "rover_died",
            "sequence_no": sequence_no,
            "station_id": rng.choice(["north", "south"]),
            "trace_id": f"trace-{rover_id}-{sequence_no}",
        }


def _truncate_to_millis(time: datetime) -> datetime:
    return time.replace(microsecond=time.microsecond // 1000 * 1000)


def _fields(rng: random.Random, row: dict, schema: Payload) -> dict:
    """Map a row to JSON fields, using varying time zones. Only rover timestamps have sub-millisecond precision."""
    fields = {
        field.json_name: row[field.column]
        for field in schema
        if row[field.column] is not None
    }
    for name, value in fields.items():
        if isinstance(value, datetime):
            local_time = rng.choice(
                [
                    value,
                    value.replace(tzinfo=None),
                    value.astimezone(timezone(timedelta(hours=2))),
                ]
            )
            text = local_time.isoformat(
                timespec="microseconds" if name == "timestampUtc" else "milliseconds"
            )
            fields[name] = text.replace(
                "+00:00", "9Z" if name == "timestampUtc" else "Z"
            )
    return fields


def _maybe_corrupt_payload(rng: random.Random, fields: dict) -> bytes | None:
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    corrupted_payloads = [
        rng.choice(_INVALID_PAYLOADS),
        text[: len(text) // 2].encode(),
        f"{text} trailing".encode(),
        json.dumps(fields | rng.choice(_TYPE_MISMATCH_FIELDS)).encode(),
        json.dumps(
            fields | {"notes": {"eventId": [1, {"a": None}]}, "flag": None}, indent=1
        ).encode(),
        text.replace('"eventId"', '"EventId"').encode(),
        text.replace('"2025-', '"about 2025-').encode(),
        text.replace("{", '{"batteryPercent": 3.5, ', 1).encode(),
    ]
    return rng.choice(corrupted_payloads) if rng.random() < 0.12 else text.encode()


def _make_topic_messages(
    rng: random.Random, deliveries: list[Delivery], schema: Payload
) -> list[dict]:
    offsets, messages = Counter(), []
    for event, arrival in sorted(
        deliveries,
        key=lambda delivery: delivery.arrival + timedelta(seconds=rng.random()),
    ):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [5])
        messages.append(
            {
                "msg_key": (
                    None if event["rover_id"] is None else event["rover_id"].encode()
                ),
                "msg_value": _maybe_corrupt_payload(rng, _fields(rng, event, schema)),
                "msg_time": arrival,
                "partition_id": partition,
                "msg_offset": 2**33 + offsets[partition],
            }
        )
    return sorted(
        messages,
        key=lambda message: (
            message["msg_time"],
            message["partition_id"],
            message["msg_offset"],
        ),
    )


def _make_lake_row(rng: random.Random, delivery: Delivery) -> dict:
    event, arrival = delivery
    return event | {
        "kafka_key": (
            "someone else" if event["sequence_no"] == 17 else event["rover_id"]
        ),
        "kafka_timestamp": arrival,
        "json_text": json.dumps(_fields(rng, event, RAW_EVENT + TRACE_METADATA)),
        "event_date": event["event_time"]
        and (event["event_time"] + timedelta(minutes=2)).date(),
    }


def _alerts(rng: random.Random, deliveries: list[Delivery]) -> list[Delivery]:
    """Generate alerts using a slightly different alert rule. Some are dropped, early, late or incomplete."""
    alerts = []
    for event, arrival in deliveries:
        is_polluted = (event["air_quality_index"] or 0) >= 99
        is_low_battery = (event["battery_percent"] or 0) <= 20
        if (is_polluted or is_low_battery) and rng.random() < 0.95:
            alert_type = "HIGH_AIR_POLLUTION" if is_polluted else "LOW_BATTERY"
            alert = event | {
                "alert_type": alert_type,
                "alert_id": f"{event['event_id']}:{alert_type}",
            }
            if rng.random() < 0.04:
                alert[rng.choice(["alert_id", "alert_type"])] = None
            delay = rng.choice([0] * 20 + [300, -300, 300.001, -300.001])
            alerts.append(Delivery(alert, arrival + timedelta(seconds=delay)))
    return alerts


def _make_state(rng: random.Random, event: dict) -> dict:
    last_seen_times = [
        DUMP_TIME - timedelta(seconds=seconds) for seconds in (-5, 30, 30.001, 500)
    ]
    return event | {
        "lat": rng.choice([event["latitude"]] * 8 + [90.0, -90.5]),
        "lon": event["longitude"],
        "last_seen_utc": rng.choice(
            [event["event_time"], *last_seen_times * 2, EPOCH, None]
        ),
        "status": rng.choice(["Healthy", "Warning", "Dead", "dead", None]),
        "active_alerts": rng.choice(
            [[], ["LOW_BATTERY", "LOW_BATTERY"], ["STALE_ROVER", "DEAD_ROVER"], None]
        ),
        "processed_sequence": event["sequence_no"],
        "last_event_id": rng.choice([event["event_id"]] * 12 + [" ", None]),
    }


def _make_store_rows(
    rng: random.Random, entries: dict[str, dict], schema: Payload
) -> list[dict]:
    rows = []
    for key, entry in entries.items():
        value = _maybe_corrupt_payload(rng, _fields(rng, entry, schema))
        expiry = rng.choice(
            [None, DUMP_TIME, *[DUMP_TIME + timedelta(microseconds=1)] * 8]
        )
        rows.append(
            {
                "store_key": key,
                "store_value": value and value.decode(errors="replace"),
                "expires_at": expiry,
            }
        )
    return rows


def _generate_polls(rng: random.Random) -> Iterator[dict]:
    for rover_id in (
        HOT_KEY_ROVER,
        *OTHER_ROVERS[:-1],
        *(f"scout-{i}" for i in range(220)),
    ):
        state = None
        for seconds in (0, 2, 4, 90_000, 90_002):
            poll_time = DUMP_TIME + timedelta(seconds=seconds)
            if state is None or rng.random() < 0.6:
                stddev = rng.choice([0, 0.0001, 0.01, 0.3])
                state = {
                    "rover_id": rover_id,
                    "lat": 52.2297 + rng.gauss(0, stddev),
                    "lon": 21.0122 + rng.gauss(0, stddev),
                    "heading_degrees": rng.choice([0.5, -0.5, 359.5, -15.5, 725.25]),
                    "speed_meters_per_second": 1.5,
                    "battery_percent": rng.choice([0.0, 19.96, 57.0, 100.0]),
                    "air_quality_index": rng.choice([-3, 50, 51, 100, 101, 150, 151]),
                    "last_seen_utc": poll_time
                    - timedelta(seconds=rng.choice([-3, 0.5, 59.4, 59.5, 89.5, 4000])),
                    "status": rng.choice(
                        [
                            *["Healthy"] * 6,
                            "HEALTHY",
                            "Warning",
                            "Stale",
                            "Dead",
                            "",
                            None,
                            "Lost",
                        ]
                    ),
                    "active_alerts": [],
                    "processed_sequence": 1,
                    "last_event_id": "event",
                }
            if rng.random() < 0.85:
                yield state | {"poll_time": poll_time}
