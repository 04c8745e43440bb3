"""Tests for lenient and strict JSON decoding. The malformed messages are synthetic."""

import json

import pytest

from fleetwake.plans.quality.payloads import profile_fields
from fleetwake.schemas import CLEAN_EVENT, ROVER_STATE, columns, only
from fleetwake.sources.payloads import (
    decode_leniently,
    decode_strictly,
    decode_trusted,
    encode,
    with_defaults,
)
from tests.comparing import assert_same_table, records

PAYLOAD_FIELDS = only(
    CLEAN_EVENT,
    "event_id",
    "event_time",
    "air_quality_index",
    "battery_percent",
    "is_alive",
)

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b" \t\n",
    b"null",
    b"7",
    b'"text"',
    b'[{"eventId": "a"}]',
    b'{"eventId": "a", "batteryPercent": 1',
    b'{"eventId": "a", "airQualityIndex": "x", "batteryPercent":',
    b'{"eventId": "a"} junk',
    b'{"eventId": "a"}{"eventId": "b"}',
    b'{"eventId": "a"},{"eventId": "b"}',
    b'{"eventId": "a"}]}',
    b'{"eventId": "a"},null]} junk',
    b'{"eventId": "a"},{"b": 1}]}',
    b'{"eventId": "a"},null],"more": [1',
    b'{"eventId": "a",}',
    b"{'eventId': 'a'}",
    b'{"eventId": "a", "batteryPercent": NaN}',
    b'{"eventId": "\xff"}',
]

# Maps each payload to (non-null fields from lenient decoding, whether strict decoding accepts it).
OBJECT_PAYLOAD_CASES = {
    b"{}": ({}, True),
    b' {\n"eventId" : "" } ': ({"event_id": ""}, True),
    b'{"eventId": 17}': ({"event_id": "17"}, True),
    b'{"eventId": null}': ({}, True),
    b'{"EventId": "a", "notes": {"eventId": "b"}}': ({}, True),
    b'{"eventId": "a", "eventId": "\\u0142\\""}': ({"event_id": 'ł"'}, True),
    b'{"batteryPercent": 3, "isAlive": false}': (
        {"battery_percent": 3.0, "is_alive": False},
        True,
    ),
    b'{"eventTime": "1970-01-01T00:00:01.2345678Z"}': ({"event_time": 1_234_567}, True),
    b'{"eventTime": "yesterday", "eventId": "a"}': ({"event_id": "a"}, False),
    b'{"batteryPercent": "2.5", "airQualityIndex": 7}': (
        {"air_quality_index": 7},
        False,
    ),
    b'{"batteryPercent": "NaN", "eventId": "a"}': ({"event_id": "a"}, False),
    b'{"batteryPercent": "", "eventId": "a"}': ({"event_id": "a"}, False),
    b'{"batteryPercent": null}': ({}, False),
    b'{"batteryPercent": {"a": [1]}, "eventId": "a"}': ({"event_id": "a"}, False),
    b'{"airQualityIndex": 104.0, "batteryPercent": 1e1}': (
        {"battery_percent": 10.0},
        False,
    ),
    b'{"airQualityIndex": 2147483648, "isAlive": true}': ({"is_alive": True}, False),
    b'{"airQualityIndex": 5, "airQualityIndex": "high"}': ({}, False),
    b'{"airQualityIndex": "high", "airQualityIndex": 5}': (
        {"air_quality_index": 5},
        False,
    ),
    b'{"isAlive": "true"}': ({}, False),
    b'{"isAlive": 1}': ({}, False),
}


@pytest.fixture(scope="module")
def decoded(awkward):
    df = awkward.createDataFrame(
        [(text,) for text in [*NON_OBJECT_PAYLOADS, *OBJECT_PAYLOAD_CASES]],
        "text binary",
    )
    return [
        {row.text: row for row in records(decode(df, "text", PAYLOAD_FIELDS))}
        for decode in (decode_leniently, decode_strictly)
    ]


def _get_non_null_fields(row):
    return {
        name: getattr(row, name)
        for name in columns(PAYLOAD_FIELDS)
        if getattr(row, name) is not None
    }


@pytest.mark.parametrize("text", NON_OBJECT_PAYLOADS)
def test_malformed_or_non_object_payload_yields_no_fields(decoded, text):
    lenient, strict = (rows[text] for rows in decoded)
    assert (
        _get_non_null_fields(lenient),
        lenient.is_object,
        strict.is_object,
        strict.is_readable,
    ) == ({}, False, False, False)


@pytest.mark.parametrize("text", OBJECT_PAYLOAD_CASES)
def test_type_mismatch_nulls_field_when_lenient_and_rejects_message_when_strict(
    decoded, text
):
    lenient, strict = (rows[text] for rows in decoded)
    assert lenient.is_object and strict.is_object
    assert (_get_non_null_fields(lenient), strict.is_readable) == OBJECT_PAYLOAD_CASES[
        text
    ]


def test_encoding_truncates_timestamps_omits_nulls_and_round_trips(awkward):
    df = awkward.sql(
        """VALUES ('ł"', timestamp_micros(1999999), CAST(NULL AS int), 0.1D, true)
        AS rows(event_id, event_time, air_quality_index, battery_percent, is_alive)"""
    )
    encoded_df = df.select(
        encode(PAYLOAD_FIELDS).alias("text"),
        encode(PAYLOAD_FIELDS, fraction_digits=6).alias("exact"),
    )
    expected = {
        "eventId": 'ł"',
        "eventTime": "1970-01-01T00:00:01.999Z",
        "batteryPercent": 0.1,
        "isAlive": True,
    }
    assert json.loads(encoded_df.first().text) == expected
    assert_same_table(
        decode_trusted(encoded_df, "exact", PAYLOAD_FIELDS).select(
            columns(PAYLOAD_FIELDS)
        ),
        df,
    )


def test_stored_state_allows_null_strings_and_arrays(awkward):
    df = awkward.createDataFrame(
        [('{"status": null, "activeAlerts": null}',)], "text string"
    )
    (state,) = records(
        with_defaults(decode_strictly(df, "text", ROVER_STATE), ROVER_STATE)
    )
    assert (
        state.is_readable,
        state.status,
        state.active_alerts,
        state.battery_percent,
    ) == (True, None, [], 0)


def test_strict_decoding_rejects_objects_and_arrays_as_strings(awkward):
    cases = {
        '{"roverId": {"x": 1}}': False,
        '{"status" : []}': False,
        '{"activeAlerts": [1, {}]}': False,
        '{"activeAlerts": ["a\\"]", null, true]}': False,
        '{"roverId": "{x}", "status": "[", "activeAlerts": ["1", "{}", null]}': True,
    }
    df = awkward.createDataFrame([(text,) for text in cases], "text string")
    assert {
        row.text: row.is_readable
        for row in records(decode_strictly(df, "text", ROVER_STATE))
    } == cases


def test_field_profile_handles_escaped_names_and_ignores_malformed_json(awkward):
    payloads = [
        rb'{"a\":":"x","n":1,"n":"1"}',
        rb'{"s":"t\":1,","o":{"n":-0.5},"n":2e3}',
        b'{"n":01}',
        *NON_OBJECT_PAYLOADS,
    ]
    messages_df = awkward.createDataFrame(
        [(text, None) for text in payloads], "msg_value binary, msg_time timestamp"
    )
    actual = {
        (row.field_name, row.json_kind): row.messages
        for row in records(profile_fields(messages_df))
    }
    expected_types = [
        ('a":', "string"),
        ("n", "string"),
        ("s", "string"),
        ("o", "object"),
        ("n", "number"),
    ]
    assert actual == dict.fromkeys(expected_types, 1)
