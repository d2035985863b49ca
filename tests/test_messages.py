"""Tests for message validation, type conversion and enrichment. Malformed payloads are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from gaugehouse import schemas
from gaugehouse.functions import fields
from gaugehouse.functions.utc import HOUR, MICROSECOND, MINUTE, SECOND
from gaugehouse.operators.messages import (
    decode,
    message_key,
    message_value,
    select_payload_schema,
    to_dead_letters,
    to_events,
    to_flat_events,
)
from tests.builders import (
    NOW,
    make_event,
    events,
    message,
    messages,
    make_payload,
    collect_records,
    collect_sorted_rows,
)

# Expected event ID for each payload; None means the message is dead-lettered.
EVENT_ID_BY_PAYLOAD = {
    b'{"event_id": "a"}': "a",
    b'{"event_id": ""}': "",
    b'{"event_id": 123}': "123",
    b'{"event_id": {"x":1}}': '{"x":1}',
    b"{'event_id': 'a'}": "a",
    b' \n{"event_id": "a"} and more': "a",
    b'{"event_id": "a", "event_id": "b"}': "b",
    b'{"event_id": "a\xff"}': "a\ufffd",
    b'{"event_id": "a", "model_metadata": 5}': "a",
    b'{"model_metadata": [{"x": 1}], "event_id": "a"}': "a",
    b'{"model_metadata": {"latency_ms": {"x": [1]}}, "event_id": "a"}': "a",
    b'{"event_id": "a", "_damaged": "sent by the caller"}': "a",
    None: None,
    b"": None,
    b"  ": None,
    b"plain text": None,
    b"\xff\xfe\x00": None,
    b"{}": None,
    b'{"event_id": null}': None,
    b'{"EVENT_ID": "a"}': None,
    b'{"event_id": "a"': None,
    b'{"event_id": "a", "model_metadata": {"latency_ms": 1': None,
    b'{"event_id": "a", "model_metadata": {"latency_ms": oops}}': None,
    b'{"event_id": "a", oops}': None,
    b'[{"event_id": "a"}]': None,
    b'"{\\"event_id\\": \\"a\\"}"': None,
    b'INFO {"event_id": "a"}': None,
    b'\xef\xbb\xbf{"event_id": "a"}': None,
}
TIMESTAMP_BY_STRING = {
    "2026-01-05T00:00:00Z": NOW,
    "2026-01-05T05:30:00+05:30": NOW,
    "2026-01-04T16:00:00.000001-0800": NOW + MICROSECOND,
    "2026-01-05 00:00:01": NOW + SECOND,
    "2026-01-05T00:01": NOW + MINUTE,
    "2026-01-05T00:00+01:00": NOW - HOUR,
    "2026-01-05": NOW,
    "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    "": None,
    "2026": None,
    "14:30": None,
    "1767571200": None,
    "05/01/2026 00:00": None,
    "2026-02-30T00:00:00Z": None,
    None: None,
}


@pytest.mark.parametrize(
    "schema", [schemas.EVENT_PAYLOAD, schemas.FLAT_PAYLOAD, select_payload_schema()]
)
def test_validation_is_consistent_across_schemas(schema):
    decoded_df = decode(messages(*map(message, EVENT_ID_BY_PAYLOAD)), schema)
    rows = collect_sorted_rows(decoded_df, "msg_offset", "is_valid", "event_id")

    assert {is_valid for _, is_valid, _ in rows} == {True, False}
    event_ids = [event_id if is_valid else None for _, is_valid, event_id in rows]
    assert dict(zip(EVENT_ID_BY_PAYLOAD, event_ids, strict=True)) == EVENT_ID_BY_PAYLOAD


def test_dead_letters_preserve_full_key_and_payload():
    invalid_messages = [
        message(None, key=None),
        message("", key=b""),
        message(b" x\xff\n", key=b"k\xff"),
    ]
    dead_letters_df = to_dead_letters(
        decode(messages(*invalid_messages, message(make_payload())))
    )

    assert collect_sorted_rows(
        dead_letters_df, "failed_key", "failed_payload", "received_at"
    ) == [
        (None, None, NOW),
        ("", "", NOW),
        ("k\ufffd", " x\ufffd\n", NOW),
    ]


def test_type_mismatch_nulls_only_affected_fields():
    payloads = [
        make_payload(prompt_tokens=value, pii_detected="true")
        for value in ("77", 1.5, 2**63, [1])
    ]
    events_df = to_events(decode(messages(*map(message, payloads))))

    columns = fields.PROMPT_TOKENS, fields.LATENCY, fields.PII, fields.POLICY, "app_id"
    assert (
        collect_sorted_rows(events_df, *columns)
        == [(None, 100, None, False, "shop")] * 4
    )


def test_event_time_and_partition_are_in_utc():
    input_messages = [
        message(make_payload(timestamp=text)) for text in TIMESTAMP_BY_STRING
    ]
    rows = collect_records(to_events(decode(messages(*input_messages))))

    assert {
        row["timestamp"]: row["event_timestamp"] for row in rows
    } == TIMESTAMP_BY_STRING
    for row in rows:
        expected_time = TIMESTAMP_BY_STRING[row["timestamp"]]
        assert all(
            row[column] == (expected_time and getattr(expected_time, column))
            for column in schemas.HOUR_COLUMNS
        )
        assert row["ingested_at"] is not None


def test_flat_feed_parses_epoch_seconds_but_not_numeric_strings():
    epoch_seconds = int(NOW.timestamp())
    timestamps = {
        "a": epoch_seconds,
        "b": NOW.isoformat(),
        "c": str(epoch_seconds),
        "d": 10**18,
        "e": 1.5,
    }
    input_messages = [
        message({"event_id": event_id, "timestamp": timestamp})
        for event_id, timestamp in timestamps.items()
    ]
    events_df = to_flat_events(decode(messages(*input_messages), schemas.FLAT_PAYLOAD))

    assert collect_sorted_rows(
        events_df, "event_id", "timestamp", "timestamp_hour"
    ) == [
        *[(event_id, NOW, "2026-01-05-00") for event_id in "ab"],
        *[(event_id, None, None) for event_id in "cde"],
    ]


def test_published_events_round_trip_in_order(topic):
    edge_case_strings = ["", " ", 'say "hi" \\ \n\t', "翻訳 🙂", "\x00", None]
    input_events = [
        make_event(f"odd{n}", app_id=text, model_name=text)
        for n, text in enumerate(edge_case_strings)
    ]
    input_events += [
        make_event(f"hot{n}", NOW - n * HOUR, latency_ms=-(2**63)) for n in range(5)
    ]
    input_events += [
        make_event("bare", None, app_id="other", model_metadata=None, user_context=None)
    ]
    topic.publish(
        events(*input_events), message_key(), message_value(), F.col("event_timestamp")
    )

    received_by_id = {
        row["event_id"]: row for row in collect_records(decode(topic.read()))
    }
    for event in input_events:
        row = received_by_id[event["event_id"]]
        assert all(row[name] == event[name] for name in schemas.EVENT_PAYLOAD.names)
        assert row["message_key"] == (event["app_id"] or None)
    newest_first = [received_by_id[f"hot{n}"] for n in range(5)]
    assert len({row["partition_id"] for row in newest_first}) == 1
    assert newest_first == sorted(newest_first, key=lambda row: -row["msg_offset"])


def test_duplicate_json_key_uses_last_value_even_on_type_mismatch():
    embedded_json = "{'latency_ms': 1}"
    expected_by_metadata = {
        '{"latency_ms": 5, "latency_ms": "5", "provider": "p"}': (None, "p"),
        '{"latency_ms": "5", "latency_ms": 6, "provider": "p"}': (6, "p"),
        "{'latency_ms': 5,\n'latency_ms' : [6]}": (None, None),
        '{"latency_ms": 5, "provider": "p"}, "model_metadata": 7': (None, None),
        f'{{"provider": "{embedded_json}", "prompt_tokens": 1.5, "latency_ms": 8}}': (
            8,
            embedded_json,
        ),
    }
    input_messages = [
        message(f'{{"event_id": {event_id}, "model_metadata": {metadata}}}')
        for event_id, metadata in enumerate(expected_by_metadata)
    ]
    decoded_df = decode(messages(*input_messages)).filter("is_valid")
    rows = collect_sorted_rows(decoded_df, "event_id", fields.LATENCY, fields.PROVIDER)
    assert [row[1:] for row in rows] == list(expected_by_metadata.values())
