"""Generate synthetic tables with frequent ties, nulls, duplicates and boundary values."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from gaugehouse.functions.endpoints import SCOPE_BY_ENDPOINT, SCOPES
from gaugehouse.functions.utc import HOUR, MICROSECOND, MINUTE
from gaugehouse.operators.audit_log import AUDIT_PREFIX
from gaugehouse.operators.files import CompactionPolicy
from gaugehouse.sources.datasets import TABLE_SCHEMAS
from tests.builders import (
    NOW,
    Record,
    to_arrow_table,
    make_event,
    message,
    make_payload,
)

# Skewed towards one name, with variants that differ only in Unicode form, case or whitespace.
NAMES = ["café"] * 6 + ["cafe\u0301", "CAFÉ", "café ", "", "a/b'c", "all", None]
TABLES = ["orders", "orders", "Orders", ""]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = Random(seed)
    tables = {
        "telemetry_events": [_random_event(rng) for _ in range(1200)]
        + [_random_event(rng)] * 300,
        "evolved_events": [_random_evolved_event(rng) for _ in range(400)],
        "telemetry_messages": _random_messages(rng),
        "consumer_progress": _random_progress_rows(rng),
        "dead_letters": [_random_dead_letter(rng) for _ in range(100)],
        "table_snapshots": [_random_snapshot(rng, i) for i in range(120)],
        "data_files": [_random_data_file(rng, i) for i in range(300)],
        "storage_objects": _random_storage_objects(rng),
        "metric_requests": [_random_request(rng, i) for i in range(600)],
        "access_grants": [
            (s, rng.choice([*SCOPES, "telemetry:*", None])) for s in "aab" * 5
        ],
        "audit_lines": [_random_audit_line(rng) for _ in range(300)],
        "traced_events": [_random_partition_offset(rng) for _ in range(400)],
        "traced_dead_letters": [_random_partition_offset(rng) for _ in range(100)],
    }
    for name, records in tables.items():
        table = to_arrow_table(records, TABLE_SCHEMAS[name])
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)


def _random_timestamp(rng: Random, *hour_offsets: int):
    """Return NOW plus one of the given hour offsets, with up to a microsecond of jitter."""
    return (
        NOW + rng.choice(hour_offsets) * HOUR + rng.choice([-1, 0, 0, 1]) * MICROSECOND
    )


def _random_event(rng: Random) -> Record:
    event_time = rng.choice(
        [
            None,
            *[_random_timestamp(rng, -192, -168, -48, -25, -24, -6, -2, -1, 0, 3)] * 9,
        ]
    )
    amounts = [None, -1, 0, 124, 125, 250, 251, 8000]
    flags = [None, True, False, False, False]
    overrides = {
        "app_id": rng.choice(NAMES),
        "model_name": rng.choice(NAMES),
        "provider": rng.choice(NAMES),
        "org_unit": rng.choice(NAMES),
        "region": rng.choice(NAMES),
        "latency_ms": rng.choice([*amounts * 20, 3_000_000_000]),
        "prompt_tokens": rng.choice(amounts),
        "completion_tokens": rng.choice(amounts),
        "is_anomaly_simulated": rng.choice(flags),
        "pii_detected": rng.choice(flags),
        "ingested_at": (event_time or NOW)
        + rng.choice([-6, -5, 0, 60, 61, 360, 1500]) * MINUTE,
    }
    overrides["content_policy_violated"] = overrides["app_id"] == "" or None
    nullable_columns = ["model_metadata", "guardrail_flags", "user_context", "hour"]
    null_column = rng.choice([None] * 12 + nullable_columns)
    event_id = rng.choice(["", "E", "e", *[str(rng.randrange(600))] * 30])
    return make_event(event_id, event_time, **overrides) | (
        {null_column: None} if null_column else {}
    )


def _random_evolved_event(rng: Random) -> Record:
    return _random_event(rng) | {
        "model_version": rng.choice(["1", "2", None]),
        "gpu_utilization_pct": rng.choice(
            [None, -1.0, 0.0, 40.5, 100.0, 255.0, float("nan")]
        ),
    }


def _random_offset(rng: Random) -> int:
    """Return a random offset close to a power of two."""
    return rng.choice([2**8, 2**16, 2**33]) + rng.randrange(-30, 30)


def _random_partition_offset(rng: Random) -> tuple:
    return rng.choice([0, 1, 2, None]), rng.choice([None, *[_random_offset(rng)] * 9])


def _random_messages(rng: Random) -> list[Record]:
    return [
        message(
            rng.choice(
                [
                    None,
                    "{",
                    *[make_payload("e", _random_timestamp(rng, 0, 1, 2, 30))] * 6,
                ]
            ),
            _random_timestamp(rng, -1, 1, 2, 30, 72, 80),
            partition_id=partition,
            msg_offset=offset,
            key=rng.choice([b"a", b"a", b"A", b"", None]),
        )
        for partition in range(3)
        for offset in {_random_offset(rng) for _ in range(150)}
    ]


def _random_progress_rows(rng: Random) -> list[tuple]:
    def make_progress_row(batch_id: int, partition: int, attempt_number: int) -> tuple:
        start_offset = _random_offset(rng)
        end_offset = rng.choice(
            [_random_offset(rng), *[start_offset + rng.randrange(-2, 12)] * 12]
        )
        committed_at = rng.choice(
            [None, *[_random_timestamp(rng, 0, 1, 2, 31) + 30 * MINUTE] * 3]
        )
        return (
            batch_id,
            partition,
            start_offset,
            end_offset,
            NOW + attempt_number * 30 * MINUTE,
            committed_at,
        )

    keys = {
        (rng.randrange(25), rng.choice([0, 1, 9]), rng.randrange(2)) for _ in range(90)
    }
    return [make_progress_row(*key) for key in sorted(keys)]


def _random_dead_letter(rng: Random) -> tuple:
    payloads = [None, "", " \t\r\n", "text", "[{}]", ' {"a": ']
    payloads += ["{}", '{"event_id": null}', '{"event_id": 1}']
    return rng.choice(NAMES), rng.choice(payloads), _random_timestamp(rng, -24, 0), NOW


def _random_snapshot(rng: Random, snapshot_id: int) -> tuple:
    counts = ["1", " 22 ", "-3", "1.5", "", "many", "9" * 20]
    summary = {key: rng.choice(counts) for key in ("added-data-files", "total-records")}
    return (
        snapshot_id,
        rng.choice([None, *range(125)]),
        rng.choice(TABLES),
        _random_timestamp(
            rng, -240, -200, -169, -168, *[-24] * (snapshot_id % 10 == 0)
        ),
        rng.choice(["append", "replace", None]),
        rng.choice([None, {}, summary, summary]),
    )


def _random_data_file(rng: Random, file_index: int) -> tuple:
    target_bytes = CompactionPolicy.target_bytes
    return (
        f"s3a://bucket/data/{file_index}",
        rng.choice([*TABLES, "no commits"]),
        "PARQUET",
        rng.choice(
            [None, {}, {"year": 2026, "month": 1, "day": 1, "hour": file_index % 2}]
        ),
        rng.randrange(3),
        rng.choice([-1, 0, 5, 5, target_bytes // 2, target_bytes - 1, target_bytes]),
        rng.randrange(125),
        rng.choice([None, rng.randrange(125)]),
    )


def _random_storage_objects(rng: Random) -> list[tuple]:
    prefixes = [
        "s3://bucket/data/",
        "s3a://bucket/data/",
        "s3n://bucket/data/",
        "S3://bucket/data/",
    ]
    prefixes += ["s3://bucket/data/_", "s3://bucket/data/.", "s3://bucket/metadata/"]
    paths = {f"{rng.choice(prefixes)}{rng.randrange(340)}" for _ in range(700)}
    return [
        (path, rng.choice([0, 5, 6]), _random_timestamp(rng, -100, -72, 0))
        for path in sorted(paths)
    ]


def _random_path(rng: Random) -> str:
    path = rng.choice([*SCOPE_BY_ENDPOINT, *SCOPE_BY_ENDPOINT, "/health", "/v1/events"])
    return path.replace("NAME", rng.choice(NAMES) or "") + rng.choice([""] * 9 + ["/"])


def _random_request(rng: Random, request_id: int) -> tuple:
    return (
        str(request_id),
        _random_timestamp(rng, -24, -19, -5, -1, 0),
        rng.choice([*"aaaabbA", None]),
        _random_path(rng),
        rng.choice([None, "1h", "6h", "24h", "7d", "1H"]),
    )


def _random_audit_line(rng: Random) -> tuple:
    status = rng.choice(["200", "200", "403", '"200"', "2.5", "3000000000", "null"])
    duration = rng.choice(["1", "2.5", "40", '"3"', "null"])
    record = (
        f'{{"request_id": "{rng.randrange(150)}", "path": "{_random_path(rng)}",'
        f' "status": {status}, "duration_ms": {duration}}}'
    )
    line = rng.choice([AUDIT_PREFIX] * 8 + ["", f" {AUDIT_PREFIX}"]) + record
    return _random_timestamp(rng, 0), rng.choice([line] * 9 + [line[:-1]])
