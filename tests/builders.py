"""Test data builders. All events, messages and callers built here are synthetic."""

import itertools
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse import schemas

NOW = datetime(2026, 1, 5, tzinfo=UTC)

Record = dict[str, Any]

_DEFAULT_CALL = {
    "app_id": "shop",
    "environment": "test",
    "model_name": "small",
    "provider": "acme",
    "prompt_tokens": 10,
    "completion_tokens": 5,
    "latency_ms": 100,
    "is_anomaly_simulated": False,
    "pii_detected": False,
    "content_policy_violated": False,
    "org_unit": "sales",
    "region": "north",
}
_id_counter = itertools.count()


def make_payload(
    event_id: str | None = None, at: datetime | None = NOW, **changes: Any
) -> Record:
    """Build a nested payload. ``changes`` overrides top-level or nested struct fields by name."""
    event_id = f"evt_{next(_id_counter)}" if event_id is None else event_id
    values = (
        _DEFAULT_CALL
        | {"event_id": event_id, "timestamp": at and at.isoformat()}
        | changes
    )
    structs = {
        field.name: {name: values.pop(name) for name in field.dataType.names}
        for field in schemas.EVENT_PAYLOAD
        if isinstance(field.dataType, StructType)
    }
    return structs | values


def make_event(
    event_id: str | None = None, at: datetime | None = NOW, **changes: Any
) -> Record:
    """Build an event table row whose ingestion time and UTC hour partition match its event time."""
    derived = {name: at and getattr(at, name) for name in schemas.HOUR_COLUMNS}
    derived |= {"event_timestamp": at, "ingested_at": at or NOW}
    return derived | make_payload(event_id, at, **changes)


def message(
    value: Record | str | bytes | None, at: datetime = NOW, **changes: Any
) -> Record:
    """Build a message in partition 0 with a monotonically increasing offset."""
    serialized = json.dumps(value) if isinstance(value, dict) else value
    return {
        "partition_id": 0,
        "msg_offset": next(_id_counter),
        "key": b"shop",
        "value": serialized.encode() if isinstance(serialized, str) else serialized,
        "timestamp": at,
    } | changes


def to_arrow_table(records: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    row_dicts = [
        (
            record
            if isinstance(record, Mapping)
            else dict(zip(schema.names, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(records: Iterable[Mapping | tuple], schema: StructType | str) -> DataFrame:
    """Create a DataFrame in the active session from mappings or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(
        to_arrow_table(records, schema), schema
    )


def events(*records: Record) -> DataFrame:
    return frame(records, schemas.EVENTS)


def messages(*records: Record) -> DataFrame:
    return frame(records, schemas.MESSAGES)


def collect_records(df: DataFrame) -> list[Record]:
    """Collect all rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column's values, sorted with nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in local_path(directory).rglob("*.parquet")
    }
