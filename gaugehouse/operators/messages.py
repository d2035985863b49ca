"""Convert raw messages to events and dead letters, and back, for both batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from gaugehouse import schemas
from gaugehouse.functions import fields
from gaugehouse.functions.payload import (
    evaluate_once,
    is_valid_object_with_id,
    parse_iso_timestamp,
    parse_iso_or_epoch_timestamp,
    parse_json_object,
    decode_utf8,
    resolve_duplicate_keys,
)
from gaugehouse.functions.utc import hour_partition
from gaugehouse.schemas import EVENT_PAYLOAD, POSITION_COLUMNS

ARRIVAL_ORDER = ("received_at", *POSITION_COLUMNS)
_ENVELOPE_COLUMNS = ("received_at", "message_key", "message_text", "is_valid")


def select_payload_schema(*field_names: str) -> StructType:
    """Prune the nested payload schema to ``event_id`` and the given top-level fields."""
    return StructType([EVENT_PAYLOAD[name] for name in ("event_id", *field_names)])


def derive_payload_schema(table_schema: StructType) -> StructType:
    """Return the payload fields present in ``table_schema``, including any upgrade fields."""
    return StructType(
        [
            field
            for field in schemas.UPGRADED_PAYLOAD
            if field.name in table_schema.names
        ]
    )


def parse_payload(
    df: DataFrame, json_column: str, schema: StructType = EVENT_PAYLOAD
) -> DataFrame:
    """Parse ``json_column`` and add ``is_valid`` and the payload fields as columns.

    The field values are undefined where ``is_valid`` is false.
    """
    timestamp_fields = [
        field.name for field in schema if isinstance(field.dataType, TimestampType)
    ]
    string_overrides = {
        name: StructField(name, StringType()) for name in timestamp_fields
    }
    raw_schema = StructType(
        [string_overrides.get(field.name, field) for field in schema]
    )
    payload = F.col("_payload")
    string_fields = {
        field.name for field in raw_schema if isinstance(field.dataType, StringType)
    }
    field_paths = [
        f"_payload.{name}" if name in string_fields else f"_last.{name}"
        for name in schema.names
    ]
    parsed = (
        df.withColumn(
            "_payload", evaluate_once(parse_json_object(json_column, raw_schema))
        )
        .withColumn(
            "_last", resolve_duplicate_keys(F.col(json_column), payload, raw_schema)
        )
        .select(
            *df.columns,
            is_valid_object_with_id(json_column, payload).alias("is_valid"),
            *field_paths,
        )
    )
    for name in timestamp_fields:
        parsed = parsed.withColumn(
            name, parse_iso_or_epoch_timestamp(json_column, name, F.col(name))
        )
    return parsed


def decode(messages: DataFrame, schema: StructType = EVENT_PAYLOAD) -> DataFrame:
    """Decode messages into position, broker timestamp, key and value text, validity and fields."""
    envelopes = messages.select(
        *POSITION_COLUMNS,
        F.col("timestamp").alias("received_at"),
        decode_utf8("key").alias("message_key"),
        F.col("value").cast("string").alias("message_text"),
    )
    # The parser replaces malformed bytes itself, so only the retained text needs sanitizing.
    parsed = parse_payload(envelopes, "message_text", schema)
    return parsed.withColumn("message_text", decode_utf8("message_text"))


def clear_valid_message_text(decoded: DataFrame) -> DataFrame:
    """Keep ``message_text`` only for dead letters, before messages are cached or written."""
    return decoded.withColumn(
        "message_text", F.when(~F.col("is_valid"), F.col("message_text"))
    )


def valid(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.filter("is_valid")


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``event_timestamp``, parsed from the nested payload's ``timestamp`` string."""
    return decoded.withColumn(
        "event_timestamp", evaluate_once(parse_iso_timestamp(F.col("timestamp")))
    )


def decode_calls_with_event_time(messages: DataFrame, *field_names: str) -> DataFrame:
    """Return valid messages from the nested feed with event time and the given payload fields."""
    return with_event_time(
        valid(decode(messages, select_payload_schema("timestamp", *field_names)))
    )


def with_utc_partition_columns(events: DataFrame) -> DataFrame:
    """Derive year, month, day and hour from ``event_timestamp``, propagating nulls."""
    return events.withColumns(hour_partition("event_timestamp"))


def enrich(calls: DataFrame) -> DataFrame:
    """Add the event table's event time, ingestion time and partition columns."""
    if "event_timestamp" not in calls.columns:
        calls = with_event_time(calls)
    return with_utc_partition_columns(
        calls.withColumn("ingested_at", F.current_timestamp())
    )


def to_events(decoded: DataFrame) -> DataFrame:
    """Convert valid messages to event table rows, keeping their source partition and offset."""
    return enrich(valid(decoded).drop(*_ENVELOPE_COLUMNS))


def to_flat_events(decoded: DataFrame) -> DataFrame:
    """Return valid messages from the flat feed with their UTC hour partition column."""
    hour = F.format_string("%04d-%02d-%02d-%02d", *hour_partition("timestamp").values())
    return valid(decoded).select(
        *schemas.FLAT_PAYLOAD.names,
        F.when(F.isnotnull("timestamp"), hour).alias("timestamp_hour"),
    )


def to_dead_letters(decoded: DataFrame) -> DataFrame:
    """Convert invalid messages to dead letters, keeping the full key and payload for correction."""
    return decoded.filter("NOT is_valid").select(
        F.col("message_key").alias("failed_key"),
        F.col("message_text").alias("failed_payload"),
        "received_at",
        F.current_timestamp().alias("dlq_processed_at"),
        *POSITION_COLUMNS,
    )


def message_key() -> Column:
    """Build the message key from ``app_id`` to preserve ordering within each application."""
    return F.nullif(F.col("app_id"), F.lit("")).cast("binary")


def message_value(schema: StructType = EVENT_PAYLOAD) -> Column:
    """Serialize an event's payload fields as UTF-8 JSON, excluding derived columns."""
    return F.to_json(F.struct(*schema.names)).cast("binary")


def to_flat_view(events: DataFrame) -> DataFrame:
    """Project nested events to the four-column schema that flat feed consumers expect."""
    return events.select(
        "event_id",
        F.col("app_id").alias("service_name"),
        F.col(fields.LATENCY).cast("double").alias("latency_ms"),
        F.col("event_timestamp").alias("timestamp"),
    )
