"""Schemas for topic messages and warehouse tables."""

from pyspark.sql.types import MapType, StringType, StructType


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas, preserving order."""
    return StructType([field for schema in schemas for field in schema])


POSITION = StructType().add("partition_id", "long").add("msg_offset", "long")

MESSAGES = concat_schemas(
    POSITION,
    StructType()
    .add("key", "binary")
    .add("value", "binary")
    .add("timestamp", "timestamp"),
)

# The nested JSON payload that applications send for every model call.
MODEL_METADATA = (
    StructType()
    .add("model_name", "string")
    .add("provider", "string")
    .add("prompt_tokens", "long")
    .add("completion_tokens", "long")
    .add("latency_ms", "long")
    .add("is_anomaly_simulated", "boolean")
)
GUARDRAIL_FLAGS = (
    StructType()
    .add("pii_detected", "boolean")
    .add("content_policy_violated", "boolean")
)
USER_CONTEXT = StructType().add("org_unit", "string").add("region", "string")
EVENT_PAYLOAD = (
    StructType()
    .add("event_id", "string")
    .add("app_id", "string")
    .add("environment", "string")
    .add("timestamp", "string")
    .add("model_metadata", MODEL_METADATA)
    .add("guardrail_flags", GUARDRAIL_FLAGS)
    .add("user_context", USER_CONTEXT)
)

# Top-level fields that upgraded producers add to the payload.
UPGRADE_FIELDS = (
    StructType()
    .add(
        "model_version",
        "string",
        metadata={"comment": "Release of the model that answered"},
    )
    .add(
        "gpu_utilization_pct",
        "double",
        metadata={"comment": "GPU load in the call, 0 to 100"},
    )
)
UPGRADED_PAYLOAD = concat_schemas(EVENT_PAYLOAD, UPGRADE_FIELDS)

# The payload of the legacy flat feed.
FLAT_PAYLOAD = (
    StructType()
    .add("event_id", "string")
    .add("service_name", "string")
    .add("latency_ms", "double")
    .add("timestamp", "timestamp")
)

HOUR_PARTITION = (
    StructType()
    .add("year", "integer")
    .add("month", "integer")
    .add("day", "integer")
    .add("hour", "integer")
)
HOUR_COLUMNS = tuple(HOUR_PARTITION.names)
POSITION_COLUMNS = tuple(POSITION.names)

EVENTS = concat_schemas(
    EVENT_PAYLOAD,
    StructType().add("event_timestamp", "timestamp").add("ingested_at", "timestamp"),
    HOUR_PARTITION,
)
UPGRADED_EVENTS = concat_schemas(EVENTS, UPGRADE_FIELDS)

DEAD_LETTERS = (
    StructType()
    .add("failed_key", "string")
    .add("failed_payload", "string")
    .add("received_at", "timestamp")
    .add("dlq_processed_at", "timestamp")
)

CONSUMER_PROGRESS = (
    StructType()
    .add("batch_id", "long")
    .add("partition_id", "long")
    .add("start_offset", "long")
    .add("end_offset", "long")
    .add("started_at", "timestamp")
    .add("committed_at", "timestamp")
)

SNAPSHOTS = (
    StructType()
    .add("snapshot_id", "long")
    .add("parent_id", "long")
    .add("table_name", "string")
    .add("committed_at", "timestamp")
    .add("operation", "string")
    .add("summary", MapType(StringType(), StringType()))
)

DATA_FILES = (
    StructType()
    .add("file_path", "string")
    .add("table_name", "string")
    .add("file_format", "string")
    .add("file_partition", HOUR_PARTITION)
    .add("record_count", "long")
    .add("file_size_in_bytes", "long")
    .add("added_snapshot_id", "long")
    .add("deleted_snapshot_id", "long")
)

STORAGE_OBJECTS = (
    StructType()
    .add("path", "string")
    .add("size_bytes", "long")
    .add("modified_at", "timestamp")
)

METRIC_REQUESTS = (
    StructType()
    .add("request_id", "string")
    .add("requested_at", "timestamp")
    .add("subject", "string")
    .add("path", "string")
    .add("window_name", "string")
)

ACCESS_GRANTS = StructType().add("subject", "string").add("scope", "string")

AUDIT_LINES = StructType().add("logged_at", "timestamp").add("line", "string")
