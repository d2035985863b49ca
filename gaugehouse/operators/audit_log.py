"""Traffic, rejected requests and response times, parsed from the metric service's raw log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.functions.endpoints import extract_endpoint
from gaugehouse.functions.payload import (
    evaluate_once,
    is_valid_object_with_id,
    parse_json_object,
)
from gaugehouse.operators.ordering import exact_percentiles, top_n_per_group

# An audit line is this prefix followed by a JSON object with these fields.
AUDIT_PREFIX = "INFO:telemetry_api.audit:"
AUDIT_RECORD_SCHEMA = (
    StructType()
    .add("request_id", "string")
    .add("method", "string")
    .add("path", "string")
    .add("status", "integer")
    .add("duration_ms", "double")
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the audit fields and ``is_audit`` (false for unrelated, truncated or incomplete lines)."""
    line, record = F.col("line"), F.col("record")
    body = F.when(
        line.startswith(AUDIT_PREFIX), F.substr(line, F.lit(len(AUDIT_PREFIX) + 1))
    )
    is_audit = (
        is_valid_object_with_id(body, record, "request_id")
        & record["status"].isNotNull()
    )
    return lines.withColumn(
        "record", evaluate_once(parse_json_object(body, AUDIT_RECORD_SCHEMA))
    ).select(
        *lines.columns,
        is_audit.alias("is_audit"),
        *[f"record.{name}" for name in AUDIT_RECORD_SCHEMA.names],
    )


def line_counts(parsed_lines: DataFrame) -> DataFrame:
    """Return one row with the total line count and the number of skipped non-audit lines."""
    return parsed_lines.agg(
        F.count("*").alias("line_count"),
        F.count_if(~F.col("is_audit")).alias("skipped_lines"),
    )


def endpoint_stats(parsed_lines: DataFrame) -> DataFrame:
    """Compute request counts and response times per endpoint and status.

    Lines are deduplicated by ``request_id``, keeping the earliest.
    """
    requests = top_n_per_group(
        parsed_lines.filter("is_audit"), ["request_id"], ["logged_at", "line"], 1
    ).withColumn(
        "endpoint", F.coalesce(extract_endpoint(F.col("path")), F.lit("other"))
    )
    return exact_percentiles(
        requests, ["endpoint", "status"], "duration_ms", {"p95_duration_ms": 95}
    ).selectExpr(
        "endpoint",
        "status",
        "row_count AS request_count",
        "mean AS avg_duration_ms",
        "p95_duration_ms",
    )
