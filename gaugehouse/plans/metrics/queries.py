"""Batch queries for governed metrics across all windows and entities, and for authorization."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import access, metrics
from gaugehouse.operators.messages import with_utc_partition_columns
from gaugehouse.operators.metrics import ALL_WINDOWS
from gaugehouse.operators.requests import compute_request_metrics
from gaugehouse.plans.common import AS_OF, create_scratch_warehouse
from gaugehouse.sources.datasets import load
from gaugehouse.sources.warehouse import EVENT_LAYOUT

DEFAULT_SINCE = datetime(2025, 12, 31, 22, 30, tzinfo=UTC)


def platform_summary(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize event count, mean latency, anomalies and guardrail hits per time window."""
    return metrics.platform_summary(
        load(spark, folder, "telemetry_events"), as_of, ALL_WINDOWS
    )


def model_latency(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute mean and percentile latencies per time window and model."""
    return metrics.model_latency(
        load(spark, folder, "telemetry_events"), as_of, ALL_WINDOWS
    )


def model_usage(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute token usage per time window and model."""
    return metrics.model_usage(
        load(spark, folder, "telemetry_events"), as_of, ALL_WINDOWS
    )


def application_health(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize traffic, latency, anomalies and guardrail hits per time window and application."""
    return metrics.application_health(
        load(spark, folder, "telemetry_events"), as_of, ALL_WINDOWS
    )


def guardrail_summary(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute hit counts and rates for both guardrails per time window."""
    return metrics.guardrail_summary(
        load(spark, folder, "telemetry_events"), as_of, ALL_WINDOWS
    )


def authorize_metric_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the required scope and authorization status of each logged request."""
    requests = load(spark, folder, "metric_requests")
    grants = load(spark, folder, "access_grants")
    return access.authorize(requests, grants).select(
        "request_id", "required_scope", "status"
    )


def answer_metric_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the metrics for each authorized request as of its request time."""
    requests = load(spark, folder, "metric_requests")
    grants = load(spark, folder, "access_grants")
    return compute_request_metrics(
        requests, grants, load(spark, folder, "telemetry_events")
    )


def grant_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report used, unused and ineffective grants, and the scopes that callers are missing."""
    requests = load(spark, folder, "metric_requests")
    grants = load(spark, folder, "access_grants")
    return access.grant_usage(requests, grants)


def entitled_metrics(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last 24 hours of metrics for each caller, filtered by its granted scopes."""
    scoped_metrics = access.scoped_metrics(
        load(spark, folder, "telemetry_events"), as_of, "24h"
    )
    return access.filter_by_entitlement(
        scoped_metrics, load(spark, folder, "access_grants")
    )


def metric_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily model and application metrics that violate the response constraints."""
    events = load(spark, folder, "telemetry_events")
    return access.find_constraint_violations(access.daily_metrics(events))


def pruned_time_range_read(
    spark: SparkSession, folder: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Store events by UTC hour, then read hourly traffic from ``since`` with partition pruning."""
    table = create_scratch_warehouse(spark).folder("events", EVENT_LAYOUT)
    table.append(with_utc_partition_columns(load(spark, folder, "telemetry_events")))
    return metrics.hourly_traffic(metrics.read_events_since(table, since))
