"""Entry points for reports on the topic, its offset log and the service's audit log."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.utc import DAY, HOUR
from gaugehouse.operators import audit_log, consumer_health, topic_health
from gaugehouse.operators.backpressure import simulate_backpressure
from gaugehouse.operators.reconciliation import reconcile
from gaugehouse.plans.common import AS_OF
from gaugehouse.sources.datasets import load
from gaugehouse.sources.scratch import materialize

logger = logging.getLogger(__name__)


def consumer_lag(
    spark: SparkSession,
    folder: str,
    start_time: datetime = AS_OF + HOUR,
    end_time: datetime = AS_OF + 3 * DAY,
) -> DataFrame:
    """Compute hourly consumer lag for each topic partition."""
    return consumer_health.hourly_lag(
        *_load_messages_and_progress(spark, folder), start_time, end_time
    )


def processing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute broker-to-commit message latency per hour."""
    return consumer_health.processing_latency(
        *_load_messages_and_progress(spark, folder)
    )


def outage_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Detect consumer outages per partition, with their backlog and recovery time."""
    return consumer_health.detect_outages(*_load_messages_and_progress(spark, folder))


def batch_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size, duration, throughput and retries of each micro-batch."""
    return consumer_health.batch_throughput(load(spark, folder, "consumer_progress"))


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the offset ranges that are missing from the topic."""
    return topic_health.find_offset_gaps(load(spark, folder, "telemetry_messages"))


def out_of_order_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report out-of-order events per message key."""
    return topic_health.out_of_order(load(spark, folder, "telemetry_messages"))


def watermark_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each application's events that different watermark delays would drop."""
    return topic_health.watermark_losses(load(spark, folder, "telemetry_messages"))


def topic_partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skew that message keys cause across topic partitions."""
    return topic_health.partition_skew(load(spark, folder, "telemetry_messages"))


def backpressure_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate queueing delay and backlog for the topic's traffic under several rate limits."""
    return simulate_backpressure(load(spark, folder, "telemetry_messages"))


def reconcile_topic_with_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the offsets that the topic's consumers lost, duplicated or misrouted."""
    table_names = (
        "telemetry_messages",
        "traced_events",
        "traced_dead_letters",
        "consumer_progress",
    )
    return reconcile(*(load(spark, folder, name) for name in table_names))


def audit_log_endpoint_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Report requests and response times per endpoint and status; log the skipped line count."""
    parsed = materialize(audit_log.parse_lines(load(spark, folder, "audit_lines")))
    counts = audit_log.line_counts(parsed).first()
    logger.info("skipped %d of %d log lines", counts.skipped_lines, counts.line_count)
    return audit_log.endpoint_stats(parsed)


def _load_messages_and_progress(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "telemetry_messages"), load(
        spark, folder, "consumer_progress"
    )
