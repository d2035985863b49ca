"""Predefined queries for latency, usage and incident analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.operators import incidents, latency, sketches, usage
from gaugehouse.operators.metrics import ALL_WINDOWS
from gaugehouse.operators.sampling import sample_per_group
from gaugehouse.plans.common import AS_OF, scratch_path
from gaugehouse.sources.datasets import load
from gaugehouse.sources.scratch import save


def org_usage_rollup(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Roll up the last week's requests and tokens by org unit, application and provider."""
    return usage.org_rollup(_load_events(spark, folder), as_of)


def heavy_token_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the (application, model) pairs that consume at least 0.5% of all tokens."""
    return usage.find_heavy_consumers(_load_events(spark, folder))


def rolling_app_health(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute rolling 24-hour health metrics per application for each hour of the last week."""
    return incidents.rolling_health(_load_events(spark, folder), as_of)


def anomaly_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of frequent latency anomalies for each provider."""
    return incidents.detect_provider_incidents(_load_events(spark, folder))


def flag_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the segments whose anomaly or guardrail hit rate is at least twice the overall rate."""
    return incidents.find_flag_hotspots(_load_events(spark, folder))


def daily_latency_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily latency percentiles per model, flagging median increases above 25%."""
    return latency.detect_daily_regressions(_load_events(spark, folder))


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a latency histogram per model with base-2 exponential buckets."""
    return latency.build_histogram(_load_events(spark, folder))


def slowest_calls_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten slowest calls for each model."""
    return latency.get_slowest_calls(_load_events(spark, folder))


def model_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare model versions on latency and GPU load, using pre-upgrade history as the baseline."""
    return latency.compare_model_versions(
        load(spark, folder, "evolved_events"), _load_events(spark, folder)
    )


def approx_distinct_events(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Save hourly sketches and use them to estimate distinct IDs and applications per window."""
    hourly_sketches = sketches.build_hourly_distinct_sketches(
        _load_events(spark, folder)
    )
    saved_sketches = save(hourly_sketches, scratch_path(spark, "distinct_sketches"))
    return sketches.estimate_distinct_counts(saved_sketches, as_of, ALL_WINDOWS)


def latency_sketch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Save daily sketches and use them to estimate all-time latency percentiles per provider."""
    daily_sketches = sketches.build_daily_latency_sketches(_load_events(spark, folder))
    return sketches.estimate_latency_percentiles(
        save(daily_sketches, scratch_path(spark, "latency_sketches"))
    )


def sample_events_per_model(
    spark: SparkSession, folder: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of events, stratified by model so rare models are included."""
    events = _load_events(spark, folder).select(
        F.col(fields.MODEL).alias("model"),
        "event_id",
        "ingested_at",
        "app_id",
        fields.LATENCY,
    )
    return sample_per_group(events, ["model"], size, seed)


def _load_events(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "telemetry_events")
