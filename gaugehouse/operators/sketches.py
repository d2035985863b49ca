"""Mergeable sketches for estimating distinct counts and percentiles without rescanning events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.fields import sum_columns
from gaugehouse.functions.utc import to_utc_date, truncate_to_hour
from gaugehouse.operators.metrics import (
    DEFAULT_WINDOW,
    Windows,
    assign_hours_to_windows,
    suppress_small_groups,
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# At most about 50 KB per sketch, with a rank error under 0.15%.
KLL_SIZE = 2048


def build_hourly_distinct_sketches(events: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of event and application IDs per event hour."""
    return (
        events.filter("event_timestamp IS NOT NULL")
        .groupBy(truncate_to_hour("event_timestamp").alias("hour_start"))
        .agg(
            F.count("*").alias("total_events"),
            _distinct_sketch("event_id").alias("id_sketch"),
            _distinct_sketch("app_id").alias("app_sketch"),
        )
    )


def estimate_distinct_counts(
    sketches: DataFrame, as_of: datetime, windows: Windows = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate distinct event IDs and active applications per window from the hourly sketches."""
    estimates = (
        assign_hours_to_windows(sketches, as_of, windows)
        .groupBy("window_name")
        .agg(
            *sum_columns("total_events"),
            F.hll_sketch_estimate(F.hll_union_agg("id_sketch")).alias("distinct_ids"),
            F.hll_sketch_estimate(F.hll_union_agg("app_sketch")).alias("active_apps"),
        )
    )
    return suppress_small_groups(estimates, "total_events")


def build_daily_latency_sketches(events: DataFrame) -> DataFrame:
    """Compute the latency count, min, max and KLL sketch per event date, provider and model."""
    return (
        events.filter(F.isnotnull(fields.PROVIDER) & F.isnotnull(fields.LATENCY))
        .groupBy(
            to_utc_date("event_timestamp").alias("event_date"),
            fields.PROVIDER,
            fields.MODEL,
        )
        .agg(
            F.count("*").alias("latency_count"),
            F.min(fields.LATENCY).alias("min_latency_ms"),
            F.max(fields.LATENCY).alias("max_latency_ms"),
            F.kll_sketch_agg_bigint(fields.LATENCY, KLL_SIZE).alias("sketch"),
        )
    )


def estimate_latency_percentiles(
    sketches: DataFrame, by: str = "provider"
) -> DataFrame:
    """Estimate latency percentiles by merging the sketches on any one of their key columns."""
    merged = sketches.groupBy(by).agg(
        *sum_columns("latency_count"),
        F.min("min_latency_ms").alias("min_latency_ms"),
        F.max("max_latency_ms").alias("max_latency_ms"),
        F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
    )
    percentiles = {
        f"p{percent}_latency_ms": F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percent / 100)
        ).cast("double")
        for percent in (50, 95, 99)
    }
    return (
        suppress_small_groups(merged, "latency_count")
        .withColumns(percentiles)
        .drop("sketch")
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_LOG_REGISTERS
    )
