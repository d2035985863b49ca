"""Usage analytics: request and token rollups, and heavy-hitter detection."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.fields import zero_if_null, sum_columns
from gaugehouse.functions.utc import truncate_to_hour
from gaugehouse.operators.joins import null_safe_join
from gaugehouse.operators.metrics import (
    Windows,
    assign_hours_to_windows,
    assign_windows,
    suppress_small_groups,
)

ORG_LEVELS = ("org_unit", "app_id", "provider")
ROLLUP_KEYS = ("hour_start", "app_id", "model")


def hourly_rollup(events: DataFrame) -> DataFrame:
    """Aggregate events by hour, application and model. All measures are additive across batches."""
    return events.groupBy(
        truncate_to_hour("event_timestamp").alias("hour_start"),
        "app_id",
        F.col(fields.MODEL).alias("model"),
    ).agg(
        F.count("*").alias("events"),
        F.count(fields.LATENCY).alias("latency_count"),
        zero_if_null(F.sum(fields.LATENCY)).alias("latency_sum"),
        zero_if_null(F.sum(fields.PROMPT_TOKENS)).alias("prompt_tokens"),
        zero_if_null(F.sum(fields.COMPLETION_TOKENS)).alias("completion_tokens"),
        *fields.flag_counts(),
    )


def model_totals(rollup: DataFrame, as_of: datetime, windows: Windows) -> DataFrame:
    """Compute counts, mean latency and tokens per window and model from :func:`hourly_rollup`.

    Small groups are suppressed.
    """
    mean_latency = F.try_divide(F.sum("latency_sum"), F.sum("latency_count"))
    model_metrics = (
        assign_hours_to_windows(rollup, as_of, windows)
        .filter("model IS NOT NULL")
        .groupBy("window_name", "model")
        .agg(
            F.sum("events").alias("request_count"),
            zero_if_null(mean_latency).alias("avg_latency_ms"),
            *sum_columns("prompt_tokens", "completion_tokens", *fields.FLAG_COUNTS),
        )
    )
    return suppress_small_groups(model_metrics, "request_count")


def org_rollup(events: DataFrame, as_of: datetime, window: str = "7d") -> DataFrame:
    """Roll up requests and tokens by org unit, application and provider, suppressing small groups.

    ``depth`` is the number of levels a row is grouped by (0 for the grand total), which
    distinguishes a subtotal from a null key in the data.
    """
    totals = (
        assign_windows(events, as_of, window)
        .groupBy(fields.ORG_UNIT, "app_id", fields.PROVIDER)
        .agg(
            F.count("*").alias("request_count"),
            F.sum(fields.tokens()).alias("total_tokens"),
        )
        .rollup(*ORG_LEVELS)
        .agg(
            (len(ORG_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            *sum_columns("request_count", "total_tokens"),
        )
    )
    reportable = suppress_small_groups(totals, "request_count")
    depth = F.col("depth")
    org_path = F.array(*ORG_LEVELS)
    children = reportable.withColumn(
        "parent", F.when(depth > 0, F.slice(org_path, 1, depth - 1))
    )
    parents = reportable.select(
        F.slice(org_path, 1, depth).alias("parent"),
        F.col("total_tokens").alias("parent_tokens"),
    )
    return null_safe_join(children, parents, ["parent"], "left").select(
        "depth",
        *ORG_LEVELS,
        "request_count",
        "total_tokens",
        F.try_divide("total_tokens", "parent_tokens").alias("share_of_parent"),
    )


def find_heavy_consumers(
    events: DataFrame, min_share: float = 0.005, counters: int = 16_384
) -> DataFrame:
    """Find the (application, model) pairs that consume at least ``min_share`` of all tokens.

    The first pass sums tokens into ``counters`` hash buckets. If a pair reaches the threshold, so
    does its bucket, and at most ``1 / min_share`` buckets can, so the second pass aggregates only
    the pairs in those buckets. The reported token counts are exact.
    """
    calls = (
        events.select(
            "app_id",
            F.col(fields.MODEL).alias("model"),
            fields.consumed_tokens().alias("tokens"),
        )
        .filter("app_id IS NOT NULL AND model IS NOT NULL")
        .withColumn("counter", F.pmod(F.hash("app_id", "model"), F.lit(counters)))
    )
    tokens_by_bucket = dict(calls.groupBy("counter").sum("tokens").collect())
    total_tokens = sum(tokens_by_bucket.values())
    # Allow for floating-point error so that a pair exactly at the threshold is included.
    threshold = max(1.0, min_share * total_tokens * (1 - 1e-12))
    heavy_buckets = [
        bucket for bucket, tokens in tokens_by_bucket.items() if tokens >= threshold
    ]
    return (
        calls.filter(F.col("counter").isin(heavy_buckets))
        .groupBy("app_id", "model")
        .agg(F.sum("tokens").alias("estimated_tokens"))
        .filter(F.col("estimated_tokens") >= threshold)
        .withColumn("all_tokens", F.lit(total_tokens).cast("long"))
    )
