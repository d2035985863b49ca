"""Unsupervised per-model latency baselines, estimated by iterative sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.latency import select_model_latencies
from gaugehouse.operators.metrics import suppress_small_groups
from gaugehouse.sources.scratch import Scratch, materialize

_RESULT_COLUMNS = (
    "model",
    "latency_count",
    "rounds",
    "kept_count",
    "mean_ms",
    "stddev_ms",
    "max_kept_ms",
)


def compute_sigma_clipped_baseline(
    events: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 20
) -> DataFrame:
    """Compute per-model latency statistics after iteratively removing outliers.

    Events are scanned once to build a histogram with 1 ms bins. A model's retained latencies always
    form a contiguous range, so each iteration is one aggregation of the histogram within each
    model's bounds. A model has converged when an iteration removes no outliers.
    """
    grouped_latencies = (
        select_model_latencies(events)
        .filter("latency_ms >= 0")
        .groupBy("model", "latency_ms")
    )
    with Scratch(events.sparkSession) as scratch:
        histogram = scratch.store(grouped_latencies.agg(F.count("*").alias("calls")))
        # Centre values on the mode to avoid precision loss in the sums of squares.
        initial_bounds = histogram.groupBy("model").agg(
            F.sum("calls").alias("latency_count"),
            F.max_by("latency_ms", F.struct("calls", -F.col("latency_ms"))).alias(
                "origin"
            ),
            F.lit(float("-inf")).alias("low"),
            F.lit(float("inf")).alias("high"),
        )
        active_bounds, result_dfs = (
            scratch.store(suppress_small_groups(initial_bounds, "latency_count")),
            [],
        )
        for iteration in range(max_iterations + 1):
            clipped_stats = scratch.store(
                _compute_next_clip_bounds(histogram, active_bounds, num_stddevs)
            )
            should_continue = F.col("has_outliers") & F.lit(iteration < max_iterations)
            result_dfs.append(
                clipped_stats.filter(~should_continue).withColumn(
                    "rounds", F.lit(iteration)
                )
            )
            active_bounds = clipped_stats.filter(should_continue).select(
                initial_bounds.columns
            )
            if active_bounds.isEmpty():
                break
        return materialize(reduce(DataFrame.union, result_dfs).select(*_RESULT_COLUMNS))


def _compute_next_clip_bounds(
    histogram: DataFrame, bounds: DataFrame, num_stddevs: float
) -> DataFrame:
    """Compute each model's statistics within ``[low, high]`` and its next clipping bounds."""
    offset = (F.col("latency_ms") - F.col("origin")).cast("double")
    call_count = F.col("calls")
    mean = F.sum(call_count * offset) / F.sum(call_count)
    variance = F.sum(call_count * offset * offset) / F.sum(call_count) - mean * mean
    stddev = F.sqrt(F.greatest(variance, F.lit(0.0)))
    # The tolerance prevents rounding error from clipping a value exactly on the boundary.
    threshold = num_stddevs * (1 + 1e-12) * stddev
    min_offset = F.min(offset)
    max_offset = F.max(offset)
    return (
        lookup_join(histogram, bounds, ["model"], ["latency_ms"])
        .filter(offset.between(F.col("low"), F.col("high")))
        .groupBy("model", "latency_count", "origin")
        .agg(
            F.sum(call_count).alias("kept_count"),
            (F.col("origin") + mean).alias("mean_ms"),
            stddev.alias("stddev_ms"),
            F.max("latency_ms").alias("max_kept_ms"),
            F.greatest(min_offset, mean - threshold).alias("low"),
            F.least(max_offset, mean + threshold).alias("high"),
            ((min_offset < mean - threshold) | (max_offset > mean + threshold)).alias(
                "has_outliers"
            ),
        )
    )
