"""Governed metrics: five aggregates over four time windows, with small groups suppressed.

Each window looks back from ``as_of`` and has no upper bound. Every metric is computed in a single
pass over the events, for one or more windows and for one or all models or applications.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.fields import flag_counts, zero_if_null
from gaugehouse.functions.utc import (
    EPOCH,
    HOUR,
    truncate_to_hour,
    to_utc,
    timestamp_lit,
    partition_filter_since,
)
from gaugehouse.operators.ordering import exact_percentiles
from gaugehouse.sources.tables import Table

# Supported time windows, shortest first.
WINDOWS = {
    "1h": timedelta(hours=1),
    "6h": timedelta(hours=6),
    "24h": timedelta(hours=24),
    "7d": timedelta(days=7),
}
DEFAULT_WINDOW = "1h"
ALL_WINDOWS = tuple(WINDOWS)

# An aggregate over fewer rows could expose individual calls.
MIN_GROUP_SIZE = 10

Windows = str | Sequence[str]


def get_window_starts(as_of: datetime, windows: Windows) -> dict[str, datetime]:
    """Return the start of each requested window, latest first. Raise on unknown window names."""
    window_names = {windows} if isinstance(windows, str) else set(windows)
    if not window_names or not window_names <= WINDOWS.keys():
        raise ValueError(f"the time windows are {', '.join(WINDOWS)}; got {windows!r}")
    return {
        name: as_of - duration
        for name, duration in WINDOWS.items()
        if name in window_names
    }


def assign_windows(
    df: DataFrame, as_of: datetime, windows: Windows, time: str = "event_timestamp"
) -> DataFrame:
    """Explode each row into one row per window that contains it, labeled with ``window_name``."""
    window_starts = get_window_starts(as_of, windows)
    window_names = list(window_starts)
    matching_windows = F.coalesce(
        *[
            F.when(
                F.col(time) >= timestamp_lit(window_starts[name]),
                F.lit(window_names[index:]),
            )
            for index, name in enumerate(window_names)
        ]
    )
    recent_rows = df.filter(
        F.col(time) >= timestamp_lit(window_starts[window_names[-1]])
    )
    return recent_rows.withColumn("window_name", F.explode(matching_windows))


def assign_hours_to_windows(
    hourly_summaries: DataFrame, as_of: datetime, windows: Windows
) -> DataFrame:
    """Apply :func:`assign_windows` to hourly summaries keyed by ``hour_start``."""
    if (to_utc(as_of) - EPOCH) % HOUR:
        raise ValueError("hourly summaries can only answer as of a full hour")
    return assign_windows(hourly_summaries, as_of, windows, time="hour_start")


def read_events_since(
    table: Table, start_time: datetime, partition_tolerance: timedelta | None = None
) -> DataFrame:
    """Read events at or after ``start_time`` from a table partitioned by UTC event hour.

    Partitions that end before ``start_time`` are pruned. To include rows in the wrong partition,
    ``partition_tolerance`` extends the scan back by that duration and also reads null partitions.
    """
    partition_filter = partition_filter_since(start_time)
    if partition_tolerance:
        partition_filter = F.coalesce(
            partition_filter_since(start_time - partition_tolerance), F.lit(True)
        )
    return table.read(partition_filter).filter(
        F.col("event_timestamp") >= timestamp_lit(start_time)
    )


def suppress_small_groups(
    groups: DataFrame, size_column: str, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Keep only groups whose ``size_column`` is at least ``min_size``."""
    return groups.filter(F.col(size_column) >= min_size)


def platform_summary(
    events: DataFrame, as_of: datetime, windows: Windows = DEFAULT_WINDOW
) -> DataFrame:
    """Compute platform-wide mean latency and counts of events, anomalies and guardrail hits."""
    grouped = assign_windows(events, as_of, windows).groupBy("window_name")
    mean_latency = zero_if_null(F.avg(fields.LATENCY)).alias("avg_latency_ms")
    summary = grouped.agg(
        F.count("*").alias("total_events"), mean_latency, *flag_counts()
    )
    return suppress_small_groups(summary, "total_events")


def guardrail_summary(
    events: DataFrame, as_of: datetime, windows: Windows = DEFAULT_WINDOW
) -> DataFrame:
    """Compute counts and rates of PII detections and content policy violations."""
    grouped = assign_windows(events, as_of, windows).groupBy("window_name")
    counts = grouped.agg(
        F.count("*").alias("total_events"), *flag_counts(*fields.GUARDRAIL_COUNTS)
    )
    return suppress_small_groups(counts, "total_events").withColumns(
        guardrail_rates("total_events")
    )


def guardrail_rates(total_column: str) -> dict[str, Column]:
    """Build rate expressions that divide each guardrail count by ``total_column``."""
    return {
        count_column.replace("_count", "_rate"): F.try_divide(
            count_column, total_column
        )
        for count_column in fields.GUARDRAIL_COUNTS
    }


def model_latency(
    events: DataFrame,
    as_of: datetime,
    windows: Windows = DEFAULT_WINDOW,
    model: str | None = None,
) -> DataFrame:
    """Compute mean, p50, p95 and p99 latency and the anomaly count per model."""
    calls = _filter_entities(
        assign_windows(events, as_of, windows), fields.MODEL, "model", model
    )
    return _compute_latency_stats(calls, "model", [50, 95, 99], ["anomaly_count"])


def model_usage(
    events: DataFrame,
    as_of: datetime,
    windows: Windows = DEFAULT_WINDOW,
    model: str | None = None,
) -> DataFrame:
    """Sum prompt, completion and total tokens per model."""
    calls = _filter_entities(
        assign_windows(events, as_of, windows), fields.MODEL, "model", model
    )
    prompt_tokens = zero_if_null(F.sum(fields.PROMPT_TOKENS))
    completion_tokens = zero_if_null(F.sum(fields.COMPLETION_TOKENS))
    usage = calls.groupBy("window_name", "model").agg(
        F.count("*").alias("request_count"),
        prompt_tokens.alias("prompt_tokens"),
        completion_tokens.alias("completion_tokens"),
        (prompt_tokens + completion_tokens).alias("total_tokens"),
    )
    return suppress_small_groups(usage, "request_count")


def application_health(
    events: DataFrame,
    as_of: datetime,
    windows: Windows = DEFAULT_WINDOW,
    app_id: str | None = None,
) -> DataFrame:
    """Compute traffic, mean and p95 latency, anomalies and guardrail hits per application."""
    calls = _filter_entities(
        assign_windows(events, as_of, windows), "app_id", "app_id", app_id
    )
    return _compute_latency_stats(calls, "app_id", [95], list(fields.FLAG_COUNTS))


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Compute the event count and mean latency per UTC hour of event time."""
    return events.groupBy(truncate_to_hour("event_timestamp").alias("hour_start")).agg(
        F.count("*").alias("events"), F.avg(fields.LATENCY).alias("avg_latency_ms")
    )


def _filter_entities(
    calls: DataFrame, field: str, alias: str, entity_id: str | None
) -> DataFrame:
    """Filter ``field`` to ``entity_id`` (any non-null value if None) and add it as ``alias``."""
    entity = F.col(field)
    condition = entity.isNotNull() if entity_id is None else entity == F.lit(entity_id)
    return calls.filter(condition).withColumn(alias, entity)


def _compute_latency_stats(
    calls: DataFrame, entity_column: str, percents: list[int], flags: list[str]
) -> DataFrame:
    """Compute request counts, latency statistics and flag counts per window and entity.

    Exact percentiles scale better here than a high-accuracy sketch: a single task would have to
    merge a large sketch from every scan task, whereas counts per distinct latency are aggregated
    in parallel across the cluster.
    """
    keys = ["window_name", entity_column]
    percentiles = {f"p{percent}_latency_ms": percent for percent in percents}
    measurements = calls.select(
        *keys,
        fields.LATENCY,
        *[F.col(fields.FLAG_COUNTS[flag]).alias(flag) for flag in flags],
    )
    stats = exact_percentiles(measurements, keys, "latency_ms", percentiles, flags)
    return suppress_small_groups(stats, "row_count").select(
        *keys,
        F.col("row_count").alias("request_count"),
        zero_if_null("mean").alias("avg_latency_ms"),
        *[zero_if_null(name).cast("double").alias(name) for name in percentiles],
        *flags,
    )
