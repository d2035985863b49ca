"""Dashboard panels, computed over all events with no minimum group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.fields import zero_if_null, sum_columns
from gaugehouse.operators.ordering import top_n, nulls_last, with_running_totals

CHART_DIMENSIONS = (fields.MODEL, fields.PROVIDER, "app_id")

# Each chart's label column and metric columns. Bars are sorted by the first metric.
CHARTS = {
    "events_by_model": ("model_name", ["events"]),
    "events_by_provider": ("provider", ["events"]),
    "events_by_app": ("app_id", ["events"]),
    "latency_by_model": ("model_name", ["avg_latency_ms"]),
    "tokens_by_model": ("model_name", ["prompt_tokens", "completion_tokens"]),
}
_CHART_VALUES = ("events", "avg_latency_ms", "prompt_tokens", "completion_tokens")


def additive_totals(events: DataFrame, *dimensions: str) -> DataFrame:
    """Pre-aggregate counts and sums so the headline metrics and charts need no further scan."""
    return events.groupBy(*dimensions).agg(
        F.count("*").alias("events"),
        F.count(fields.LATENCY).alias("latency_count"),
        F.sum(F.col(fields.LATENCY).cast("double")).alias("latency_sum"),
        F.sum(fields.PROMPT_TOKENS).alias("prompt_tokens"),
        F.sum(fields.COMPLETION_TOKENS).alias("completion_tokens"),
        *fields.flag_counts(),
    )


def headline(totals: DataFrame) -> DataFrame:
    """Return one row of headline metrics from :func:`additive_totals`, all 0 for empty input."""
    event_count = F.sum("events")
    anomaly_count = F.sum("anomaly_count")
    metrics = {
        "total_events": event_count,
        "avg_latency_ms": F.round(
            F.try_divide(F.sum("latency_sum"), F.sum("latency_count")), 2
        ),
        "anomaly_events": anomaly_count,
        "pii_events": F.sum("pii_detection_count"),
        "policy_violations": F.sum("policy_violation_count"),
        "anomaly_rate_pct": F.try_divide(100 * anomaly_count, event_count),
    }
    return totals.agg(
        *[zero_if_null(metric).alias(name) for name, metric in metrics.items()]
    )


def charts(totals: DataFrame) -> DataFrame:
    """Build each chart's bars from totals by ``CHART_DIMENSIONS``, ranked by descending value."""
    labels = F.map_from_arrays(
        F.lit(list(CHARTS)), F.array([dimension for dimension, _ in CHARTS.values()])
    )
    bars = (
        totals.select(F.explode(labels).alias("panel", "label"), "*")
        .groupBy("panel", "label")
        .agg(
            *sum_columns(
                "events",
                "latency_sum",
                "latency_count",
                "prompt_tokens",
                "completion_tokens",
            )
        )
        .withColumn(
            "avg_latency_ms", F.round(F.try_divide("latency_sum", "latency_count"), 2)
        )
    )
    panel_metrics = [
        F.when(F.col("panel").isin(_get_panels_for_metric(name)), F.col(name)).alias(
            name
        )
        for name in _CHART_VALUES
    ]
    order_by = [*map(F.desc_nulls_last, _CHART_VALUES[:3]), F.asc_nulls_last("label")]
    ranked_bars = with_running_totals(
        bars.select("panel", "label", *panel_metrics),
        ["panel"],
        order_by,
        {"row_no": F.lit(1)},
    )
    return ranked_bars.select(
        "panel", F.col("row_no").cast("int"), "label", *_CHART_VALUES
    )


def get_chart_data(bars: DataFrame, panel: str) -> DataFrame:
    """Return one panel's labels and values from :func:`charts`, in display order."""
    return (
        bars.filter(F.col("panel") == panel)
        .orderBy("row_no")
        .select("label", *CHARTS[panel][1])
    )


def recent_events(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recent events with the columns shown on the dashboard."""
    projected_events = events.select(
        "event_id",
        "event_timestamp",
        "app_id",
        F.col(fields.MODEL).alias("model"),
        fields.PROVIDER,
        fields.LATENCY,
        fields.PROMPT_TOKENS,
        fields.COMPLETION_TOKENS,
        F.col(fields.ANOMALY).alias("anomaly"),
        fields.PII,
        F.col(fields.POLICY).alias("policy_violation"),
    )
    return latest_events(projected_events, limit)


def latest_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest events with structs flattened, breaking ties on the other columns in order.

    The first pass reads only the event timestamps to find a lower bound. The second pass needs
    every column, but filtering on that bound lets it skip nearly all files using Parquet statistics.
    """
    event_time = F.col("event_timestamp")
    latest_timestamps = (
        events.select(event_time).orderBy(event_time.desc_nulls_last()).limit(limit)
    )
    non_null_count, cutoff_us = latest_timestamps.agg(
        F.count(event_time), F.unix_micros(F.min(event_time))
    ).first()
    if non_null_count == limit:
        events = events.filter(event_time >= F.timestamp_micros(F.lit(cutoff_us)))
    flat_events = events.select(fields.get_leaf_paths(events.schema))
    tiebreakers = [name for name in flat_events.columns if name != "event_timestamp"]
    return top_n(
        flat_events, [event_time.desc_nulls_last(), *nulls_last(*tiebreakers)], limit
    )


def _get_panels_for_metric(metric: str) -> list[str]:
    return [panel for panel, (_, metrics) in CHARTS.items() if metric in metrics]
