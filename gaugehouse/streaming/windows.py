"""Event-time window aggregations: finalized metrics per model and live alerts per application."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.utc import HOUR, to_utc_date, format_interval
from gaugehouse.operators.messages import decode_calls_with_event_time
from gaugehouse.sources.streams import Schedule
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.job import Job, start_append_job
from gaugehouse.streaming.routing import (
    FUTURE_THRESHOLD,
    LATE_THRESHOLD,
    with_timeliness,
)
from gaugehouse.streaming.serving import start_upsert_job

MODEL_WINDOW_TABLE = "model_windows"
GUARDRAIL_WINDOW_TABLE = "guardrail_windows"
ALERT_TABLE = "guardrail_alerts"


@dataclass(frozen=True)
class GuardrailRule:
    """Alert when a window has at least ``min_requests`` and a flagged rate >= ``1 / one_in``.

    Late events are always counted unless ``forget_after`` sets a watermark to bound the state.
    In that case future-dated events are excluded, because one could advance the watermark and
    make all other events late.
    """

    length: timedelta = timedelta(hours=6)
    min_requests: int = 10
    one_in: int = 10
    forget_after: timedelta | None = None


def aggregate_model_windows(
    stream: DataFrame,
    length: timedelta = timedelta(minutes=15),
    watermark_delay: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Aggregate traffic and latency per model and tumbling window, for append mode.

    Only on-time events are counted, so a producer with clock skew cannot advance the watermark
    and make other events late. Spark emits each window once, when it closes, and evicts its state.
    """
    if watermark_delay < LATE_THRESHOLD + FUTURE_THRESHOLD:
        raise ValueError(
            "the watermark would close windows that on-time events can still reach"
        )
    return (
        with_timeliness(decode_calls_with_event_time(stream, "model_metadata"))
        .filter("timeliness = 'on_time'")
        .withWatermark("event_timestamp", format_interval(watermark_delay))
        .groupBy(
            F.window("event_timestamp", format_interval(length)),
            F.col(fields.MODEL).alias("model"),
        )
        .agg(
            F.count("*").alias("request_count"),
            F.avg(fields.LATENCY).alias("avg_latency_ms"),
            *fields.flag_counts("anomaly_count"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )


def start_model_windows(
    stream: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> Job:
    """Append the output of :func:`aggregate_model_windows` to a table."""
    return start_append_job(
        aggregate_model_windows(stream), MODEL_WINDOW_TABLE, warehouse, schedule
    )


def guardrail_windows(
    stream: DataFrame, rule: GuardrailRule = GuardrailRule()
) -> DataFrame:
    """Count guardrail violations per application in windows that slide hourly, for update mode."""
    calls = decode_calls_with_event_time(stream, "app_id", "guardrail_flags").filter(
        "app_id IS NOT NULL AND event_timestamp IS NOT NULL"
    )
    if rule.forget_after is not None:
        calls = with_timeliness(calls).filter("timeliness != 'future'")
        calls = calls.withWatermark(
            "event_timestamp", format_interval(rule.forget_after)
        )
    window = F.window(
        "event_timestamp", format_interval(rule.length), format_interval(HOUR)
    )
    requests = F.count("*")
    flagged = F.count_if(F.col(fields.PII) | F.col(fields.POLICY))
    return (
        calls.groupBy("app_id", window)
        .agg(
            requests.alias("request_count"),
            *fields.flag_counts(*fields.GUARDRAIL_COUNTS),
            (flagged / requests).alias("flagged_rate"),
            (
                (requests >= rule.min_requests) & (flagged * rule.one_in >= requests)
            ).alias("alert"),
        )
        .selectExpr(
            "app_id", "window.start AS window_start", "* EXCEPT (app_id, window)"
        )
    )


def start_guardrail_alerts(
    stream: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    rule: GuardrailRule = GuardrailRule(),
) -> Job:
    """Maintain one table of all :func:`guardrail_windows` rows and another of active alerts."""
    return start_upsert_job(
        guardrail_windows(stream, rule).withColumn(
            "window_date", to_utc_date("window_start")
        ),
        keys=["app_id", "window_start"],
        partition_by=("window_date",),
        tables={GUARDRAIL_WINDOW_TABLE: "true", ALERT_TABLE: "alert"},
        warehouse=warehouse,
        schedule=schedule,
    )
