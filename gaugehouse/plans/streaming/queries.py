"""Entry points for streaming jobs. Order-sensitive jobs read the topic in several micro-batches."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.latency import baseline_p99
from gaugehouse.plans.common import (
    create_consumer,
    once,
    create_scratch_warehouse,
    stream_to_table,
)
from gaugehouse.schemas import POSITION_COLUMNS
from gaugehouse.session import run_concurrently
from gaugehouse.sources.datasets import load, open_topic
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.streams import Schedule
from gaugehouse.sources.topics import FolderTopic
from gaugehouse.sources.warehouse import EVENT_TABLE, Warehouse
from gaugehouse.streaming import counters, matching, routing, serving, sessions, windows
from gaugehouse.streaming.dedupe import start_deduplicating_consumer
from gaugehouse.streaming.job import Job, Output

MICRO_BATCHES = 3

JobStarter = Callable[[DataFrame, Warehouse, Schedule], Job]


def stream_late_event_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route events as on-time, late, future or missing a timestamp; union both output tables."""
    tables = _run_once(spark, folder, routing.start_timeliness_router)
    output_columns = [
        *POSITION_COLUMNS,
        "event_id",
        "event_timestamp",
        "delay_ms",
        "timeliness",
    ]
    on_time, side_output = (
        tables[name].read() for name in (EVENT_TABLE, routing.SIDE_OUTPUT_TABLE)
    )
    return on_time.select(output_columns).union(side_output.select(output_columns))


def stream_guardrail_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application's six-hour guardrail windows with their alert status."""
    tables = _run_once(spark, folder, windows.start_guardrail_alerts)
    return tables[windows.GUARDRAIL_WINDOW_TABLE].read().drop("window_date")


def stream_app_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application's sessions, including open ones, with the idle gap before each."""
    tables = _run_once(spark, folder, sessions.start_activity_tracking)
    return sessions.sessionize(tables[sessions.ACTIVITY_TABLE].read())


def stream_baseline_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Detect streamed calls whose latency exceeds their model's historical p99 baseline."""
    baselines = materialize(baseline_p99(load(spark, folder, "telemetry_events")))
    stream = open_topic(spark, folder, "telemetry_messages").stream()
    return stream_to_table(
        matching.detect_baseline_breaches(stream, baselines), "latency_alerts"
    )


def _run_once(
    spark: SparkSession, folder: str, start_job: JobStarter
) -> Mapping[str, Output]:
    stream = open_topic(spark, folder, "telemetry_messages").stream()
    return start_job(stream, create_scratch_warehouse(spark), once(spark)).finish()
