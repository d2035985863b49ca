"""CLI command handlers. Their docstrings are used as help text, and they may return an exit code."""

import inspect
import signal
import threading
from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import reports, schemas, service
from gaugehouse.functions.utc import timestamp_lit
from gaugehouse.maintenance import (
    evolution,
    housekeeping,
    inspection,
    loads,
    retention,
    rollup,
)
from gaugehouse.operators import messages
from gaugehouse.operators.files import CompactionPolicy
from gaugehouse.operators.snapshots import ExpiryPolicy
from gaugehouse.plans.catalog import discover_queries
from gaugehouse.session import run_concurrently
from gaugehouse.sources.scratch import Scratch
from gaugehouse.sources.streams import Schedule, StreamGroup
from gaugehouse.sources.tables import CatalogTable, create_empty_df
from gaugehouse.sources.topics import FolderTopic, KafkaTopic, Topic
from gaugehouse.sources.warehouse import (
    DEAD_LETTER_LAYOUT,
    DEAD_LETTER_TABLE,
    Warehouse,
)
from gaugehouse.streaming import (
    counters,
    dedupe,
    health,
    routing,
    serving,
    sessions,
    windows,
)
from gaugehouse.streaming.consumer import EventConsumer

STREAM_JOBS = {
    "flat-feed": routing.start_flat_consumer,
    "dedupe": dedupe.start_deduplicating_consumer,
    "timeliness": routing.start_timeliness_router,
    "counters": counters.start_counting,
    "model-windows": windows.start_model_windows,
    "guardrail-alerts": windows.start_guardrail_alerts,
    "app-status": serving.start_app_status,
    "app-activity": sessions.start_activity_tracking,
}
METRICS = {
    metric_fn.__name__.replace("_", "-"): metric_fn
    for metric_fn in (service.PLATFORM_METRICS | service.ENTITY_METRICS).values()
}
_MAX_DISPLAY_ROWS = 100


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a directory of exported tables."""
    query = discover_queries()[options.query]
    query_kwargs = {"as_of": options.as_of} if options.as_of else {}
    if query_kwargs and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.query} takes no --as-of")
    _write_or_show(query(spark, options.folder, **query_kwargs), options)


def consume(spark: SparkSession, options: Namespace) -> None:
    """Ingest the telemetry topic into the event table and the dead-letter directory."""
    consumer = EventConsumer(
        _get_topic(spark, options),
        _get_warehouse(spark, options),
        options.checkpoints,
        table_trigger=None if options.once else options.trigger,
        dead_letter_trigger=None if options.once else options.dead_letter_trigger,
        start=options.start,
        payload=schemas.UPGRADED_PAYLOAD if options.upgraded else schemas.EVENT_PAYLOAD,
    )
    with _shutdown_event() as stop_event, consumer.start_both() as streams:
        tasks = [lambda: streams.wait(stop_event)]
        if options.health_every:
            monitors = consumer.monitors(*streams.queries)
            tasks.append(lambda: health.watch(monitors, options.health_every))
        run_concurrently(spark, *tasks)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run the selected streaming job on a topic. The job creates its own output tables."""
    checkpoint = f"{options.checkpoints}/{options.job}"
    source = _get_topic(spark, options).stream(options.start, checkpoint)
    schedule = Schedule(checkpoint, None if options.once else options.trigger)
    with _shutdown_event() as stop_event:
        job = STREAM_JOBS[options.job](source, _get_warehouse(spark, options), schedule)
        print("writing", ", ".join(job.tables))
        StreamGroup(job.query).wait(stop_event)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the events ingested in a period to a topic, keyed by application."""
    events = _read_events_in_ingest_period(spark, options)
    value = messages.message_value(messages.derive_payload_schema(events.schema))
    _get_topic(spark, options).publish(
        events, messages.message_key(), value, F.col("event_timestamp")
    )


def metric(spark: SparkSession, options: Namespace) -> None:
    """Show a governed metric. Groups of fewer than ten events are suppressed."""
    metric_fn = METRICS[options.metric]
    entity_args = [] if options.name is None else [options.name]
    if entity_args and metric_fn not in service.ENTITY_METRICS.values():
        raise SystemExit(
            f"{options.metric} covers the whole platform and takes no --name"
        )
    event_table = _get_table(spark, options)
    _write_or_show(
        service.compute_metric(
            event_table, metric_fn, options.as_of, options.window, *entity_args
        ),
        options,
    )


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Refresh the dashboard's charts, KPIs, recent events and snapshots."""
    table = _get_table(spark, options)
    report_dir = _get_report_dir(spark, options)
    _show_report(
        reports.refresh_dashboard(table.read(), _get_snapshots(table), report_dir)
    )


def verify(spark: SparkSession, options: Namespace) -> None:
    """Show a table's ten latest events and its snapshots."""
    table = _get_table(spark, options)
    _show_report(
        reports.verify_table(
            table.read(), _get_snapshots(table), _get_report_dir(spark, options)
        )
    )


def state(spark: SparkSession, options: Namespace) -> None:
    """Show the schema, files and history of the consumers' outputs, and count all dead letters."""
    _show_report(
        inspection.inspect_outputs(
            _get_warehouse(spark, options), _get_report_dir(spark, options)
        )
    )


def upgrade(spark: SparkSession, options: Namespace) -> None:
    """Add the model version and GPU load columns to a table, without rewriting it."""
    evolution.add_columns(_get_table(spark, options), schemas.UPGRADE_FIELDS)


def roll_up(spark: SparkSession, options: Namespace) -> None:
    """Merge the events ingested in a period into the hourly rollup.

    Periods can be merged in any order. Already merged periods are skipped; overlaps are rejected.
    """
    table = rollup.get_or_create_rollup_table(_get_warehouse(spark, options))
    rollup.merge_period(
        table, _get_table(spark, options).read(), options.since, options.until
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Batch-load a topic, inserting only events whose ids are not already in the table."""
    quarantine = _get_warehouse(spark, options).table(
        DEAD_LETTER_TABLE, DEAD_LETTER_LAYOUT
    )
    backlog = _get_topic(spark, options).read()
    outcomes = loads.merge_new_events(backlog, _get_table(spark, options), quarantine)
    outcomes.groupBy("outcome").count().show()


def replay(spark: SparkSession, options: Namespace) -> None:
    """Repair dead-letter records and add the recovered events to the table."""
    dead_letters = _get_warehouse(spark, options).dead_letters()
    if dead_letters is None:
        print("there are no dead letters")
        return
    statuses = loads.replay_dead_letters(
        dead_letters,
        _get_table(spark, options),
        options.output,
        max_attempts=options.max_attempts,
    )
    statuses.groupBy("status").count().show()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Overwrite one UTC day of the table with that day's events from a topic."""
    loads.backfill_day(
        _get_topic(spark, options).read(), _get_table(spark, options), options.day
    )


def retain(spark: SparkSession, options: Namespace) -> None:
    """Remove events older than the retention period from the table."""
    removed_count = retention.apply_retention(
        _get_table(spark, options), options.as_of, options.days
    )
    print(f"removed {removed_count} events")


def maintain(spark: SparkSession, options: Namespace) -> int:
    """Compact small files, expire old snapshots and find orphan files.

    Obsolete files are listed in the table's _garbage directory, not deleted.
    """
    policy = housekeeping.MaintenancePolicy(
        CompactionPolicy(options.target_bytes, options.min_files),
        ExpiryPolicy(options.snapshot_days, options.retain_last),
        options.orphan_days,
    )
    results = housekeeping.maintain(_get_table(spark, options), options.as_of, policy)
    for result in results:
        print(f"{result.step_no}. {result.step}: {result.status}: {result.detail}")
    return int(any(result.status == housekeeping.FAILED for result in results))


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    location_args = options.warehouse, options.database
    return Warehouse(
        spark, *location_args, options.table_format, keep_history=options.history
    )


def _get_table(spark: SparkSession, options: Namespace) -> CatalogTable:
    return _get_warehouse(spark, options).existing_table(options.table)


def _get_snapshots(table: CatalogTable) -> DataFrame:
    snapshots = table.snapshots()
    if snapshots is None:
        print(f"{table.name} keeps no history")
        return create_empty_df(table.spark, schemas.SNAPSHOTS)
    return snapshots


def _get_topic(spark: SparkSession, options: Namespace) -> Topic:
    if options.kafka:
        kafka_options = dict(options.kafka_option)
        return KafkaTopic(
            spark, options.kafka, options.topic, extra_options=kafka_options
        )
    return FolderTopic(spark, options.topic)


def _read_events_in_ingest_period(spark: SparkSession, options: Namespace) -> DataFrame:
    ingested_at = F.col("ingested_at")
    events = _get_table(spark, options).read()
    return events.filter(
        (ingested_at >= timestamp_lit(options.since))
        & (ingested_at < timestamp_lit(options.until))
    )


def _get_report_dir(spark: SparkSession, options: Namespace) -> str:
    return options.output or Scratch(spark).path("report")


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_report(report: reports.Report) -> None:
    for name, section_df in report.items():
        print(name)
        section_df.show(_MAX_DISPLAY_ROWS, truncate=False)


@contextmanager
def _shutdown_event() -> Iterator[threading.Event]:
    """Yield an event that SIGINT or SIGTERM sets instead of cancelling in-flight batches."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
