"""Route each micro-batch of a stream to multiple tables using a single checkpoint."""

import logging
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse import schemas
from gaugehouse.functions.utc import MILLISECOND, to_utc_date, elapsed
from gaugehouse.operators import messages
from gaugehouse.sources.streams import BatchId, Schedule
from gaugehouse.sources.tables import CatalogTable, Layout
from gaugehouse.sources.warehouse import (
    DEAD_LETTER_LAYOUT,
    DEAD_LETTER_TABLE,
    EVENT_TABLE,
    FLAT_DEAD_LETTER_TABLE,
    FLAT_EVENT_LAYOUT,
    FLAT_EVENT_TABLE,
    INGESTED_EVENT_LAYOUT,
    Warehouse,
)
from gaugehouse.streaming.job import Job

logger = logging.getLogger(__name__)

# How far event time may lag or lead broker time for an event to count as on time.
LATE_THRESHOLD = timedelta(minutes=10)
FUTURE_THRESHOLD = timedelta(minutes=5)

TIMELINESS_SCHEMA = StructType().add("delay_ms", "double").add("timeliness", "string")
SIDE_OUTPUT_TABLE = "untimely_events"
# Partition by arrival date because these events are scattered widely across event time.
SIDE_OUTPUT_LAYOUT = Layout(
    schemas.concat_schemas(INGESTED_EVENT_LAYOUT.schema, TIMELINESS_SCHEMA).add(
        "received_date", "date"
    ),
    ("received_date",),
)

BatchReportCallback = Callable[[int, Mapping[str, int]], object]


class Route(NamedTuple):
    """Rows matching ``condition`` are transformed by ``shape`` and written to ``table``."""

    condition: Column
    shape: Callable[[DataFrame], DataFrame]
    table: CatalogTable


def log_counts(batch_no: int, counts: Mapping[str, int]) -> None:
    """Log a micro-batch's row counts per route. This is the default report callback."""
    logger.info("batch %d: %s", batch_no, dict(counts))


def write_routes(
    rows: DataFrame,
    batch: BatchId,
    routes: Mapping[str, Route],
    report: BatchReportCallback = log_counts,
) -> None:
    """Append a cached micro-batch to each route's table, skipping routes with no matching rows.

    The writes are not atomic across tables. After a crash between writes, the batch is replayed
    and each table appends only its missing rows.
    """
    count_exprs = [
        F.count_if(route.condition).alias(name) for name, route in routes.items()
    ]
    counts = rows.agg(*count_exprs).first().asDict()
    for name, (condition, transform, table) in routes.items():
        if counts[name]:
            table.append_batch(
                table.layout.pick(transform(rows.filter(condition))), batch
            )
    report(batch.number, counts)


def start_flat_consumer(
    stream: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    report: BatchReportCallback = log_counts,
) -> Job:
    """Split the flat feed into events and dead letters, parsing every message once."""
    events = warehouse.table(FLAT_EVENT_TABLE, FLAT_EVENT_LAYOUT)
    quarantine = warehouse.table(FLAT_DEAD_LETTER_TABLE, DEAD_LETTER_LAYOUT)
    routes = {
        "stored": Route(F.col("is_valid"), messages.to_flat_events, events),
        "dead": Route(~F.col("is_valid"), messages.to_dead_letters, quarantine),
    }
    decoded = messages.clear_valid_message_text(
        messages.decode(stream, schemas.FLAT_PAYLOAD)
    )
    return _start_routing(decoded, routes, schedule, report)


def with_timeliness(
    calls: DataFrame,
    late_after: timedelta = LATE_THRESHOLD,
    future_after: timedelta = FUTURE_THRESHOLD,
) -> DataFrame:
    """Add ``delay_ms`` (broker time minus event time) and its ``timeliness`` classification.

    Unlike a watermark, this depends only on the message, not on its micro-batch.
    """
    delay = F.col("delay_ms")
    timeliness = (
        F.when(delay.isNull(), "no_time")
        .when(delay > late_after / MILLISECOND, "late")
        .when(delay < -future_after / MILLISECOND, "future")
        .otherwise("on_time")
    )
    delay_df = calls.withColumn(
        "delay_ms", elapsed("event_timestamp", "received_at", MILLISECOND)
    )
    return delay_df.withColumn("timeliness", timeliness)


def start_timeliness_router(
    stream: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    late_after: timedelta = LATE_THRESHOLD,
    future_after: timedelta = FUTURE_THRESHOLD,
) -> Job:
    """Route on-time events, all other events (in full) and dead letters to separate tables."""
    events = warehouse.table(EVENT_TABLE, INGESTED_EVENT_LAYOUT)
    events.add_columns(TIMELINESS_SCHEMA)
    side_output = warehouse.table(SIDE_OUTPUT_TABLE, SIDE_OUTPUT_LAYOUT)
    quarantine = warehouse.table(DEAD_LETTER_TABLE, DEAD_LETTER_LAYOUT)
    is_valid = F.col("is_valid")
    is_on_time = F.col("timeliness") == "on_time"
    routes = {
        "on_time": Route(is_valid & is_on_time, messages.enrich, events),
        "aside": Route(is_valid & ~is_on_time, messages.enrich, side_output),
        "dead": Route(~is_valid, messages.to_dead_letters, quarantine),
    }
    calls = messages.with_event_time(
        messages.clear_valid_message_text(messages.decode(stream))
    )
    with_date = calls.withColumn("received_date", to_utc_date("received_at"))
    return _start_routing(
        with_timeliness(with_date, late_after, future_after), routes, schedule
    )


def _start_routing(
    stream: DataFrame,
    routes: Mapping[str, Route],
    schedule: Schedule,
    report: BatchReportCallback = log_counts,
) -> Job:
    query = schedule.for_each_batch(
        stream, partial(write_routes, routes=routes, report=report)
    )
    return Job(
        query, {route.table.location.name: route.table for route in routes.values()}
    )
