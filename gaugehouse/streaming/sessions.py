"""Per-application sessions and the inactivity gaps between them.

Spark's session windows require a watermark, which would drop late events, and sort all of an
application's events in a single task. Instead, the stream tracks the first and last event time in
fixed slots as long as the session gap. A session cannot split within a slot, so sessions can be
derived from the slots alone, and a late event updates only one slot.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.fields import sum_columns
from gaugehouse.functions.utc import (
    SECOND,
    to_utc_date,
    elapsed,
    to_micros,
    period_index,
    period_start,
)
from gaugehouse.operators.messages import decode_calls_with_event_time
from gaugehouse.sources.streams import Schedule
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.job import Job
from gaugehouse.streaming.serving import start_upsert_job

ACTIVITY_TABLE = "app_activity"
SESSION_GAP = timedelta(minutes=30)


def aggregate_activity_slots(
    stream: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the first and last event time and the event count per application and time slot."""
    slot_start = period_start(period_index("event_timestamp", gap), gap)
    return (
        decode_calls_with_event_time(stream, "app_id")
        .filter("app_id IS NOT NULL AND event_timestamp IS NOT NULL")
        .groupBy("app_id", slot_start.alias("slot_start"))
        .agg(
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
            F.count("*").alias("request_count"),
        )
    )


def start_activity_tracking(
    stream: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    gap: timedelta = SESSION_GAP,
) -> Job:
    """Upsert the output of :func:`aggregate_activity_slots` into a table for :func:`sessionize`."""
    return start_upsert_job(
        aggregate_activity_slots(stream, gap).withColumn(
            "slot_date", to_utc_date("slot_start")
        ),
        keys=["app_id", "slot_start"],
        partition_by=("slot_date",),
        tables={ACTIVITY_TABLE: "true"},
        warehouse=warehouse,
        schedule=schedule,
    )


def sessionize(slots: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge slots into sessions separated by inactivity longer than ``gap``.

    ``gap`` must be at least the slot duration.
    """
    app_window = Window.partitionBy("app_id").orderBy("slot_start")
    idle_micros = F.unix_micros("first_at") - F.unix_micros("previous_at")
    is_new_session = F.coalesce(idle_micros > to_micros(gap), F.lit(True))
    session_gap_seconds = F.when(
        is_new_session, elapsed("previous_at", "first_at", SECOND)
    )
    return (
        slots.withColumn("previous_at", F.lag("last_at").over(app_window))
        .withColumn("session_no", F.count_if(is_new_session).over(app_window))
        .groupBy("app_id", "session_no")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            *sum_columns("request_count"),
            F.max(session_gap_seconds).alias("silence_seconds"),
        )
        .drop("session_no")
    )
