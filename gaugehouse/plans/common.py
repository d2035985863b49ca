"""Shared helpers for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.utc import truncate_to_hour
from gaugehouse.sources.scratch import Scratch
from gaugehouse.sources.streams import Schedule
from gaugehouse.sources.topics import EARLIEST, Topic
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.consumer import EventConsumer
from gaugehouse.streaming.job import start_append_job

# Reference time for the exported tables: stored events end and topic messages begin here.
AS_OF = datetime(2026, 1, 5, tzinfo=UTC)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the scratch directory."""
    scratch = Scratch(spark)
    return Warehouse(spark, scratch.path("warehouse"), scratch.name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the scratch directory."""
    return Scratch(spark).path(name)


def once(spark: SparkSession) -> Schedule:
    """Return a schedule that processes all available data and stops, using a new checkpoint."""
    return Schedule(scratch_path(spark, "checkpoint"))


def create_consumer(spark: SparkSession, topic: Topic) -> EventConsumer:
    """Create a consumer with new sinks that reads from the earliest offset until caught up."""
    return EventConsumer(
        topic,
        create_scratch_warehouse(spark),
        scratch_path(spark, "checkpoints"),
        table_trigger=None,
        dead_letter_trigger=None,
        start=EARLIEST,
    )


def stream_to_table(stream: DataFrame, table_name: str) -> DataFrame:
    """Append a stream to a new table until its source is exhausted, and read the table back."""
    spark = stream.sparkSession
    return (
        start_append_job(
            stream, table_name, create_scratch_warehouse(spark), once(spark)
        )
        .finish()[table_name]
        .read()
    )


def count_rows_per_hour(events: DataFrame) -> DataFrame:
    """Count rows and distinct event IDs per UTC hour of event time."""
    return events.groupBy(truncate_to_hour("event_timestamp").alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("distinct_ids"),
    )
