"""Predefined queries that run the consumers and the publisher."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import schemas
from gaugehouse.functions.fields import get_leaf_paths
from gaugehouse.functions.utc import DAY, HOUR, truncate_to_hour, timestamp_lit
from gaugehouse.maintenance.compaction import compact
from gaugehouse.maintenance.evolution import add_columns
from gaugehouse.maintenance.takeover import ingest_backlog
from gaugehouse.operators.files import CompactionPolicy
from gaugehouse.operators.messages import decode, message_key, message_value
from gaugehouse.plans.common import (
    AS_OF,
    create_consumer,
    once,
    scratch_path,
    create_scratch_warehouse,
)
from gaugehouse.schemas import POSITION_COLUMNS
from gaugehouse.sources.datasets import load, open_topic
from gaugehouse.sources.streams import CONTINUOUS_TRIGGER
from gaugehouse.sources.tables import Layout, Table
from gaugehouse.sources.topics import LATEST, FolderTopic, Topic
from gaugehouse.sources.warehouse import (
    DEAD_LETTER_LAYOUT,
    DEAD_LETTER_TABLE,
    EVENT_TABLE,
    FLAT_DEAD_LETTER_TABLE,
    FLAT_EVENT_TABLE,
    INGESTED_EVENT_LAYOUT,
)
from gaugehouse.streaming.routing import start_flat_consumer

DEFAULT_STOPPED_AT = AS_OF + 36 * HOUR


def ingest_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the telemetry topic from the earliest offset and return the flattened event table."""
    consumer = create_consumer(spark, open_topic(spark, folder, "telemetry_messages"))
    consumer.run()
    return consumer.events.read().select(get_leaf_paths(schemas.EVENTS))


def ingest_dead_letter_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream invalid messages to the JSON dead-letter directory and read them back."""
    consumer = create_consumer(spark, open_topic(spark, folder, "telemetry_messages"))
    consumer.start_dead_letters().awaitTermination()
    dead_letters = consumer.dead_letters.read()
    return dead_letters.select(
        *POSITION_COLUMNS, "failed_key", "failed_payload", "received_at"
    )


def ingest_start_at_latest(
    spark: SparkSession,
    folder: str,
    subscribed_at: datetime = AS_OF + DAY,
    stopped_at: datetime = AS_OF + 2 * DAY,
    starting_offsets: str = LATEST,
) -> DataFrame:
    """Subscribe a consumer to a non-empty topic, stop and restart it, and count consumed messages.

    By default, the consumer skips messages that predate its subscription, but still processes
    those that arrived while it was stopped.
    """
    messages = load(spark, folder, "telemetry_messages")
    received_at = F.col("timestamp")
    subscribe_time = timestamp_lit(subscribed_at)
    stop_time = timestamp_lit(stopped_at)
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    consumer = replace(create_consumer(spark, topic), start=starting_offsets)

    topic.append(messages.filter(received_at < subscribe_time))
    continuous_consumer = replace(
        consumer,
        table_trigger=CONTINUOUS_TRIGGER,
        dead_letter_trigger=CONTINUOUS_TRIGGER,
    )
    with continuous_consumer.start_both() as streams:
        topic.append(
            messages.filter((received_at >= subscribe_time) & (received_at < stop_time))
        )
        streams.catch_up()
    topic.append(messages.filter(received_at >= stop_time))
    consumer.run()

    return (
        _union_events_and_dead_letters(consumer.events, consumer.dead_letters)
        .groupBy("partition_id")
        .agg(
            F.count_if(F.col("route") == "stored").alias("stored_count"),
            F.count_if(F.col("route") == "dead").alias("dead_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def ingest_resume_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest exactly the messages after a stopped consumer's committed offsets."""
    warehouse = create_scratch_warehouse(spark)
    events = warehouse.table(EVENT_TABLE, INGESTED_EVENT_LAYOUT)
    dead_letters = warehouse.table(DEAD_LETTER_TABLE, DEAD_LETTER_LAYOUT)
    ingest_backlog(
        load(spark, folder, "telemetry_messages"),
        load(spark, folder, "consumer_progress"),
        warehouse.table("offsets", Layout(schemas.CONSUMER_PROGRESS)),
        events,
        dead_letters,
    )
    routed = _union_events_and_dead_letters(events, dead_letters)
    return routed.select(*POSITION_COLUMNS, "route", "event_id", "event_timestamp")


def ingest_flat_split(spark: SparkSession, folder: str) -> DataFrame:
    """Route the flat-schema topic to event and dead-letter tables, and return their union."""
    stream = open_topic(spark, folder, "service_messages").stream()
    tables = start_flat_consumer(
        stream, create_scratch_warehouse(spark), once(spark)
    ).finish()
    routed = _union_events_and_dead_letters(
        tables[FLAT_EVENT_TABLE], tables[FLAT_DEAD_LETTER_TABLE]
    )
    return routed.select(
        "route", *schemas.FLAT_PAYLOAD.names, *schemas.DEAD_LETTERS.names
    )


def publish_keyed_messages(
    spark: SparkSession, folder: str, sink: Topic | None = None
) -> DataFrame:
    """Publish the stored events to a topic, then read back and decode its messages."""
    sink = sink or FolderTopic(spark, scratch_path(spark, "topic"))
    events = load(spark, folder, "telemetry_events")
    sink.publish(events, message_key(), message_value(), order=F.col("event_timestamp"))
    return decode(sink.read()).selectExpr(
        "message_key",
        "message_text AS message_value",
        *get_leaf_paths(schemas.EVENT_PAYLOAD)
    )


def _union_events_and_dead_letters(events: Table, dead_letters: Table) -> DataFrame:
    events_df = events.read().withColumn("route", F.lit("stored"))
    dead_letters_df = dead_letters.read().withColumn("route", F.lit("dead"))
    return events_df.unionByName(dead_letters_df, allowMissingColumns=True)
