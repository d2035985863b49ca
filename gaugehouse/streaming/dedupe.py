"""Ingestion that deduplicates by event ID across micro-batches and restarts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators import messages
from gaugehouse.schemas import POSITION_COLUMNS
from gaugehouse.sources.streams import BatchId, Schedule
from gaugehouse.sources.warehouse import (
    DEAD_LETTER_LAYOUT,
    DEAD_LETTER_TABLE,
    EVENT_TABLE,
    INGESTED_EVENT_LAYOUT,
    Warehouse,
)
from gaugehouse.streaming.job import Job
from gaugehouse.streaming.routing import Route, write_routes


def start_deduplicating_consumer(
    stream: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> Job:
    """Append the first message per event ID to the event table and quarantine invalid messages.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch. Instead, the state
    store tracks the partition and offset of each ID's first message, and only that message is
    written. Batch cost is independent of table size, and hot IDs are partially aggregated before
    the shuffle. Retries can arrive at any time, so state is never evicted.
    """
    events = warehouse.table(EVENT_TABLE, INGESTED_EVENT_LAYOUT)
    quarantine = warehouse.table(DEAD_LETTER_TABLE, DEAD_LETTER_LAYOUT)
    # Order by batch time first so that a later batch cannot supersede a message already written.
    first_arrival = F.min(F.struct("batch_time", *messages.ARRIVAL_ORDER)).alias(
        "first"
    )
    first_positions = (
        messages.valid(messages.decode(stream, messages.select_payload_schema()))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("event_id")
        .agg(first_arrival)
        .select([f"first.{name}" for name in POSITION_COLUMNS])
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        positions = batch_df.filter("is_valid IS NULL").select(*POSITION_COLUMNS)

        def deduplicate_events(decoded: DataFrame) -> DataFrame:
            return messages.to_events(
                decoded.join(positions, list(POSITION_COLUMNS), "left_semi")
            )

        routes = {
            "valid": Route(F.col("is_valid"), deduplicate_events, events),
            "dead": Route(~F.col("is_valid"), messages.to_dead_letters, quarantine),
        }
        write_routes(batch_df, batch_id, routes)

    decoded_stream = messages.clear_valid_message_text(messages.decode(stream))
    messages_and_positions = decoded_stream.unionByName(
        first_positions, allowMissingColumns=True
    )
    query = schedule.for_each_batch(
        messages_and_positions, write_batch, output_mode="update"
    )
    return Job(query, {EVENT_TABLE: events, DEAD_LETTER_TABLE: quarantine})
