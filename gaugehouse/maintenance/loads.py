"""Batch loads into the event table, with the same validation and enrichment as the stream."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse import schemas
from gaugehouse.functions.utc import DAY, timestamp_lit, partition_filter_for_day
from gaugehouse.operators import dead_letters, messages
from gaugehouse.operators.quality import with_merge_outcome, with_stored_copies
from gaugehouse.schemas import POSITION_COLUMNS
from gaugehouse.session import run_concurrently
from gaugehouse.sources import swaps
from gaugehouse.sources.scratch import materialize, save
from gaugehouse.sources.tables import CatalogTable, Table
from gaugehouse.sources.warehouse import INGESTED_EVENT_LAYOUT

UNIFIED_LAYOUT = INGESTED_EVENT_LAYOUT.widened(StructType().add("feed", "string"))


def merge_new_events(backlog: DataFrame, events: Table, quarantine: Table) -> DataFrame:
    """Insert the first message for each new event id and quarantine invalid messages.

    Returns each valid message's position, id and ``outcome``. The merge is idempotent: rerunning it
    with the same messages changes neither table.
    """
    join_keys = list(POSITION_COLUMNS)
    decoded_df = materialize(
        messages.clear_valid_message_text(messages.decode(backlog, _payload(events)))
    )
    incoming_df = messages.valid(decoded_df).select("event_id", *messages.ARRIVAL_ORDER)
    outcomes = materialize(
        with_merge_outcome(incoming_df, events.read(), messages.ARRIVAL_ORDER).select(
            *join_keys, "event_id", "outcome"
        )
    )
    inserted_df = decoded_df.join(
        outcomes.filter("outcome = 'inserted'"), join_keys, "left_semi"
    )
    rejected_df = messages.to_dead_letters(decoded_df).join(
        quarantine.read(), join_keys, "left_anti"
    )
    run_concurrently(
        events.spark,
        lambda: events.append(events.layout.pick(messages.to_events(inserted_df))),
        lambda: quarantine.append(rejected_df),
    )
    return outcomes


def replay_dead_letters(
    dlq_df: DataFrame,
    events: Table,
    status_path: str,
    correction_fn: dead_letters.Correction = dead_letters.standard_correction,
    max_attempts: int = dead_letters.MAX_ATTEMPTS,
) -> DataFrame:
    """Correct dead letters and append those that pass validation, deduplicated by event id.

    Each record's status is written to the new directory ``status_path`` and returned. A rerun
    appends nothing because the recovered ids are already in the table.
    """
    statuses = save(
        dead_letters.classify_dead_letters(
            dlq_df, events.read(), correction_fn, max_attempts
        ),
        status_path,
    )
    recovered_df = statuses.filter("status = 'replayed'").select("corrected_payload")
    parsed_df = messages.parse_payload(
        recovered_df, "corrected_payload", _payload(events)
    )
    events.append(events.layout.pick(messages.to_events(parsed_df)))
    return statuses.drop("corrected_payload")


def backfill_day(topic: DataFrame, events: CatalogTable, day: date) -> None:
    """Overwrite one UTC day of the table with that day's events from the topic.

    Hours with no messages end up empty. Files for other days are not modified.
    """
    start = datetime.combine(day, time(), UTC)
    event_time = F.col("event_timestamp")
    backfill_df = messages.to_events(messages.decode(topic, _payload(events))).filter(
        (event_time >= timestamp_lit(start)) & (event_time < timestamp_lit(start + DAY))
    )
    swaps.recover_pending_swaps(events)
    existing_df = events.read(partition_filter_for_day(day))
    layout = events.layout
    swaps.replace_files(
        events, existing_df, layout.arrange(layout.pick(backfill_df)), "overwrite"
    )


def unify_feeds(nested_feed: DataFrame, flat_feed: DataFrame, target: Table) -> None:
    """Load the nested feed into a new table, then append events found only in the flat feed.

    If the table has a ``feed`` column, it records each row's source feed.
    """
    nested_events = messages.to_events(messages.decode(nested_feed)).withColumn(
        "feed", F.lit("nested")
    )
    _, flat_events = run_concurrently(
        target.spark,
        lambda: target.append(target.layout.pick(nested_events)),
        lambda: materialize(_to_nested_schema(flat_feed)),
    )
    compared_df = with_stored_copies(flat_events, target.read(), POSITION_COLUMNS)
    flat_only_df = compared_df.filter("stored_copies = 0").withColumn(
        "feed", F.lit("flat")
    )
    target.append(target.layout.pick(messages.enrich(flat_only_df)))


def _payload(events: Table) -> StructType:
    return messages.derive_payload_schema(events.layout.schema)


def _to_nested_schema(flat_feed: DataFrame) -> DataFrame:
    rounded_latency = F.round("latency_ms")
    # A cast would clamp 2**63, which is just out of range, to the maximum long value.
    mapped_fields = {"latency_ms": F.when(rounded_latency < 2.0**63, rounded_latency)}
    metadata = [
        mapped_fields.get(field.name, F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schemas.MODEL_METADATA
    ]
    return messages.valid(messages.decode(flat_feed, schemas.FLAT_PAYLOAD)).select(
        *POSITION_COLUMNS,
        "event_id",
        F.col("service_name").alias("app_id"),
        F.struct(*metadata).alias("model_metadata"),
        F.col("timestamp").alias("event_timestamp"),
    )
