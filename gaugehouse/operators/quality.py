"""Data quality checks for validated events: suspect values, duplicate ids and wrong partitions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse import schemas
from gaugehouse.functions import fields
from gaugehouse.functions.fields import zero_if_null
from gaugehouse.functions.utc import truncate_to_hour, hour_partition, to_micros
from gaugehouse.operators.joins import fits_broadcast, with_group_aggregates

# Deduplication keeps the first row per event id in this order.
DEDUP_ORDER = ("ingested_at", "event_timestamp", "app_id", fields.LATENCY)


def quality_profile(
    events: DataFrame,
    late_threshold: timedelta = timedelta(hours=1),
    future_threshold: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Count, per application, events with each defect that skews metrics or is missed by them."""
    ingestion_delay = F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")
    min_value = F.least(fields.LATENCY, fields.PROMPT_TOKENS, fields.COMPLETION_TOKENS)
    defect_conditions = {
        "empty_id": F.col("event_id") == "",
        "no_event_time": F.isnull("event_timestamp"),
        "late_time": ingestion_delay > to_micros(late_threshold),
        "future_time": ingestion_delay < -to_micros(future_threshold),
        "no_model": F.isnull(fields.MODEL),
        "no_latency": F.isnull(fields.LATENCY),
        "negative_number": min_value < 0,
        "no_guardrails": F.isnull(fields.PII) | F.isnull(fields.POLICY),
    }
    return events.groupBy("app_id").agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ],
    )


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Find duplicate event ids, labeled ``retry`` if all payloads match, else ``collision``."""
    payload_variants = events.groupBy(fields.get_leaf_paths(schemas.EVENT_PAYLOAD)).agg(
        F.count("*").alias("copies"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    return (
        payload_variants.groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.when(F.count("*") == 1, "retry").otherwise("collision").alias("kind"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
        .filter("copies > 1")
    )


def deduplicate_by_event_id(events: DataFrame) -> DataFrame:
    """Keep the first row per event id by ``DEDUP_ORDER``, with the id's row count in ``copies``.

    Partial aggregation means each task shuffles one row per id, however many duplicates it has.
    The remaining columns break ties, so the result is deterministic across task retries.
    """
    sort_keys = [expr for name in DEDUP_ORDER for expr in (F.isnull(name), F.col(name))]
    sortable_row = F.struct(
        F.struct(*sort_keys).alias("rank"), F.struct(*events.columns).alias("row")
    )
    return (
        events.groupBy("event_id")
        .agg(F.min(sortable_row).alias("first"), F.count("*").alias("_copies"))
        .select("first.row.*", "_copies")
        .withColumn("copies", F.col("_copies"))
        .drop("_copies")
    )


def with_stored_copies(
    incoming: DataFrame,
    stored: DataFrame,
    spread_by: Sequence[str],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Add ``stored_copies``, the number of ``stored`` rows with each incoming row's event id.

    ``aggregates`` are computed over the incoming rows of each id in the same pass. If the incoming
    ids fit in a broadcast, only the matching stored rows are counted and shuffled.
    """
    stored_ids = stored.select("event_id")
    incoming_ids = incoming.select("event_id")
    if fits_broadcast(incoming_ids):
        stored_ids = stored_ids.join(F.broadcast(incoming_ids), "event_id", "left_semi")
    stored_counts = stored_ids.groupBy("event_id").agg(
        F.count("*").alias("stored_copies")
    )
    return with_group_aggregates(
        incoming,
        ["event_id"],
        aggregates,
        spread_by,
        refine=lambda groups: groups.join(stored_counts, "event_id", "left"),
    ).withColumn("stored_copies", zero_if_null("stored_copies"))


def with_merge_outcome(
    incoming: DataFrame, stored: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Add each incoming row's ``stored_copies`` and its ``outcome`` in a merge on event id.

    ``outcome`` is ``already_stored`` for an existing id, ``inserted`` for the first row of a new id
    and ``duplicate`` for the rest. ``order`` sorts nulls first and must be unique per incoming row.
    """
    sort_key = F.struct(*order)
    outcome = (
        F.when(F.col("stored_copies") > 0, "already_stored")
        .when(sort_key == F.col("_first"), "inserted")
        .otherwise("duplicate")
    )
    annotated = with_stored_copies(
        incoming, stored, order, [F.min(sort_key).alias("_first")]
    )
    return annotated.withColumn("outcome", outcome).drop("_first")


def count_misplaced_rows(events: DataFrame) -> DataFrame:
    """Count rows in the wrong partition, grouped by stored partition and correct UTC hour."""
    expected_partition = hour_partition("event_timestamp")
    return (
        events.filter(
            ~F.array(*expected_partition).eqNullSafe(
                F.array(*expected_partition.values())
            )
        )
        .groupBy(
            *expected_partition, truncate_to_hour("event_timestamp").alias("hour_start")
        )
        .agg(F.count("*").alias("moved_rows"))
    )
