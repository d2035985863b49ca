"""Entry points for the table maintenance jobs. Each works on a copy of the exported events."""

from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import schemas
from gaugehouse.functions import fields
from gaugehouse.functions.utc import DAY, truncate_to_hour, timestamp_lit
from gaugehouse.maintenance import (
    evolution,
    housekeeping,
    inspection,
    loads,
    retention,
    rewrites,
)
from gaugehouse.operators import messages, quality
from gaugehouse.operators.joins import null_safe_join
from gaugehouse.plans.common import (
    AS_OF,
    create_consumer,
    once,
    count_rows_per_hour,
    scratch_path,
    create_scratch_warehouse,
)
from gaugehouse.schemas import HOUR_COLUMNS, POSITION_COLUMNS
from gaugehouse.session import run_concurrently
from gaugehouse.sources.datasets import load, open_topic
from gaugehouse.sources.history import open_table
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.tables import Table
from gaugehouse.sources.topics import FolderTopic
from gaugehouse.sources.warehouse import (
    DEAD_LETTER_LAYOUT,
    EVENT_LAYOUT,
    EVENT_TABLE,
    FLAT_DEAD_LETTER_TABLE,
    FLAT_EVENT_TABLE,
)
from gaugehouse.streaming.routing import start_flat_consumer


def create_and_describe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load the event table, repeat the idempotent create, and describe the table."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.table("events", EVENT_LAYOUT).append(
        load(spark, folder, "telemetry_events")
    )
    return evolution.describe_with_non_null_counts(
        warehouse.table("events", EVENT_LAYOUT)
    ).drop("comment")


def evolve_add_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add the upgrade columns to a loaded table, append new-schema rows, and read all rows back."""
    table = create_scratch_warehouse(spark).table("events", EVENT_LAYOUT)
    table.append(load(spark, folder, "telemetry_events"))
    evolution.add_columns(table, schemas.UPGRADE_FIELDS)
    table.append(load(spark, folder, "evolved_events"))
    return table.read().select("event_id", "timestamp", *schemas.UPGRADE_FIELDS.names)


def evolve_merge_on_write(
    spark: SparkSession, folder: str, upgraded_at: datetime = AS_OF - 4 * DAY
) -> DataFrame:
    """Append old-, new-, then old-schema batches with schema merging, and count the result."""
    events = load(spark, folder, "telemetry_events")
    is_pre_upgrade = F.col("ingested_at") < timestamp_lit(upgraded_at)
    batches = (
        events.filter(is_pre_upgrade),
        load(spark, folder, "evolved_events"),
        events.filter(~is_pre_upgrade),
    )
    table = create_scratch_warehouse(spark).table("events", EVENT_LAYOUT)
    for batch in batches:
        evolution.append_merging_schema(table, batch)
    merged = table.read()
    return merged.groupBy("app_id", "model_version").agg(
        F.count("*").alias("row_count"),
        F.count("gpu_utilization_pct").alias("gpu_readings"),
        F.lit(len(merged.columns)).alias("column_count"),
    )


def evolve_partition_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Repartition events by date and provider; count rows and source partitions per partition."""
    events = load(spark, folder, "telemetry_events")
    table = rewrites.partition_by_date_and_provider(
        events, scratch_path(spark, "events")
    )
    return (
        table.read()
        .groupBy("event_date", fields.PROVIDER, *HOUR_COLUMNS)
        .count()
        .groupBy("event_date", "provider")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("old_partitions"))
    )


def apply_retention(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    retention_period: timedelta = retention.RETENTION,
) -> DataFrame:
    """Delete events past the retention period, and report before and after row counts per date."""
    table = create_scratch_warehouse(spark).table("events", EVENT_LAYOUT)
    table.append(load(spark, folder, "telemetry_events"))
    counts_before = materialize(
        retention.count_by_retention_date(table.read(), "rows_before")
    )
    retention.apply_retention(table, as_of, retention_period)
    counts_after = retention.count_by_retention_date(table.read(), "rows_after")
    return (
        null_safe_join(counts_before, counts_after, ["event_date"], "left")
        .fillna(0, "rows_after")
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
    )


def dedupe_stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the events deduplicated by id, and return the retained rows."""
    events = load(spark, folder, "telemetry_events")
    table = rewrites.deduplicate(events, scratch_path(spark, "events"))
    return table.read().select("event_id", *quality.DEDUP_ORDER, "copies")


def repair_partition_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the events into their UTC hour partitions, and count the rows that were misplaced."""
    events = load(spark, folder, "telemetry_events")
    rewrites.repair_partitions(events, scratch_path(spark, "events"))
    return quality.count_misplaced_rows(events)


def backfill_day_partitions(
    spark: SparkSession, folder: str, day: date = AS_OF.date()
) -> DataFrame:
    """Overwrite one day of the event table from the raw topic, and return hourly row counts."""
    table = create_scratch_warehouse(spark).table("events", EVENT_LAYOUT)
    table.append(
        messages.with_utc_partition_columns(load(spark, folder, "telemetry_events"))
    )
    loads.backfill_day(load(spark, folder, "telemetry_messages"), table, day)
    return count_rows_per_hour(table.read())


def merge_new_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the topic into the event table by id.

    Return each message's outcome and the number of stored rows with its id.
    """
    table = _copy_events_table(spark, folder)
    dead_letter_table = create_scratch_warehouse(spark).folder(
        "dead_letters", DEAD_LETTER_LAYOUT
    )
    outcomes = loads.merge_new_events(
        load(spark, folder, "telemetry_messages"), table, dead_letter_table
    )
    outcomes_with_counts = quality.with_stored_copies(
        outcomes, table.read(), POSITION_COLUMNS
    )
    return outcomes_with_counts.withColumnRenamed("stored_copies", "rows_in_table")


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the dead letters, append the recovered events, and return each replay status."""
    dead_letters = load(spark, folder, "dead_letters")
    table = _copy_events_table(spark, folder)
    return loads.replay_dead_letters(
        dead_letters, table, scratch_path(spark, "replay_status")
    )


def migrate_flat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write both feeds to one table, and return the events found only in the flat feed.

    The temp view ``flat_events`` exposes the table in the four-column schema for legacy readers.
    """
    table = create_scratch_warehouse(spark).folder("events", loads.UNIFIED_LAYOUT)
    nested_messages = load(spark, folder, "telemetry_messages")
    flat_messages = load(spark, folder, "service_messages")
    loads.unify_feeds(nested_messages, flat_messages, table)
    unified = table.read()
    messages.to_flat_view(unified).createOrReplaceTempView("flat_events")
    return unified.filter("feed = 'flat'").select(
        *POSITION_COLUMNS, "event_id", "app_id", fields.LATENCY, "event_timestamp"
    )


def maintain_catalog_tables(
    spark: SparkSession, folder: str, num_batches: int = 5
) -> DataFrame:
    """Stream both topics into catalog tables and run maintenance on each by name.

    Return hourly row and file counts before and after maintenance.
    """
    nested_topic, flat_topic = (
        FolderTopic(spark, scratch_path(spark, "topic")) for _ in range(2)
    )
    consumer = create_consumer(spark, nested_topic)
    schedule = once(spark)
    for batch_index in range(num_batches):
        is_in_batch = F.pmod("msg_offset", F.lit(num_batches)) == batch_index
        nested_topic.append(
            load(spark, folder, "telemetry_messages").filter(is_in_batch)
        )
        flat_topic.append(load(spark, folder, "service_messages").filter(is_in_batch))
        events_query = consumer.start_events()
        flat_job = start_flat_consumer(
            flat_topic.stream(), consumer.warehouse, schedule
        )
        run_concurrently(spark, events_query.awaitTermination, flat_job.finish)

    def maintain_and_compare(output_name: str, event_time: Column) -> DataFrame:
        table_name = consumer.warehouse.full_name(output_name)

        def count_rows_and_files(phase: str) -> DataFrame:
            by_hour = spark.table(table_name).groupBy(
                truncate_to_hour(event_time).alias("hour_start")
            )
            file_count = F.count_if(F.col("_metadata.row_index") == 0).alias(
                f"files_{phase}"
            )
            return materialize(
                by_hour.agg(F.count("*").alias(f"rows_{phase}"), file_count)
            )

        counts_before = count_rows_and_files("before")
        housekeeping.maintain(open_table(spark, table_name), AS_OF)
        return null_safe_join(
            counts_before, count_rows_and_files("after"), ["hour_start"], "left"
        ).select(
            F.lit(output_name).alias("output_name"),
            "hour_start",
            *[
                f"{metric}_{phase}"
                for metric in ("rows", "files")
                for phase in ("before", "after")
            ],
        )

    event_time_columns = {
        EVENT_TABLE: F.col("event_timestamp"),
        FLAT_EVENT_TABLE: F.col("timestamp"),
        FLAT_DEAD_LETTER_TABLE: F.lit(None).cast("timestamp"),
    }
    results = run_concurrently(
        spark,
        *[partial(maintain_and_compare, *args) for args in event_time_columns.items()],
    )
    return reduce(DataFrame.union, results)


def inspect_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Inspect the outputs after the main consumer runs, and again after the flat consumer runs."""
    consumer = create_consumer(spark, open_topic(spark, folder, "telemetry_messages"))

    def build_report(report_no: int) -> DataFrame:
        outputs = inspection.inspect_outputs(
            consumer.warehouse, scratch_path(spark, "report")
        )["outputs"]
        return outputs.select(F.lit(report_no).alias("report_no"), "*")

    consumer.run()
    first_report = build_report(1)
    flat_stream = open_topic(spark, folder, "service_messages").stream()
    start_flat_consumer(flat_stream, consumer.warehouse, once(spark)).finish()
    return first_report.union(build_report(2))


def _copy_events_table(spark: SparkSession, folder: str) -> Table:
    table = create_scratch_warehouse(spark).folder("events", EVENT_LAYOUT)
    table.append(load(spark, folder, "telemetry_events"))
    return table
