"""Delete events that are older than the retention period."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.utc import to_utc_date, timestamp_lit
from gaugehouse.sources import swaps
from gaugehouse.sources.scratch import Scratch
from gaugehouse.sources.tables import CatalogTable

RETENTION = timedelta(days=7)


def apply_retention(
    table: CatalogTable, as_of: datetime, retention: timedelta = RETENTION
) -> int:
    """Delete events older than ``retention`` and return the number deleted.

    Age is based on event time, falling back to ingestion time. Partition columns can be wrong, so
    they do not determine expiry. Only partitions containing expired rows are rewritten, and Parquet
    statistics let the scan skip nearly all others.
    """
    cutoff = timestamp_lit(as_of - retention)
    event_time = F.col("event_timestamp")
    ingested_at = F.col("ingested_at")
    is_expired = (event_time < cutoff) | (event_time.isNull() & (ingested_at < cutoff))
    is_retained = (event_time >= cutoff) | (
        event_time.isNull() & ((ingested_at >= cutoff) | ingested_at.isNull())
    )

    swaps.recover_pending_swaps(table)
    partition = swaps.partition_name(table)
    deleted_count = 0
    with Scratch(table.spark) as scratch:
        expired_counts = scratch.store(
            table.read().filter(is_expired).groupBy(partition).count()
        )
        for batch in swaps.iter_batches(expired_counts):
            existing_df = table.read(partition.isin([row.partition for row in batch]))
            swaps.replace_files(
                table,
                existing_df,
                table.layout.arrange(existing_df.filter(is_retained)),
                "delete",
            )
            deleted_count += sum(row["count"] for row in batch)
    return deleted_count


def count_by_retention_date(events: DataFrame, count_column: str) -> DataFrame:
    """Count events into ``count_column`` by UTC date of event time, or ingestion time if null."""
    retention_time = F.coalesce("event_timestamp", "ingested_at")
    return events.groupBy(to_utc_date(retention_time).alias("event_date")).agg(
        F.count("*").alias(count_column)
    )
