"""Rewrite an entire event table to a new location, leaving the source unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.utc import to_utc_date
from gaugehouse.operators.messages import with_utc_partition_columns
from gaugehouse.operators.quality import deduplicate_by_event_id
from gaugehouse.schemas import HOUR_COLUMNS
from gaugehouse.session import run_concurrently
from gaugehouse.sources.swaps import validate_row_count
from gaugehouse.sources.tables import FolderTable, Layout


def deduplicate(events: DataFrame, path: str) -> FolderTable:
    """Write one row per event id, with the id's original row count in a ``copies`` column."""
    return _write_table(deduplicate_by_event_id(events), path, HOUR_COLUMNS)


def repair_partitions(events: DataFrame, path: str) -> FolderTable:
    """Write each event to the partition for the UTC hour of its event time."""
    return _verify_row_count(
        _write_table(with_utc_partition_columns(events), path, HOUR_COLUMNS), events
    )


def partition_by_date_and_provider(events: DataFrame, path: str) -> FolderTable:
    """Write the events partitioned by ``event_date`` and ``provider_key``, all values unchanged."""
    partition_columns = {
        "event_date": to_utc_date("event_timestamp"),
        "provider_key": to_partition_key(F.col(fields.PROVIDER)),
    }
    return _verify_row_count(
        _write_table(
            events.withColumns(partition_columns), path, tuple(partition_columns)
        ),
        events,
    )


def to_partition_key(text: Column) -> Column:
    """Encode ``text`` as a short, portable partition value. Names already safe are unchanged.

    An empty partition value would read back as null, and long, non-ASCII or differently cased names
    fail or collide on some file systems. For partition pruning, filter on the key of a literal.
    """
    slug = F.regexp_replace(F.left(text, F.lit(24)), "[^A-Za-z0-9]+", "-")
    hashed_key = F.concat(slug, F.lit("~"), F.left(F.sha2(text, 256), F.lit(16)))
    return F.when(text.rlike(r"\A[a-z][a-z0-9-]{0,39}\z"), text).otherwise(hashed_key)


def _write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...]
) -> FolderTable:
    table = FolderTable(df.sparkSession, path, Layout(df.schema, partition_by))
    if table.exists():
        raise FileExistsError(f"{path} exists; a rewrite needs a new location")
    table.append(df)
    return table


def _verify_row_count(table: FolderTable, source_df: DataFrame) -> FolderTable:
    validate_row_count(
        *run_concurrently(table.spark, source_df.count, table.read().count)
    )
    return table
