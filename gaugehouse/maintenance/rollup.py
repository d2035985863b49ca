"""Maintain the hourly rollup that the dashboard can query instead of raw events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse import schemas
from gaugehouse.functions.fields import sum_columns
from gaugehouse.functions.utc import (
    EPOCH,
    to_utc_date,
    to_utc,
    timestamp_lit,
    to_micros,
)
from gaugehouse.operators.usage import ROLLUP_KEYS, hourly_rollup
from gaugehouse.sources import swaps
from gaugehouse.sources.scratch import Scratch
from gaugehouse.sources.tables import CatalogTable, Layout, create_empty_df
from gaugehouse.sources.warehouse import Warehouse


def get_or_create_rollup_table(
    warehouse: Warehouse, name: str = "hourly_rollup"
) -> CatalogTable:
    """Return the date-partitioned rollup table, creating it if it does not exist."""
    schema = _hourly_rollup_with_date(
        create_empty_df(warehouse.spark, schemas.EVENTS)
    ).schema
    return warehouse.without_history().table(name, Layout(schema, ("event_date",)))


def merge_period(
    rollup: CatalogTable,
    events: DataFrame,
    since: datetime = datetime.min,
    until: datetime = datetime.max,
) -> None:
    """Merge events ingested in ``[since, until)`` into the rollup, including late-arriving events.

    Only the affected date partitions are rewritten. Periods can be merged in any order. Merging the
    same period again is a no-op; any other overlap with a merged period raises ``ValueError``.
    """
    swaps.recover_pending_swaps(rollup)
    start, end = (to_micros(to_utc(timestamp) - EPOCH) for timestamp in (since, until))
    period_id = f"period_{start}_{end}"
    merged_periods = rollup.change_lists().names("period_*")
    if period_id in merged_periods:
        return
    for _, other_start, other_end in (name.split("_") for name in merged_periods):
        if start < int(other_end) and int(other_start) < end:
            raise ValueError(
                f"the period from {since} to {until} overlaps one that was merged"
            )

    ingested_at = F.col("ingested_at")
    group_keys = [*ROLLUP_KEYS, "event_date"]
    new_events = events.filter(
        (ingested_at >= timestamp_lit(since)) & (ingested_at < timestamp_lit(until))
    )
    with Scratch(rollup.spark) as scratch:
        incremental_df = scratch.store(_hourly_rollup_with_date(new_events))
        existing_df = rollup.read(rollup.partitions_of(incremental_df))
        aggregations = sum_columns(*incremental_df.drop(*group_keys).columns)
        merged_df = (
            existing_df.unionByName(incremental_df)
            .groupBy(group_keys)
            .agg(*aggregations)
        )
        swaps.replace_files(
            rollup,
            existing_df,
            rollup.layout.arrange(merged_df),
            "overwrite",
            swap_id=period_id,
        )


def _hourly_rollup_with_date(events: DataFrame) -> DataFrame:
    return hourly_rollup(events).withColumn("event_date", to_utc_date("hour_start"))
