"""Table commit history and snapshot expiry. Snapshot inputs follow ``schemas.SNAPSHOTS``."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.utc import HOUR, timestamp_lit, period_index
from gaugehouse.operators.ordering import top_n_per_group, with_running_totals
from gaugehouse.schemas import HOUR_COLUMNS


@dataclass(frozen=True)
class ExpiryPolicy:
    """Snapshots older than ``max_age`` expire, except the latest ``retain_last`` of each table."""

    max_age: timedelta = timedelta(days=7)
    retain_last: int = 5

    def __post_init__(self) -> None:
        if self.retain_last < 1:
            raise ValueError("a table must retain at least its current snapshot")


def newest_first() -> list[Column]:
    """Return the sort keys that order a table's snapshots from newest to oldest."""
    return [F.desc("committed_at"), F.desc("snapshot_id")]


def newest(snapshots: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` snapshots per table, ranked from 1 in ``recency``."""
    return top_n_per_group(snapshots, ["table_name"], newest_first(), limit, "recency")


def history(snapshots: DataFrame, limit: int = 20) -> DataFrame:
    """Return each table's latest commits with their added file and total record counts."""
    return newest(snapshots, limit).select(
        "table_name",
        "recency",
        "snapshot_id",
        "committed_at",
        "operation",
        _summary_count("added-data-files").alias("added_files"),
        _summary_count("total-records").alias("total_records"),
    )


def with_expiry(
    snapshots: DataFrame, as_of: datetime, policy: ExpiryPolicy = ExpiryPolicy()
) -> DataFrame:
    """Add each snapshot's ``recency`` rank within its table and an ``expired`` flag."""
    ranked = with_running_totals(
        snapshots, ["table_name"], newest_first(), {"recency": F.lit(1)}
    )
    exceeds_max_age = F.col("committed_at") < timestamp_lit(as_of - policy.max_age)
    return ranked.withColumn(
        "expired", exceeds_max_age & (F.col("recency") > policy.retain_last)
    )


def get_expiry_cutoffs(
    snapshots: DataFrame, as_of: datetime, policy: ExpiryPolicy = ExpiryPolicy()
) -> DataFrame:
    """Return the commit time of each table's oldest retained snapshot."""
    within_max_age = snapshots.filter(
        F.col("committed_at") >= timestamp_lit(as_of - policy.max_age)
    )
    return (
        within_max_age.unionByName(
            newest(snapshots, policy.retain_last).drop("recency")
        )
        .groupBy("table_name")
        .agg(F.min("committed_at").alias("horizon"))
    )


def reconstruct_commit_history(events: DataFrame) -> DataFrame:
    """Rebuild an event table's commit history, treating each ``ingested_at`` as one micro-batch."""
    commits = (
        events.groupBy(F.col("ingested_at").alias("committed_at"), *HOUR_COLUMNS)
        .count()
        .groupBy("committed_at")
        .agg(
            F.sum("count").alias("added_records"),
            F.count("*").alias("partitions_touched"),
        )
    )
    return with_running_totals(
        commits,
        [],
        ["committed_at"],
        {"commit_no": F.lit(1), "total_records": F.col("added_records")},
        block=period_index("committed_at", HOUR),
    ).select(
        "committed_at",
        "commit_no",
        "added_records",
        "partitions_touched",
        "total_records",
    )


def _summary_count(key: str) -> Column:
    raw_value = F.trim(F.try_element_at("summary", F.lit(key)))
    return F.when(raw_value.rlike(r"\A[+-]?\d+\z"), raw_value.try_cast("long"))
