"""Queries over the snapshot log, data file metadata and storage listing of all tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import reports, schemas
from gaugehouse.functions.utc import DAY
from gaugehouse.operators import files, snapshots
from gaugehouse.operators.lineage import SnapshotLineage
from gaugehouse.operators.snapshots import ExpiryPolicy
from gaugehouse.plans.common import AS_OF, scratch_path
from gaugehouse.sources.datasets import load, load_if_present
from gaugehouse.sources.scratch import save


def expire_snapshots(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    policy: ExpiryPolicy = ExpiryPolicy(),
) -> DataFrame:
    """Flag expired snapshots, and write the log of retained snapshots."""
    flagged = snapshots.with_expiry(
        load(spark, folder, "table_snapshots"), as_of, policy
    )
    retained = flagged.filter("NOT expired").select(schemas.SNAPSHOTS.names)
    save(retained, scratch_path(spark, "retained_snapshots"))
    return flagged.select(
        "snapshot_id", "table_name", "committed_at", "recency", "expired"
    )


def expire_data_files(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    policy: ExpiryPolicy = ExpiryPolicy(),
) -> DataFrame:
    """Write and return the list of data files that can be deleted after snapshot expiry."""
    commits = load(spark, folder, "table_snapshots")
    data_files = load(spark, folder, "data_files")
    expired_files = files.find_expired_files(commits, data_files, as_of, policy)
    return save(expired_files, scratch_path(spark, "files_to_delete"))


def find_orphan_files(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    min_age: timedelta = files.ORPHAN_AGE,
) -> DataFrame:
    """Write and return the list of untracked files that are old enough to delete."""
    storage_objects = load(spark, folder, "storage_objects")
    data_files = load(spark, folder, "data_files")
    orphan_files = files.find_orphans(storage_objects, data_files, as_of, min_age)
    return save(orphan_files, scratch_path(spark, "files_to_delete"))


def missing_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find live data files that are missing from storage or have a size mismatch."""
    return files.find_damaged_files(
        load(spark, folder, "data_files"), load(spark, folder, "storage_objects")
    )


def table_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table state report, and return one summary row per table."""
    report = reports.build_table_state_report(
        load(spark, folder, "table_snapshots"),
        load(spark, folder, "data_files"),
        load_if_present(spark, folder, "dead_letters"),
        scratch_path(spark, "state"),
    )
    return report["tables"].drop("has_dead_letter_table")


def table_growth_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily change in each table's file count, record count and size."""
    commits = load(spark, folder, "table_snapshots")
    data_files = load(spark, folder, "data_files")
    return files.daily_growth(commits, data_files)


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 latest commits of each table."""
    return snapshots.history(load(spark, folder, "table_snapshots"))


def snapshot_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's root and depth, and whether it was rolled back."""
    return SnapshotLineage(load(spark, folder, "table_snapshots")).lineage()


def read_table_as_of_snapshot(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF - 4 * DAY
) -> DataFrame:
    """List each table's files at ``as_of`` and at its latest rolled-back snapshot."""
    lineage = SnapshotLineage(load(spark, folder, "table_snapshots"))
    as_of_snapshots = lineage.newest_at(as_of).withColumn("reading", F.lit("as_of"))
    rolled_back = lineage.newest_rolled_back().withColumn(
        "reading", F.lit("rolled_back")
    )
    return lineage.files_at(
        as_of_snapshots.unionByName(rolled_back), load(spark, folder, "data_files")
    )


def data_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List each live data file with the file count of its partition."""
    return files.build_file_inventory(load(spark, folder, "data_files"))


def plan_compaction_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Group small files into bins, each to be compacted into one file."""
    return files.assign_compaction_bins(load(spark, folder, "data_files"))


def commit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the event table's commit history from its ingestion timestamps."""
    return snapshots.reconstruct_commit_history(load(spark, folder, "telemetry_events"))
