"""Inspect table data files (in the ``schemas.DATA_FILES`` schema) and reconcile them with storage.

These operators identify candidates for compaction or deletion without modifying any files.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.fields import sum_columns
from gaugehouse.functions.utc import to_utc_date, timestamp_lit
from gaugehouse.operators.joins import lookup_join, with_group_aggregates
from gaugehouse.operators.ordering import with_running_totals
from gaugehouse.operators.snapshots import ExpiryPolicy, get_expiry_cutoffs

BYTES_PER_MB = 1024 * 1024
ORPHAN_AGE = timedelta(days=3)
_PACKING_BLOCKS = 256


@dataclass(frozen=True)
class CompactionPolicy:
    """A partition is compacted once it has ``min_input_files`` files below ``target_bytes``."""

    target_bytes: int = 134_217_728
    min_input_files: int = 5


def partition_columns(files: DataFrame) -> list[str]:
    """Return the names of the files' partition columns."""
    return files.schema["file_partition"].dataType.names


def live(files: DataFrame) -> DataFrame:
    """Return files not deleted by any snapshot, with their partition values as columns."""
    return files.filter("deleted_snapshot_id IS NULL").select("*", "file_partition.*")


def describe_live_files(files: DataFrame) -> DataFrame:
    """Return each live file's format, record count, size in MB and partition."""
    return live(files).select(
        "file_path",
        "table_name",
        "file_format",
        "record_count",
        (F.col("file_size_in_bytes") / BYTES_PER_MB).alias("size_mb"),
        *partition_columns(files),
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Extend :func:`describe_live_files` with the live file count of each file's partition."""
    return with_group_aggregates(
        describe_live_files(files),
        ["table_name", *partition_columns(files)],
        [F.count("*").alias("partition_files")],
        spread_by=["file_path"],
    )


def partition_totals(files: DataFrame) -> DataFrame:
    """Sum live files, records and bytes per table and partition (0 if all files were deleted)."""
    is_live = F.isnull("deleted_snapshot_id").cast("long")
    return files.groupBy(
        "table_name", *[f"file_partition.{name}" for name in partition_columns(files)]
    ).agg(
        F.sum(is_live).alias("live_files"),
        F.sum(is_live * F.col("record_count")).alias("live_records"),
        F.sum(is_live * F.col("file_size_in_bytes")).alias("live_bytes"),
    )


def summarize_tables(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Return each table's snapshot count, current snapshot and live file totals."""
    current_snapshot = F.max(F.struct("committed_at", "snapshot_id", "operation"))
    snapshot_stats = snapshots.groupBy("table_name").agg(
        F.count("*").alias("snapshot_count"),
        current_snapshot["snapshot_id"].alias("current_snapshot_id"),
        current_snapshot["committed_at"].alias("last_committed_at"),
        current_snapshot["operation"].alias("last_operation"),
    )
    file_stats = (
        partition_totals(files)
        .groupBy("table_name")
        .agg(
            *sum_columns("live_files", "live_records"),
            (F.sum("live_bytes") / BYTES_PER_MB).alias("size_mb"),
            F.count_if(F.col("live_files") > 0).alias("live_partitions"),
        )
    )
    metric_columns = ["snapshot_count", *file_stats.columns[1:]]
    return snapshot_stats.join(file_stats, "table_name", "full").fillna(
        0, metric_columns
    )


def daily_growth(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Return files added, files deleted and end-of-day totals per table and UTC day with changes.

    Changes from commits no longer in ``snapshots`` are treated as preceding the first day,
    except that a file's deletion is never dated before its addition.
    """
    added_id_column = "added_snapshot_id"
    deleted_id_column = "deleted_snapshot_id"
    commit_dates = snapshots.select(
        "table_name", "snapshot_id", to_utc_date("committed_at")
    )
    file_lifecycles = (
        files.withColumn("is_dropped", F.isnotnull(deleted_id_column))
        .withColumn(deleted_id_column, F.coalesce(deleted_id_column, added_id_column))
        .groupBy("table_name", added_id_column, deleted_id_column, "is_dropped")
        .agg(
            F.count("*").alias("files"),
            *sum_columns("record_count", "file_size_in_bytes"),
        )
        .join(
            commit_dates.toDF("table_name", added_id_column, "added_on"),
            ["table_name", added_id_column],
            "left",
        )
        .join(
            commit_dates.toDF("table_name", deleted_id_column, "dropped_on"),
            ["table_name", deleted_id_column],
            "left",
        )
    )
    stack_expr = "stack(2, added_on, 1, greatest(added_on, dropped_on), -1) AS (commit_date, sign)"
    running_window = Window.partitionBy("table_name").orderBy(
        F.asc_nulls_first("commit_date")
    )
    return (
        file_lifecycles.selectExpr("*", stack_expr)
        .filter("sign > 0 OR is_dropped")
        .groupBy("table_name", "commit_date")
        .agg(
            F.expr("sum(if(sign > 0, files, 0))").alias("added_files"),
            F.expr("sum(if(sign < 0, files, 0))").alias("dropped_files"),
            F.expr("sum(sign * record_count)").alias("records"),
            F.expr("sum(sign * file_size_in_bytes)").alias("bytes"),
        )
        .withColumns(
            {
                "live_files": F.sum(F.col("added_files") - F.col("dropped_files")).over(
                    running_window
                ),
                "live_records": F.sum("records").over(running_window),
                "size_mb": F.sum("bytes").over(running_window) / BYTES_PER_MB,
            }
        )
        .filter("commit_date IS NOT NULL")
        .drop("records", "bytes")
    )


def assign_compaction_bins(
    files: DataFrame, policy: CompactionPolicy = CompactionPolicy()
) -> DataFrame:
    """Pack the small files of each fragmented partition into bins of at most the target size.

    File sizes are accumulated per partition in a deterministic hash order, with a bin boundary at
    every multiple of the target. Files between two boundaries share a bin, and a file that crosses
    a boundary gets its own. This uses fewer than twice the optimal number of bins and needs only a
    running total rather than a bin-packing loop over all files in a partition.
    """
    partition_keys = ["table_name", *partition_columns(files)]
    target_bytes = policy.target_bytes
    file_size = F.greatest("file_size_in_bytes", F.lit(0))
    small_files = live(files).filter(F.col("file_size_in_bytes") < target_bytes)
    with_cumulative_size = with_running_totals(
        small_files.select("file_path", *partition_keys, "file_size_in_bytes"),
        partition_keys,
        ["file_path"],
        {"ends_at": file_size},
        block=F.pmod(F.xxhash64("file_path"), F.lit(_PACKING_BLOCKS)),
    )
    boundary_index = F.expr(f"greatest(ends_at - 1, 0) DIV {target_bytes:d}")
    crosses_boundary = F.col("ends_at") - file_size < boundary_index * target_bytes
    binned_files = with_cumulative_size.withColumn(
        "place", 2 * boundary_index - crosses_boundary.cast("int")
    )

    def number_eligible_bins(bins: DataFrame) -> DataFrame:
        partition_window = Window.partitionBy(partition_keys)
        return bins.withColumns(
            {
                "bin_no": F.row_number().over(partition_window.orderBy("place")),
                "small_files": F.sum("bin_files").over(partition_window),
            }
        ).filter(F.col("small_files") >= policy.min_input_files)

    return with_group_aggregates(
        binned_files,
        [*partition_keys, "place"],
        [F.count("*").alias("bin_files")],
        ["file_path"],
        number_eligible_bins,
    ).select("file_path", *partition_keys, "file_size_in_bytes", "bin_no")


def find_expired_files(
    snapshots: DataFrame,
    files: DataFrame,
    as_of: datetime,
    policy: ExpiryPolicy = ExpiryPolicy(),
) -> DataFrame:
    """Return unreachable files: those deleted at or before their table's oldest retained snapshot."""
    commits_through_cutoff = (
        lookup_join(
            snapshots,
            get_expiry_cutoffs(snapshots, as_of, policy),
            ["table_name"],
            ["snapshot_id"],
        )
        .filter("committed_at <= horizon")
        .withColumnsRenamed(
            {"snapshot_id": "deleted_snapshot_id", "committed_at": "dropped_at"}
        )
        .select("table_name", "deleted_snapshot_id", "dropped_at")
    )
    join_keys = ["table_name", "deleted_snapshot_id"]
    return with_group_aggregates(
        files.filter("deleted_snapshot_id IS NOT NULL"),
        join_keys,
        aggregates=[],
        spread_by=["file_path"],
        refine=lambda commits: commits.join(commits_through_cutoff, join_keys),
    ).select(
        "file_path", "table_name", "dropped_at", "record_count", "file_size_in_bytes"
    )


def find_orphans(
    objects: DataFrame,
    files: DataFrame,
    as_of: datetime,
    min_age: timedelta = ORPHAN_AGE,
) -> DataFrame:
    """Return non-hidden objects in a data directory that no table tracks as live or deleted.

    Objects newer than ``min_age`` are excluded because they may belong to an in-progress write.
    """
    path = F.col("path")
    candidates = objects.filter(
        path.contains("/data/")
        & ~F.substring_index(path, "/", -1).rlike(r"\A[_.]")
        & (F.col("modified_at") < timestamp_lit(as_of - min_age))
    )
    tracked = files.select(_normalize_path("file_path"))
    untracked = candidates.select("*", _normalize_path("path")).join(
        tracked, "object", "left_anti"
    )
    return untracked.drop("object")


def find_damaged_files(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Return live files that are ``missing`` from storage or have the ``wrong_size``."""
    metadata_columns = ["record_count", "file_size_in_bytes"]
    problem = F.when(F.isnull("found_bytes"), "missing").otherwise("wrong_size")
    return (
        live(files)
        .select("*", _normalize_path("file_path"))
        .join(objects.select(_normalize_path("path"), "size_bytes"), "object", "left")
        .groupBy("object", "file_path", "table_name", *metadata_columns)
        .agg(
            F.max("size_bytes").alias("found_bytes"),
            F.expr("bool_or(size_bytes <=> file_size_in_bytes)").alias("is_intact"),
        )
        .filter("NOT is_intact")
        .select(
            "file_path",
            "table_name",
            problem.alias("problem"),
            *metadata_columns,
            "found_bytes",
        )
    )


def _normalize_path(path_column: str) -> Column:
    """Normalize the s3a and s3n schemes to s3 for comparison, as all refer to the same store."""
    return F.regexp_replace(path_column, r"\As3[an]://", "s3://").alias("object")
