"""A catalog table that also maintains a Parquet commit log of its data file changes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse import schemas
from gaugehouse.operators.joins import broadcast_if_small
from gaugehouse.sources import swaps
from gaugehouse.sources.storage import (
    Location,
    list_objects,
    parse_partition_values,
    read_files,
    normalize_scan_path,
)
from gaugehouse.sources.tables import CatalogTable

_HISTORY_DIR = "_history"


def open_table(spark: SparkSession, name: str) -> CatalogTable:
    """Open a catalog table by name, as a ``VersionedTable`` if it has a commit log."""
    table = CatalogTable(spark, name)
    return (
        VersionedTable(spark, name)
        if (table.location / _HISTORY_DIR).exists()
        else table
    )


def enable_history(table: CatalogTable) -> None:
    """Initialize the commit log for a table that is still empty."""
    (table.location / f"{_HISTORY_DIR}/{0:08d}").make_folder()


class VersionedTable(CatalogTable):
    """A table whose commit log provides snapshots and distinguishes data files from orphan files.

    All writes must therefore go through this class. Each write appends its changes to the log,
    and snapshot expiration rewrites the log under the next version number.
    """

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the files tracked in the commit log, excluding orphan files."""
        df = super().read(partition_filter)
        stored_files = list_objects(self.spark, self.location.path)
        orphan_files = (
            stored_files.select(swaps.relative_path(self, "path").alias("path"))
            .join(self._record(swaps.PENDING), "path", "left_anti")
            .toDF("_stray")
        )
        is_orphan = swaps.relative_path(self, normalize_scan_path()) == F.col("_stray")
        return df.join(broadcast_if_small(orphan_files), is_orphan, "left_anti")

    def append(self, df: DataFrame, at: datetime | None = None) -> None:
        """Append rows in a single commit with timestamp ``at`` (default: now)."""
        swaps.replace_files(self, None, self.layout.arrange(df), "append", at=at)

    def append_missing(self, df: DataFrame) -> None:
        swaps.recover_pending_swaps(self)
        super().append_missing(df)

    def change_lists(self) -> Location:
        history_dir = self.location / _HISTORY_DIR
        return history_dir / history_dir.names()[-1]

    def snapshots(self) -> DataFrame:
        sign = F.col("sign")
        record_count = F.zeroifnull("record_count")
        commit_window = Window.orderBy("committed_at", "snapshot_id")
        metrics = {
            "added-data-files": F.count_if(sign > 0),
            "added-records": F.sum(record_count * (sign > 0).cast("int")),
            "deleted-data-files": F.count_if(sign < 0),
            "deleted-records": F.sum(record_count * (sign < 0).cast("int")),
            "total-records": F.sum(F.sum(sign * record_count)).over(commit_window),
        }
        values = F.array(*metrics.values()).cast("array<string>")
        commits = self._record().groupBy("snapshot_id", "committed_at", "operation")
        snapshots_df = commits.agg(
            F.lag("snapshot_id").over(commit_window).alias("parent_id"),
            F.lit(self.name).alias("table_name"),
            F.map_from_arrays(F.lit(list(metrics)), values).alias("summary"),
            F.bool_or(sign == 0).alias("is_retained"),
        )
        return snapshots_df.filter("is_retained").select(schemas.SNAPSHOTS.names)

    def needed_files(self) -> DataFrame:
        """Return the relative ``path`` of every file referenced by a retained snapshot."""
        current_path = F.when(F.col("sign") > 0, F.col("path")).otherwise(
            F.col("hidden_path")
        )
        return self._record().filter("sign != 0").select(current_path.alias("path"))

    def forget_before(self, cutoff: Column) -> DataFrame:
        """Expire commits before ``cutoff`` and return the ``path`` of each now unreferenced file."""
        commit_log = self._record()
        current_log_dir = self.change_lists()
        expired_files = commit_log.filter(
            (F.col("sign") < 0) & (F.col("committed_at") <= cutoff)
        )
        is_expired = (F.col("sign") == 0) & (F.col("committed_at") < cutoff)
        retained_log = commit_log.filter(~is_expired).join(
            expired_files.select("path"), "path", "left_anti"
        )
        next_log_dir = (
            self.location / f"{_HISTORY_DIR}/{int(current_log_dir.name) + 1:08d}"
        )
        next_log_dir.publish(retained_log.hint("rebalance"))
        data_paths = expired_files.select(
            F.concat(F.lit(f"{self.location.path}/"), "hidden_path").alias("path")
        )
        return data_paths.union(
            list_objects(self.spark, current_log_dir.path).select("path")
        )

    def _listed_files(self) -> DataFrame:
        """List the tracked files that exist in storage, with row counts recorded at write time."""
        if (self.location / swaps.PENDING).names():
            # Only a scan can determine how much of a pending commit is already visible.
            return super()._listed_files()
        partition_fields = [
            self.layout.schema[name] for name in self.layout.partition_by
        ]
        added_files = self._record().filter("sign > 0")
        tracked_files = added_files.select(
            F.concat(F.lit(f"{self.location.path}/"), "path").alias("file_path"),
            parse_partition_values("path", partition_fields).alias("file_partition"),
            "record_count",
        )
        stored_files = list_objects(self.spark, self.location.path).selectExpr(
            "path AS file_path", "size_bytes AS file_size_in_bytes"
        )
        return tracked_files.join(stored_files, "file_path")

    def _record(self, *extra_dirs: str) -> DataFrame:
        extra_locations = (self.location / name for name in extra_dirs)
        log_paths = [
            self.change_lists().path,
            *(f"{loc.path}/*" for loc in extra_locations if loc.names()),
        ]
        return read_files(
            self.spark,
            log_paths,
            "parquet",
            swaps.CHANGE_LOG_SCHEMA,
            recursiveFileLookup=True,
        )
