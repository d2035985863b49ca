"""Snapshot ancestry traversal for parent chains of any length."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.utc import timestamp_lit
from gaugehouse.operators.joins import (
    lookup_join,
    with_shuffle_hint,
    with_group_aggregates,
)
from gaugehouse.operators.snapshots import newest
from gaugehouse.sources.scratch import materialize

# Each pass multiplies the jump distance by this factor, so a million commits take ten passes.
JUMP_FACTOR = 4


class SnapshotLineage:
    """Snapshot ancestry graph. Only links to an earlier snapshot of the same table are followed.

    Roots and depths are computed by pointer jumping: each snapshot tracks its ancestor at the
    current distance in ``jump`` and merges in that ancestor's state. Each pass records the visited
    snapshots in ``landings``. Combining the passes yields every ancestor exactly once, since each
    pass contributes one base-``JUMP_FACTOR`` digit of the distance.

    Every pass joins tables as large as the snapshot log, so they are never broadcast.
    """

    def __init__(self, snapshots: DataFrame):
        self.nodes = snapshots.select(
            "snapshot_id", "parent_id", "table_name", "committed_at"
        )
        self._state = materialize(_get_parent_links(self.nodes))
        self._passes = []
        while not self._state.filter("jump IS NOT NULL").isEmpty():
            self._state = materialize(_jump_pointers(self._state))
            self._passes.append(self._state.select("snapshot_id", "landings"))

    def histories(self, snapshots: DataFrame) -> DataFrame:
        """Expand each input row into one row for its own ``snapshot_id`` and one per ancestor."""
        for jump_table in reversed(self._passes):
            joined = snapshots.join(with_shuffle_hint(jump_table), "snapshot_id")
            snapshots = joined.withColumn("snapshot_id", F.explode("landings")).drop(
                "landings"
            )
        return snapshots

    def lineage(self) -> DataFrame:
        """Return each snapshot's root, depth and whether it is in its table's current history."""
        current_snapshots = newest(self.nodes, 1).select(
            "snapshot_id", F.lit(True).alias("is_marked")
        )
        return self._state.join(
            with_shuffle_hint(self.histories(current_snapshots)), "snapshot_id", "left"
        ).select(
            "snapshot_id",
            "table_name",
            "root_id",
            "depth",
            F.isnotnull("is_marked").alias("in_current_history"),
        )

    def newest_at(self, as_of: datetime) -> DataFrame:
        """Return each table's latest snapshot committed at or before ``as_of``."""
        return newest(
            self.nodes.filter(F.col("committed_at") <= timestamp_lit(as_of)), 1
        )

    def newest_rolled_back(self) -> DataFrame:
        """Return each table's latest snapshot that is not in its current snapshot's history."""
        current_history = self.histories(newest(self.nodes, 1).select("snapshot_id"))
        return newest(
            self.nodes.join(
                with_shuffle_hint(current_history), "snapshot_id", "left_anti"
            ),
            1,
        )

    def files_at(self, targets: DataFrame, files: DataFrame) -> DataFrame:
        """List live files and total records per ``table_name``, ``reading`` and ``snapshot_id``.

        A file is live if it was added, and not deleted, within the snapshot's history.
        An id that matches no snapshot of the table is treated as expired and part of every history.
        """
        keys = ["table_name", "reading"]
        targets = materialize(targets.select(*keys, "snapshot_id"))
        non_ancestors = materialize(
            lookup_join(
                self.nodes, targets.select(keys), ["table_name"], ["snapshot_id"]
            )
            .join(
                with_shuffle_hint(self.histories(targets)), targets.columns, "left_anti"
            )
            .select(*targets.columns, F.lit(True).alias("is_unseen"))
        )

        def get_non_ancestors(id_column: str) -> DataFrame:
            return with_shuffle_hint(
                non_ancestors.withColumnRenamed("snapshot_id", id_column)
            )

        added_column = "added_snapshot_id"
        deleted_column = "dropped_by"
        live_files = (
            lookup_join(files, targets, ["table_name"], ["file_path"])
            .withColumn(deleted_column, F.coalesce("deleted_snapshot_id", added_column))
            .join(get_non_ancestors(added_column), [*keys, added_column], "left_anti")
            .join(get_non_ancestors(deleted_column), [*keys, deleted_column], "left")
            .filter("deleted_snapshot_id IS NULL OR is_unseen")
            .select(*targets.columns, "file_path", "record_count", "file_size_in_bytes")
        )
        total_records = F.sum("record_count").alias("total_records")
        return with_group_aggregates(
            with_shuffle_hint(materialize(live_files)),
            keys,
            [total_records],
            ["file_path"],
        )


def get_files_as_of(
    snapshots: DataFrame, files: DataFrame, table: str, at: int | datetime
) -> DataFrame:
    """List a table's live files at a snapshot id or timestamp. Raise if no snapshot matches."""
    lineage = SnapshotLineage(snapshots.filter(F.col("table_name") == table))
    if isinstance(at, datetime):
        target = lineage.newest_at(at)
    else:
        target = lineage.nodes.filter(F.col("snapshot_id") == at)
    if target.isEmpty():
        raise ValueError(f"{table} has no snapshot at {at}")
    table_files = files.filter(F.col("table_name") == table)
    return lineage.files_at(target.withColumn("reading", F.lit("")), table_files).drop(
        "reading"
    )


def _get_parent_links(nodes: DataFrame) -> DataFrame:
    # Rows without a parent use their own id as the join key to avoid skew from null keys.
    is_parent = F.expr(
        """parent.snapshot_id = coalesce(child.parent_id, child.snapshot_id)
        AND parent.table_name = child.table_name AND parent.committed_at < child.committed_at"""
    )
    return (
        nodes.alias("child")
        .join(with_shuffle_hint(nodes.alias("parent")), is_parent, "left")
        .selectExpr(
            "child.snapshot_id",
            "child.table_name",
            "coalesce(parent.snapshot_id, child.snapshot_id) AS root_id",
            "bigint(parent.snapshot_id IS NOT NULL) AS depth",
            "parent.snapshot_id AS jump",
        )
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Run one pass. ``root_id`` is the farthest ancestor found so far, at distance ``depth``.

    Both sides of each join are plain shuffles, so adaptive query execution can split the skewed
    partition when many snapshots point to the same ancestor.
    """
    ancestor_state = state.selectExpr(
        "snapshot_id AS landing",
        "root_id AS far_root",
        "depth AS far_depth",
        "jump AS far_jump",
    )
    next_state = state.withColumn("landings", F.array("snapshot_id"))
    join_condition = F.expr("landing = coalesce(jump, snapshot_id)")
    for _ in range(JUMP_FACTOR - 1):
        next_state = next_state.join(
            with_shuffle_hint(ancestor_state), join_condition
        ).selectExpr(
            "snapshot_id",
            "table_name",
            "if(jump IS NULL, root_id, far_root) AS root_id",
            "if(jump IS NULL, depth, depth + far_depth) AS depth",
            "if(jump IS NULL, NULL, far_jump) AS jump",
            "if(jump IS NULL, landings, array_append(landings, jump)) AS landings",
        )
    return next_state
