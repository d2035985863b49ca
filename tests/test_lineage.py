"""Test that time travel does not broadcast a table's snapshot log or file list."""

import re

from gaugehouse.operators import lineage
from gaugehouse.sources.scratch import materialize


def test_time_travel_broadcasts_only_requested_snapshots(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    snapshots_df = spark.range(6).selectExpr(
        "id AS snapshot_id",
        "if(id = 5, 2, id - 1) AS parent_id",
        "concat('calls_', id div 6) AS table_name",
        "timestamp_seconds(id) AS committed_at",
    )
    files_df = snapshots_df.selectExpr(
        "table_name",
        "string(snapshot_id) AS file_path",
        "10L AS record_count",
        "100L AS file_size_in_bytes",
        "snapshot_id AS added_snapshot_id",
        "if(snapshot_id < 2, snapshot_id + 4, NULL) AS deleted_snapshot_id",
    )
    monkeypatch.setattr(lineage, "materialize", explain_and_materialize)
    snapshot_lineage = lineage.SnapshotLineage(materialize(snapshots_df))
    rolled_back_df = snapshot_lineage.newest_rolled_back().selectExpr(
        "*", "'undone' AS reading"
    )
    snapshot_files_df = explain_and_materialize(
        snapshot_lineage.files_at(rolled_back_df, materialize(files_df))
    )
    current_history_df = explain_and_materialize(snapshot_lineage.lineage()).filter(
        "in_current_history"
    )

    file_rows = snapshot_files_df.select(
        "snapshot_id", "file_path", "total_records"
    ).collect()
    assert sorted(file_rows) == [(4, path, 40) for path in "1234"]
    assert sorted(row.snapshot_id for row in current_history_df.collect()) == [
        0,
        1,
        2,
        5,
    ]
    broadcast_joins = re.findall(r"BroadcastHashJoin .*", capsys.readouterr().out)
    assert set(re.findall(r"(\w+)#\d", " ".join(broadcast_joins))) == {
        "table_name",
        "_right_table_name",
    }
