"""Test data quality, usage and table inventory reports against hand-computed results."""

import pytest

from gaugehouse import schemas
from gaugehouse.functions.utc import DAY, HOUR, MICROSECOND, MINUTE
from gaugehouse.operators import files, latency, quality, snapshots, topic_health, usage
from tests.builders import (
    NOW,
    make_event,
    events,
    frame,
    message,
    messages,
    collect_sorted_rows,
    collect_sorted_values,
)

OBJECTS_SCHEMA = "path string, size_bytes long, modified_at timestamp"


def commits(*commit_times, table="t"):
    """Build one append snapshot per commit time for a single table, with IDs starting at 1."""
    common_fields = {"table_name": table, "operation": "append"}
    rows = [
        common_fields | {"snapshot_id": n, "committed_at": ts}
        for n, ts in enumerate(commit_times, 1)
    ]
    return frame(rows, schemas.SNAPSHOTS)


def make_data_file(path, hour=0, table="t", dropped_by=None):
    """Build the metadata row for a 1 MB data file with ten records."""
    return {
        "file_path": path,
        "table_name": table,
        "file_partition": {"hour": hour},
        "record_count": 10,
        "file_size_in_bytes": files.BYTES_PER_MB,
        "deleted_snapshot_id": dropped_by,
    }


def test_quality_profile_flags_only_values_beyond_thresholds():
    events_df = events(
        make_event(app_id="at", ingested_at=NOW + HOUR, latency_ms=0),
        make_event(" ", app_id="at", ingested_at=NOW - 5 * MINUTE),
        make_event(
            app_id="beyond", ingested_at=NOW + HOUR + MICROSECOND, prompt_tokens=-1
        ),
        make_event("", app_id="beyond", ingested_at=NOW - 5 * MINUTE - MICROSECOND),
    )
    defect_columns = ("late_time", "future_time", "negative_number", "empty_id")
    expected = [("at", 0, 0, 0, 0), ("beyond", 1, 1, 1, 1)]
    assert (
        collect_sorted_rows(
            quality.quality_profile(events_df), "app_id", *defect_columns
        )
        == expected
    )


def test_duplicates_differing_only_in_ingestion_time_are_retries():
    retried_events = [
        make_event("r"),
        make_event("r"),
        make_event("r", ingested_at=NOW + HOUR),
    ]
    events_df = events(
        *retried_events,
        make_event("c"),
        make_event("c", latency_ms=None),
        make_event("single"),
    )
    assert collect_sorted_rows(quality.find_duplicate_ids(events_df)) == [
        ("c", 2, 2, "collision", NOW, NOW),
        ("r", 3, 1, "retry", NOW, NOW + HOUR),
    ]


def test_partition_top_key_ignores_nulls_and_breaks_ties_by_smallest_key():
    keyed_messages = [
        message("xy", key=key) for key in (b"b", b"b", b"a", b"a", None, None, None)
    ]
    skew_df = topic_health.partition_skew(
        messages(*keyed_messages, message(None, key=None, partition_id=1))
    )
    assert collect_sorted_rows(skew_df) == [
        (0, 7, 14, 2, "a", 2 / 7, 1.75),
        (1, 1, 0, 0, None, 0.0, 0.25),
    ]


def test_suppressed_group_counts_towards_parent_total():
    window_start = NOW - 7 * DAY
    reported_events = [make_event(at=window_start, org_unit=None) for _ in range(10)]
    suppressed_events = [make_event(org_unit="small") for _ in range(9)]
    out_of_window_event = make_event(at=window_start - MICROSECOND, org_unit="small")
    rollup_df = usage.org_rollup(
        events(*reported_events, *suppressed_events, out_of_window_event), NOW
    )
    assert collect_sorted_rows(rollup_df) == [
        (0, None, None, None, 19, 285, None),
        (1, None, None, None, 10, 150, 150 / 285),
        (2, None, "shop", None, 10, 150, 1.0),
        (3, None, "shop", "acme", 10, 150, 1.0),
    ]


def test_gpu_utilization_outside_0_to_100_is_ignored():
    samples = [(0.0, 100), (100.0, 200), (-1.0, 300), (100.5, 400), *[(None, 500)] * 6]
    calls = [
        make_event(model_version="2", gpu_utilization_pct=pct, latency_ms=ms)
        for pct, ms in samples
    ]
    calls += [make_event(model_version="rare") for _ in range(9)]
    upgraded_df = frame(
        calls, schemas.concat_schemas(schemas.EVENTS, schemas.UPGRADE_FIELDS)
    )
    comparison_df = latency.compare_model_versions(
        upgraded_df, events(make_event(latency_ms=70))
    )
    assert collect_sorted_rows(comparison_df) == [
        ("small", "2", 10, 400.0, 70.0, 50.0, pytest.approx(1.0))
    ]


@pytest.mark.parametrize(("retain_last", "expired"), [(1, [1, 2]), (3, [1]), (4, [])])
def test_snapshot_expires_only_beyond_both_max_age_and_retain_last(
    retain_last, expired
):
    cutoff = NOW - 7 * DAY
    snapshots_df = commits(cutoff - MICROSECOND, cutoff - MICROSECOND, cutoff, NOW)
    flagged_df = snapshots.with_expiry(
        snapshots_df, NOW, snapshots.ExpiryPolicy(retain_last=retain_last)
    )
    assert collect_sorted_values(flagged_df.filter("expired"), "snapshot_id") == expired


def test_reconstructs_one_commit_per_ingestion_timestamp():
    later = NOW + MICROSECOND
    events_df = events(
        make_event(), make_event(), make_event(at=None), make_event(ingested_at=later)
    )
    assert collect_sorted_rows(snapshots.reconstruct_commit_history(events_df)) == [
        (NOW, 1, 3, 2, 3),
        (later, 2, 1, 1, 4),
    ]


def test_deleted_files_are_excluded_from_partition_and_table_stats():
    live_files = [
        make_data_file("a"),
        make_data_file("b"),
        make_data_file("c", hour=None),
        make_data_file("d", table="u"),
    ]
    deleted_files = [
        make_data_file("e", dropped_by=2),
        make_data_file("f", hour=1, dropped_by=2),
    ]
    files_df = frame(live_files + deleted_files, schemas.DATA_FILES)
    partition_file_counts = collect_sorted_rows(
        files.build_file_inventory(files_df), "file_path", "partition_files"
    )
    assert partition_file_counts == [("a", 2), ("b", 2), ("c", 1), ("d", 1)]
    assert collect_sorted_rows(files.summarize_tables(commits(NOW, NOW), files_df)) == [
        ("t", 2, 2, NOW, "append", 3, 30, 3.0, 2),
        ("u", 0, None, None, None, 1, 10, 1.0, 1),
    ]


def test_orphans_are_non_hidden_untracked_data_files_older_than_three_days():
    cutoff = NOW - 3 * DAY
    names = [
        "data/stray",
        "data/dropped",
        "data/_SUCCESS",
        "data/.stray.crc",
        "metadata/list",
    ]
    old_objects = [(f"s3://lake/{name}", 1, cutoff - MICROSECOND) for name in names]
    objects_df = frame(
        [*old_objects, ("s3://lake/data/young", 1, cutoff)], OBJECTS_SCHEMA
    )
    files_df = frame(
        [make_data_file("s3a://lake/data/dropped", dropped_by=2)], schemas.DATA_FILES
    )
    assert collect_sorted_values(
        files.find_orphans(objects_df, files_df, NOW), "path"
    ) == ["s3://lake/data/stray"]
