"""Boundary-value tests that compare reports with hand-computed results."""

import pytest

from gaugehouse import schemas
from gaugehouse.functions import endpoints
from gaugehouse.functions.utc import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from gaugehouse.operators import files, topic_health, usage
from gaugehouse.operators.backpressure import simulate_backpressure
from gaugehouse.operators.lineage import get_files_as_of
from gaugehouse.operators.messages import decode_calls_with_event_time
from gaugehouse.operators.reconciliation import reconcile
from gaugehouse.operators.requests import compute_request_metrics
from gaugehouse.operators.snapshots import ExpiryPolicy
from gaugehouse.streaming.job import start_append_job
from tests.builders import (
    NOW,
    make_event,
    events,
    frame,
    message,
    messages,
    make_payload,
    collect_sorted_rows,
    collect_sorted_values,
)


def commits(*rows):
    """Build one table's snapshots from (snapshot ID, parent ID, age in days) tuples."""
    records = [
        (snapshot_id, parent_id, "t", NOW - age_days * DAY, "append", None)
        for snapshot_id, parent_id, age_days in rows
    ]
    return frame(records, schemas.SNAPSHOTS)


def data_files(**snapshot_ids_by_path):
    """Build metadata for ten-record files from each path's (added, deleted) snapshot IDs."""
    records = [
        (path, "t", "PARQUET", None, 10, 1, *snapshot_ids)
        for path, snapshot_ids in snapshot_ids_by_path.items()
    ]
    return frame(records, schemas.DATA_FILES)


def test_request_window_start_and_ingestion_cutoff_are_inclusive():
    included_events = [
        *[make_event(at=NOW - HOUR, ingested_at=NOW)] * 9,
        make_event(at=NOW + DAY, ingested_at=NOW),
    ]
    excluded_events = [
        make_event(at=NOW - HOUR - MICROSECOND),
        make_event(ingested_at=NOW + MICROSECOND),
    ]
    request_rows = [
        (str(n), NOW + n * MICROSECOND, "a", "/v1/apps/shop/health", "1h")
        for n in (-1, 0, 1)
    ]
    metrics_df = compute_request_metrics(
        frame(request_rows, schemas.METRIC_REQUESTS),
        frame([("a", endpoints.APP_SCOPE)], schemas.ACCESS_GRANTS),
        events(*included_events, *excluded_events, make_event(app_id="other")),
    )
    expected = [("-1", 403, None), ("0", 200, 10), ("1", 403, None)]
    assert (
        collect_sorted_rows(metrics_df, "request_id", "status", "request_count")
        == expected
    )


def test_watermark_losses_match_streaming_query(topic, warehouse, schedule):
    batches = [
        [NOW, NOW + HOUR],
        [NOW, NOW + 50 * MINUTE, NOW + 51 * MINUTE, NOW - 10 * MINUTE],
    ]
    for batch_index, event_times in enumerate(batches):
        topic.append(
            messages(
                *[
                    message(make_payload(at=ts), NOW + batch_index * MINUTE)
                    for ts in event_times
                ]
            )
        )
        stream_df = decode_calls_with_event_time(topic.stream()).withWatermark(
            "event_timestamp", "10 minutes"
        )
        deduplicated_df = stream_df.dropDuplicates(
            ["event_id", "event_timestamp"]
        ).select("event_id")
        output_df = (
            start_append_job(deduplicated_df, "kept", warehouse, schedule)
            .finish()["kept"]
            .read()
        )

    losses_df = topic_health.watermark_losses(topic.read(), [10])
    assert collect_sorted_rows(
        losses_df, "late_count", "guarded_late_count", "future_count"
    ) == [(3, 1, 3)]
    assert output_df.count() == 6 - 3


def test_daily_growth_is_non_negative_with_unknown_or_earlier_delete_snapshot():
    snapshots_df = commits((1, None, 2), (2, 1, 1))
    growth_df = files.daily_growth(
        snapshots_df, data_files(a=(1, None), b=(2, 99), c=(2, 99), d=(2, 1))
    )
    columns = "added_files", "dropped_files", "live_files", "live_records"
    assert collect_sorted_rows(growth_df, *columns) == [(1, 0, 1, 10), (3, 3, 1, 10)]


def test_files_deleted_at_or_before_oldest_retained_snapshot_expire():
    snapshots_df = commits((1, None, 8), (2, 1, 7), (3, 2, 0))
    files_df = data_files(at_horizon=(1, 2), later=(1, 3), live=(1, None))
    expired_df = files.find_expired_files(
        snapshots_df, files_df, NOW, ExpiryPolicy(retain_last=1)
    )
    assert collect_sorted_values(expired_df, "file_path") == ["at_horizon"]


def test_time_travel_follows_snapshot_ancestry():
    snapshots_df = commits((1, None, 3), (2, 1, 2), (3, 1, 1))
    files_df = data_files(base=(99, 2), undone=(2, None), new=(3, None), gone=(1, 98))

    assert collect_sorted_values(
        get_files_as_of(snapshots_df, files_df, "t", 2), "file_path"
    ) == ["undone"]
    as_of_timestamp_df = get_files_as_of(snapshots_df, files_df, "t", NOW - DAY)
    assert collect_sorted_rows(as_of_timestamp_df, "file_path", "total_records") == [
        ("base", 20),
        ("new", 20),
    ]
    with pytest.raises(ValueError, match="no snapshot"):
        get_files_as_of(snapshots_df, files_df, "t", 99)


def test_reconciliation_reports_first_problem_per_offset():
    messages_df = messages(
        *[message("x" if n == 3 else make_payload(), msg_offset=n) for n in range(1, 6)]
    )
    event_offsets_df = frame(
        [(0, 1), (0, 2), (0, 3), (0, 9), (0, 9), (None, 4)], schemas.POSITION
    )
    progress_df = frame(
        [(1, 0, 0, 5, NOW, NOW), (2, 0, 5, 9, NOW, None)], schemas.CONSUMER_PROGRESS
    )
    result_df = reconcile(
        messages_df, event_offsets_df, frame([(0, 2)], schemas.POSITION), progress_df
    )
    expected = {2: "duplicated", 3: "misrouted", 4: "lost", 9: "not_in_topic"}
    assert dict(collect_sorted_rows(result_df, "msg_offset", "problem")) == expected


def test_message_arriving_as_previous_completes_extends_busy_period():
    arrivals = [message("x", NOW + seconds * SECOND) for seconds in (0, 0, 2, 8)]
    result_df = simulate_backpressure(
        messages(*arrivals, message("x", partition_id=1)), [50]
    )
    assert collect_sorted_rows(result_df) == [(0, 50, 4, 1_000_000, 1250, 2000, 2, 3)]


def test_consecutive_offsets_have_no_gap_and_equal_timestamps_are_in_order():
    offset_timestamps = [(1, NOW), (2, NOW), (4, NOW - SECOND)]
    messages_df = messages(
        *[
            message(make_payload(at=ts), msg_offset=offset)
            for offset, ts in offset_timestamps
        ]
    )
    assert collect_sorted_rows(
        topic_health.find_offset_gaps(messages_df), "first_missing", "last_missing"
    ) == [(3, 3)]
    assert collect_sorted_rows(topic_health.out_of_order(messages_df)) == [
        ("shop", 3, 1, 1000)
    ]


def test_rollup_totals_include_first_hour_of_window():
    events_df = events(
        *[make_event(at=NOW - HOUR)] * 10, make_event(at=NOW - HOUR - MICROSECOND)
    )
    totals_df = usage.model_totals(usage.hourly_rollup(events_df), NOW, ["1h", "6h"])
    assert collect_sorted_rows(totals_df, "window_name", "request_count") == [
        ("1h", 10),
        ("6h", 11),
    ]
