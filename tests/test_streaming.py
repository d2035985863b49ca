"""Test streaming jobs across micro-batches, restarts and crashes."""

import os
import threading
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugehouse import schemas
from gaugehouse.functions.utc import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from gaugehouse.operators import joins
from gaugehouse.sources.streams import CONTINUOUS_TRIGGER, Schedule, StreamGroup
from gaugehouse.sources.tables import CatalogTable
from gaugehouse.sources.topics import FolderTopic, KafkaTopic, build_time_range_filters
from gaugehouse.streaming import counters, matching, routing, serving, sessions, windows
from gaugehouse.streaming.dedupe import start_deduplicating_consumer
from gaugehouse.streaming.job import LateRowsError, start_append_job
from tests.builders import (
    NOW,
    frame,
    message,
    messages,
    make_payload,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.fixture
def feed(topic, warehouse, schedule):
    """Return a helper that publishes messages and runs a job from its checkpoint until caught up."""

    def publish_and_run(start_job, *new_messages):
        if new_messages:
            topic.append(messages(*new_messages))
        return start_job(topic.stream(), warehouse, schedule).finish()

    return publish_and_run


def simulate_crash_before_last_commit(checkpoint):
    """Delete the checkpoint's latest commit file to simulate a crash just before that commit."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def call(event_id=None, at=NOW, **overrides):
    """Build a message whose broker timestamp is its event time, or ``NOW`` if that is None."""
    return message(make_payload(event_id, at, **overrides), at or NOW)


def test_query_failure_propagates_and_stops_other_queries(topic, tmp_path):
    def fail(*_):
        raise OSError("made-up failure")

    topic.append(messages(call()))
    healthy_query, failing_query = (
        Schedule(str(tmp_path / name), CONTINUOUS_TRIGGER).for_each_batch(
            topic.stream(), handler
        )
        for name, handler in (
            ("healthy", lambda batch_df, _: batch_df.count()),
            ("failing", fail),
        )
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        StreamGroup(healthy_query, failing_query).wait()
    assert not healthy_query.isActive


def test_graceful_stop_completes_in_flight_batch(topic, schedule):
    stop_event, batch_counts = threading.Event(), []

    def process_batch(batch_df, _):
        stop_event.set()
        threading.Event().wait(0.5)
        batch_counts.append(batch_df.count())

    topic.append(messages(call()))
    query = replace(schedule, trigger=5 * SECOND).for_each_batch(
        topic.stream(), process_batch
    )
    StreamGroup(query).wait(stop_event)

    assert batch_counts == [1]
    assert (Path(schedule.checkpoint) / "commits" / "0").exists()


def test_converts_kafka_records_to_message_schema(spark):
    kafka = KafkaTopic(spark, "broker.invalid:9092", "telemetry")
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = kafka.as_messages(
        frame([(b"k", b"v", "telemetry", 3, 7, NOW)], kafka_schema)
    )

    assert messages_df.schema == schemas.MESSAGES
    assert collect_sorted_rows(messages_df) == [(3, 7, b"k", b"v", NOW)]
    options = kafka.reader_options("latest")
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    with pytest.raises(ValueError, match="start position"):
        kafka.reader_options("newest")


def test_flat_consumer_reports_counts_and_skips_empty_writes(feed, schedule):
    reported_counts = {}

    def start_job(*args):
        return routing.start_flat_consumer(*args, report=reported_counts.__setitem__)

    feed(start_job, message({"event_id": "a"}))
    feed(start_job, message({"event_id": "b"}), message(None))
    simulate_crash_before_last_commit(schedule.checkpoint)
    events_table, dead_letter_table = feed(start_job).values()

    assert reported_counts == {0: {"stored": 1, "dead": 0}, 1: {"stored": 1, "dead": 1}}
    assert collect_sorted_values(events_table.read(), "event_id") == ["a", "b"]
    assert (
        dead_letter_table.read().count()
        == len(dead_letter_table.read().inputFiles())
        == 1
    )


def test_deduplication_keeps_first_message_across_restarts_and_crashes(feed, schedule):
    start_job = start_deduplicating_consumer
    feed(
        start_job,
        call("a", NOW + SECOND),
        call("a", app_id="first"),
        message("x"),
        message("x"),
    )
    feed(
        start_job,
        call("a", NOW + 900 * DAY),
        call("a", NOW - DAY),
        call("", None, app_id="timeless"),
    )
    simulate_crash_before_last_commit(schedule.checkpoint)
    feed(start_job)
    events_table, dead_letter_table = feed(
        start_job, call(""), call("A", app_id="other case")
    ).values()

    assert collect_sorted_values(events_table.read(), "app_id") == [
        "first",
        "other case",
        "timeless",
    ]
    assert collect_sorted_values(dead_letter_table.read(), "failed_payload") == [
        "x",
        "x",
    ]


def test_timeliness_bounds_are_inclusive(feed):
    lower_bound = NOW - 10 * MINUTE
    upper_bound = NOW + 5 * MINUTE
    event_times = [
        lower_bound,
        upper_bound,
        lower_bound - MICROSECOND,
        upper_bound + MICROSECOND,
        None,
    ]
    new_messages = [message(make_payload(at=at), NOW) for at in event_times]
    events_table, quarantine_table, dead_letter_table = feed(
        routing.start_timeliness_router, *new_messages, message("x")
    ).values()

    assert collect_sorted_values(events_table.read(), "event_timestamp") == [
        lower_bound,
        upper_bound,
    ]
    assert collect_sorted_values(dead_letter_table.read(), "failed_payload") == ["x"]
    assert collect_sorted_rows(
        quarantine_table.read(), "timeliness", "user_context.region"
    ) == [(timeliness, "north") for timeliness in ("future", "late", "no_time")]


def test_counters_are_idempotent_on_batch_replay(feed, schedule):
    feed(counters.start_counting, call(), call(at=None))
    feed(counters.start_counting, message("x"), call(at=NOW + DAY))
    simulate_crash_before_last_commit(schedule.checkpoint)
    (counter_log,) = feed(counters.start_counting).values()

    assert collect_sorted_rows(
        counters.aggregate_hourly_counters(counter_log.read())
    ) == [
        (NOW, 3, 2, 1, 1, 3, 2, 1),
        (NOW + DAY, 1, 1, 0, 0, 4, 3, 1),
    ]


def test_late_event_updates_status_totals_without_replacing_latest_call(feed, schedule):
    feed(
        serving.start_app_status,
        call("newest", model_name=None),
        call("b", None, app_id="b"),
    )
    feed(serving.start_app_status, call("late", NOW - DAY), call(app_id=None))
    simulate_crash_before_last_commit(schedule.checkpoint)
    feed(serving.start_app_status)
    (status_table,) = feed(serving.start_app_status, call("timeless", None)).values()

    assert collect_sorted_rows(status_table.read()) == [
        ("b", 1, 15, 0, "b", None, "small"),
        ("shop", 3, 45, 0, "newest", NOW, None),
    ]


def test_batch_writes_only_changed_keys_and_changelog_is_compacted(
    feed, warehouse, monkeypatch
):
    monkeypatch.setattr(serving, "BATCHES_PER_FOLD", 3)
    feed(serving.start_app_status, *[call(app_id=app_id) for app_id in "abc"])
    feed(serving.start_app_status, call(app_id="a"))
    changelog = warehouse.existing_table("app_status_changes")
    assert changelog.read().count() == 4

    (status_table,) = feed(serving.start_app_status, call(app_id="a")).values()
    assert collect_sorted_values(changelog.read(), "request_count") == [1, 1, 3]
    assert collect_sorted_values(status_table.read(), "request_count") == [1, 1, 3]


def test_late_event_merges_two_sessions(feed):
    def ingest_and_sessionize(*event_times):
        (activity_table,) = feed(
            sessions.start_activity_tracking, *[call(at=at) for at in event_times]
        ).values()
        return collect_sorted_rows(
            sessions.sessionize(activity_table.read()).drop("app_id")
        )

    after_session_gap = NOW + 90 * MINUTE + MICROSECOND
    assert len(ingest_and_sessionize(NOW, NOW + HOUR, after_session_gap, None)) == 3
    assert ingest_and_sessionize(NOW + 30 * MINUTE) == [
        (NOW, NOW + HOUR, 3, None),
        (after_session_gap, after_session_gap, 1, 1800.000001),
    ]


def test_alert_fires_at_10_percent_and_clears_below_threshold(feed):
    burst = [call(pii_detected=True), *[call(guardrail_flags=None) for _ in range(9)]]
    _, alerts_table = feed(windows.start_guardrail_alerts, *burst).values()
    assert collect_sorted_values(alerts_table.read(), "window_start") == [
        NOW + n * HOUR for n in range(-5, 1)
    ]

    windows_table, alerts_table = feed(
        windows.start_guardrail_alerts, call(at=NOW - HOUR)
    ).values()
    assert collect_sorted_values(alerts_table.read(), "window_start") == [NOW]
    assert windows_table.read().count() == 7


def test_deduplication_state_is_correct_after_cached_batch_loss(
    spark, feed, monkeypatch
):
    java_context = spark.sparkContext._jsc
    original_append = CatalogTable.append
    evicted_rdd_ids = []

    def evict_cache_and_append(table, df):
        for rdd_id in java_context.getPersistentRDDs():
            java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        original_append(table, df)

    monkeypatch.setattr(CatalogTable, "append", evict_cache_and_append)
    feed(start_deduplicating_consumer, call("a"), call("a"), call("b"), message("x"))
    events_table, _ = feed(start_deduplicating_consumer, call("b"), call("c")).values()

    assert evicted_rdd_ids
    assert collect_sorted_values(events_table.read(), "event_id") == ["a", "b", "c"]


def test_window_is_emitted_once_and_not_closed_by_clock_skew(feed):
    start_job = windows.start_model_windows
    (windows_table,) = feed(
        start_job, call(latency_ms=10), message(make_payload(at=NOW + DAY), NOW)
    ).values()
    assert windows_table.read().isEmpty()

    feed(
        start_job, call(at=NOW + 14 * MINUTE, latency_ms=30), call(at=NOW + 35 * MINUTE)
    )
    feed(start_job, call(at=NOW + 40 * MINUTE))
    assert collect_sorted_rows(windows_table.read()) == [(NOW, "small", 2, 20.0, 0)]


@pytest.mark.parametrize("spread", [1, 3])
def test_stream_join_matches_within_five_minutes_and_evicts_expired_state(
    spark, topic, warehouse, schedule, tmp_path, spread
):
    flat_topic = FolderTopic(spark, str(tmp_path / "flat"))

    def run_join():
        pairs_df = matching.join_feeds(
            flat_topic.stream(), topic.stream(), spread=spread
        )
        job = start_append_job(pairs_df, "pairs", warehouse, schedule)
        return job.finish()["pairs"].read(), job.query.lastProgress["stateOperators"][0]

    tolerance = 5 * MINUTE
    gaps = [-tolerance - MICROSECOND, -tolerance, tolerance, tolerance + MICROSECOND]
    retries = [
        message(make_payload("a"), NOW + gap, msg_offset=offset)
        for offset, gap in enumerate(gaps)
    ]
    flat_topic.append(messages(message({"event_id": "a"}), message({"event_id": ""})))
    topic.append(messages(*retries[:2], call("")))
    run_join()
    flat_topic.append(messages(message({"event_id": "x"}, NOW + DAY + 20 * MINUTE)))
    topic.append(messages(*retries[2:], call("y", NOW + DAY + 20 * MINUTE)))
    pairs_df, state_metrics = run_join()

    assert collect_sorted_rows(pairs_df, "nested_offset", "same_app") == [
        (1, False),
        (2, False),
    ]
    assert state_metrics["numRowsTotal"] == spread + 1


def test_stream_join_fails_when_partition_lags_behind_watermark(
    spark, topic, warehouse, schedule, tmp_path
):
    flat_topic = FolderTopic(spark, str(tmp_path / "flat"))

    def publish_and_match_pair(at):
        flat_topic.append(messages(message({"event_id": "a"}, at)))
        topic.append(messages(call("a", at)))
        matching.start_feed_matching(
            flat_topic.stream(), topic.stream(), warehouse, schedule
        ).finish()

    publish_and_match_pair(NOW)
    publish_and_match_pair(NOW)
    with pytest.raises(LateRowsError):
        publish_and_match_pair(NOW - 30 * MINUTE)


def test_time_range_filters_split_long_history_into_consecutive_ranges():
    timestamps = [None, *(NOW + n * HOUR for n in range(30))]
    df = frame([("hot", at) for at in timestamps], "key string, at timestamp")
    range_filters = build_time_range_filters(
        df, F.col("key"), F.col("at"), rows_per_key=10
    )
    chunks = [
        collect_sorted_values(df.filter(in_range), "at") for in_range in range_filters
    ]
    assert sum(chunks, []) == timestamps and max(map(len, chunks)) <= 10


def test_kafka_consumer_lag_is_computed_from_offsets(spark, tmp_path, monkeypatch):
    for log_dir, content in (
        ("commits", "v1"),
        ("offsets", 'v1\n{}\n{"telemetry":{"0":90,"1":7}}'),
    ):
        (tmp_path / log_dir).mkdir()
        (tmp_path / log_dir / "3").write_text(content)
    monkeypatch.setattr(
        KafkaTopic, "offset_ranges", lambda _: {0: (0, 90), 1: (0, 50), 2: (3, 10)}
    )
    kafka = KafkaTopic(spark, "broker.invalid:9092", "telemetry")
    assert kafka.backlog(str(tmp_path)).messages == 50


def test_detects_breaches_when_baselines_are_too_large_to_broadcast(feed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    baselines_df = frame([("small", 100)], "model string, baseline_p99_ms long")

    def start_job(stream_df, *args):
        return start_append_job(
            matching.detect_baseline_breaches(stream_df, baselines_df), "alerts", *args
        )

    new_messages = [
        call("slow", latency_ms=101),
        call(),
        call(latency_ms=999, model_name="unknown"),
    ]
    assert collect_sorted_values(
        feed(start_job, *new_messages)["alerts"].read(), "event_id"
    ) == ["slow"]
