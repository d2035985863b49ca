"""Test health, latency and access reports at their thresholds against hand-computed results."""

import json

from gaugehouse import schemas
from gaugehouse.functions import endpoints
from gaugehouse.functions.utc import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from gaugehouse.operators import access, audit_log, consumer_health, incidents, latency
from tests.builders import (
    NOW,
    make_event,
    events,
    frame,
    message,
    messages,
    collect_sorted_rows,
)


def calls(count, **overrides):
    return [make_event(**overrides) for _ in range(count)]


def attempts(*rows):
    """Build partition 0's offset log from rows of batch ID, offset range, start and commit time."""
    return frame(
        [(batch_id, 0, *rest) for batch_id, *rest in rows], schemas.CONSUMER_PROGRESS
    )


def test_trailing_window_includes_start_and_excludes_end():
    events_df = events(
        *calls(10, at=NOW - 2 * HOUR),
        make_event(at=NOW - HOUR, model_name="big"),
        make_event()
    )
    health_df = incidents.rolling_health(
        events_df, NOW + HOUR, points=4, trailing_hours=2
    )
    expected = [(NOW - HOUR, 10, 1), (NOW, 11, 2)]
    assert (
        collect_sorted_rows(health_df, "window_end", "request_count", "model_count")
        == expected
    )


def test_incident_requires_two_anomalies_and_20_percent_rate_per_hour():
    event_rows = []
    for hour, (anomaly_count, normal_count) in enumerate(
        [(2, 8), (3, 0), (2, 9), (2, 0), (1, 0)]
    ):
        event_time = NOW + hour * HOUR
        event_rows += calls(
            anomaly_count, at=event_time, is_anomaly_simulated=True
        ) + calls(normal_count, at=event_time)
    incidents_df = incidents.detect_provider_incidents(events(*event_rows))
    expected = [(NOW, NOW + 2 * HOUR, 5, 13), (NOW + 3 * HOUR, NOW + 4 * HOUR, 2, 2)]
    assert (
        collect_sorted_rows(
            incidents_df, "started_at", "ended_at", "anomaly_count", "request_count"
        )
        == expected
    )


def test_detects_hotspot_at_ten_calls_five_flags_and_twice_baseline_rate():
    event_rows = (
        calls(5, pii_detected=True) + calls(4, content_policy_violated=True) + calls(1)
    )
    hotspots_df = incidents.find_flag_hotspots(
        events(*event_rows, *calls(10, app_id="calm"))
    )
    columns = "flag_name", "app_id", "request_count", "flagged_count", "lift"
    # One row for the app alone, plus one each for the app paired with provider, unit and region.
    assert (
        collect_sorted_rows(hotspots_df, *columns) == [("pii", "shop", 10, 5, 2.0)] * 4
    )


def test_regression_requires_over_25_percent_increase_from_previous_calendar_day():
    medians = {0: 80, 1: 100, 2: 126, 4: 900}
    event_rows = [
        make_event(at=NOW + day * DAY, latency_ms=ms) for day, ms in medians.items()
    ] * 10
    regressions_df = latency.detect_daily_regressions(events(*event_rows))
    expected = [
        (80, None, False),
        (100, 80, False),
        (126, 100, True),
        (900, None, False),
    ]
    assert (
        collect_sorted_rows(
            regressions_df, "p50_latency_ms", "previous_p50_ms", "regressed"
        )
        == expected
    )


def test_histogram_assigns_boundary_latency_to_upper_bucket():
    event_rows = [make_event(latency_ms=ms) for ms in (-1, 0, 124, *[125] * 7, 500)]
    histogram_df = latency.build_histogram(events(*event_rows), [0, 125, 250, 500])
    expected = [(0, 2, 0.2), (125, 7, 0.9), (250, 0, 0.9), (500, 1, 1.0)]
    assert (
        collect_sorted_rows(
            histogram_df, "lower_ms", "request_count", "cumulative_share"
        )
        == expected
    )


def test_slowest_calls_deduplicates_retries():
    event_rows = [
        make_event(event_id, latency_ms=ms)
        for event_id, ms in [("a", 9), ("a", 9), ("c", 5), ("b", 5)]
    ]
    slowest_df = latency.get_slowest_calls(events(*event_rows), 2)
    assert collect_sorted_rows(slowest_df, "row_no", "event_id") == [(1, "a"), (2, "b")]


def test_hourly_lag_includes_arrivals_and_commits_on_hour_boundary():
    after_boundary = NOW + MICROSECOND
    messages_df = messages(
        *[
            message("x", ts, msg_offset=offset)
            for offset, ts in [(5, NOW), (7, NOW), (9, after_boundary)]
        ]
    )
    progress_df = attempts(
        (1, 5, 6, NOW, NOW), (2, 6, 7, NOW, after_boundary), (3, 7, 10, NOW, None)
    )
    lag_df = consumer_health.hourly_lag(
        messages_df, progress_df, NOW - HOUR, NOW + HOUR
    )
    assert collect_sorted_rows(lag_df) == [(0, NOW, 8, 6, 2), (0, NOW + HOUR, 10, 7, 3)]


def test_batch_throughput_uses_last_attempt():
    retried_attempts = [
        (1, 0, 8, NOW, None),
        (1, 0, 10, NOW + SECOND, NOW + 3 * SECOND),
    ]
    throughput_df = consumer_health.batch_throughput(
        attempts(*retried_attempts, (2, 10, 11, NOW, NOW))
    )
    columns = (
        "batch_id",
        "attempts",
        "offset_count",
        "duration_ms",
        "offsets_per_second",
    )
    assert collect_sorted_rows(throughput_df, *columns) == [
        (1, 2, 10, 2000, 5.0),
        (2, 1, 1, 0, None),
    ]


def test_outage_requires_delay_over_30_minutes():
    deadline = NOW + 30 * MINUTE
    messages_df = messages(*[message("x", msg_offset=offset) for offset in range(4)])
    progress_df = attempts(
        (1, 0, 2, NOW, deadline + MICROSECOND), (2, 2, 3, NOW, deadline)
    )
    outages_df = consumer_health.detect_outages(messages_df, progress_df)
    expected = [(0, 1, 1800.000001), (3, 3, None)]
    assert (
        collect_sorted_rows(
            outages_df, "first_offset", "last_offset", "recovery_seconds"
        )
        == expected
    )


def test_processing_latency_uses_first_commit_covering_offset():
    messages_df = messages(
        *[message("x", msg_offset=offset) for offset in (0, 511, 512)]
    )
    progress_df = attempts(
        (1, 0, 511, NOW, NOW + SECOND), (2, 0, 512, NOW, NOW + 3 * SECOND)
    )
    latency_df = consumer_health.processing_latency(messages_df, progress_df)
    assert collect_sorted_rows(latency_df) == [(NOW, 3, 1, 2000.0, 3000, 3000)]


def test_metric_access_requires_exact_scope_and_minimum_group_size():
    small_group = [
        *calls(9, app_id="small"),
        make_event(at=NOW - DAY - MICROSECOND, app_id="small"),
    ]
    scoped_df = access.scoped_metrics(
        events(*calls(10, at=NOW - DAY), *small_group), NOW, "24h"
    )
    grants = [*[("a", endpoints.APP_SCOPE)] * 2, ("b", endpoints.APP_SCOPE + " ")]
    authorized_df = access.filter_by_entitlement(
        scoped_df, frame(grants, schemas.ACCESS_GRANTS)
    )
    expected = [("a", "shop", "anomalies", 0), ("a", "shop", "events", 10)]
    assert (
        collect_sorted_rows(
            authorized_df, "subject", "entity", "metric", "metric_value"
        )
        == expected
    )


def test_grant_usage_classifies_grants_and_denied_requests():
    request_rows = [
        (subject, NOW, subject, "/v1/apps/shop/health", None)
        for subject in ("a", "b", "unknown")
    ]
    grants = [
        ("a", endpoints.APP_SCOPE),
        ("a", endpoints.MODEL_SCOPE),
        ("b", "telemetry:*"),
    ]
    usage_df = access.grant_usage(
        frame(request_rows, schemas.METRIC_REQUESTS),
        frame(grants, schemas.ACCESS_GRANTS),
    )
    assert collect_sorted_rows(usage_df, "subject", "verdict", "request_count") == [
        ("a", "in_use", 1),
        ("a", "unused", 0),
        ("b", "ineffective", 0),
        ("b", "not_granted", 1),
    ]


def test_constraints_allow_zero_values_and_rate_of_one():
    events_df = events(
        make_event(
            latency_ms=0, prompt_tokens=-1, completion_tokens=1, pii_detected=True
        )
    )
    violations_df = access.find_constraint_violations(access.daily_metrics(events_df))
    expected = [("app", "prompt_tokens", -1.0), ("model", "prompt_tokens", -1.0)]
    assert (
        collect_sorted_rows(violations_df, "entity_type", "metric", "metric_value")
        == expected
    )


def test_audit_log_uses_first_complete_line_per_request():
    def make_audit_line(duration_ms):
        record = {
            "request_id": "r",
            "path": "/nowhere",
            "status": 404,
            "duration_ms": duration_ms,
        }
        return audit_log.AUDIT_PREFIX + json.dumps(record)

    log_rows = [
        (NOW - SECOND, make_audit_line(1.0)[:-1]),
        (NOW, make_audit_line(3.0)),
        (NOW + SECOND, make_audit_line(2.0)),
    ]
    parsed_df = audit_log.parse_lines(
        frame(log_rows, "logged_at timestamp, line string")
    )
    assert collect_sorted_rows(audit_log.endpoint_stats(parsed_df)) == [
        ("other", 404, 1, 3.0, 3.0)
    ]
