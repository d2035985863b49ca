"""Tests for governed metrics, access control and the dashboard, using fake subjects and grants."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from gaugehouse import reports, schemas
from gaugehouse.functions import endpoints
from gaugehouse.functions.utc import DAY, HOUR, MICROSECOND, timestamp_lit
from gaugehouse.operators import access, dashboard, metrics
from gaugehouse.service import MetricService, RequestRejectedError, compute_metric
from gaugehouse.session import preferring
from gaugehouse.sources.datasets import load
from gaugehouse.sources.warehouse import EVENT_LAYOUT, Warehouse
from tests.builders import (
    NOW,
    make_event,
    events,
    frame,
    collect_records,
    collect_sorted_rows,
    get_parquet_mtimes,
    collect_sorted_values,
)
from tests.comparison import get_dataset_path

METRICS = [
    metrics.platform_summary,
    metrics.guardrail_summary,
    metrics.model_latency,
    metrics.model_usage,
    metrics.application_health,
]


@pytest.mark.parametrize("metric", METRICS)
def test_suppresses_groups_with_fewer_than_ten_events(metric):
    events_df = events(*[make_event()] * 9, make_event(at=NOW - 2 * HOUR))
    assert collect_sorted_values(
        metric(events_df, NOW, ["1h", "6h"]), "window_name"
    ) == ["6h"]


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("window", ["30d", "1H", "", []])
def test_rejects_unsupported_windows(metric, window):
    with pytest.raises(ValueError, match="time windows"):
        metric(events(), NOW, window)


def test_default_window_has_inclusive_start_and_no_upper_bound():
    event_times = [*[NOW - HOUR] * 9, NOW + DAY, NOW - HOUR - MICROSECOND, None]
    summary_df = metrics.platform_summary(
        events(*[make_event(at=event_time) for event_time in event_times]), NOW
    )
    assert collect_sorted_rows(summary_df, "window_name", "total_events") == [
        ("1h", 10)
    ]


def test_null_values_count_as_zero():
    event_with_nulls = make_event(
        latency_ms=None,
        prompt_tokens=None,
        is_anomaly_simulated=None,
        guardrail_flags=None,
    )
    events_df = events(*[event_with_nulls] * 10)

    assert collect_sorted_rows(metrics.model_latency(events_df, NOW)) == [
        ("1h", "small", 10, 0, 0, 0, 0, 0)
    ]
    assert collect_sorted_rows(metrics.model_usage(events_df, NOW)) == [
        ("1h", "small", 10, 0, 50, 50)
    ]
    assert collect_sorted_rows(metrics.guardrail_summary(events_df, NOW)) == [
        ("1h", 10, 0, 0, 0, 0)
    ]


def test_filter_values_are_treated_as_literals():
    sql_injection = "x' OR '1'='1"
    events_df = events(
        *[make_event(), make_event(model_name=sql_injection, app_id="")] * 10
    )

    assert collect_sorted_values(
        metrics.model_usage(events_df, NOW, model=sql_injection), "model"
    ) == [sql_injection]
    assert collect_sorted_values(
        metrics.application_health(events_df, NOW, app_id=""), "app_id"
    ) == [""]


def test_percentiles_are_exact_when_all_latencies_are_distinct(spark):
    count = 400_009
    permuted_latency = F.col("id") * 7919 % count + 1
    metadata = F.struct(
        F.lit("large").alias("model_name"),
        permuted_latency.alias("latency_ms"),
        F.lit(False).alias("is_anomaly_simulated"),
    )
    events_df = spark.range(0, count, 1, 7).withColumns(
        {"model_metadata": metadata, "event_timestamp": timestamp_lit(NOW)}
    )
    actual = metrics.model_latency(events_df, NOW).first()

    for percentile in (50, 95, 99):
        assert actual[f"p{percentile}_latency_ms"] == math.ceil(
            count * percentile / 100
        )


@pytest.mark.parametrize("metric", METRICS)
def test_metric_scans_once_with_predicate_pushdown_and_column_pruning(
    spark, capsys, metric
):
    result_df = metric(
        load(spark, get_dataset_path("sf0.001"), "telemetry_events"),
        NOW,
        metrics.ALL_WINDOWS,
    )
    result_df.collect()
    with preferring(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        result_df.explain()

    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    (scan,) = [line for line in final_plan.splitlines() if "FileScan" in line]
    assert "GreaterThanOrEqual(event_timestamp" in scan
    assert "event_id" not in scan and "provider" not in scan


@pytest.mark.parametrize("open_table", [Warehouse.folder, Warehouse.table])
def test_prunes_partitions_before_cutoff(warehouse, open_table):
    cutoff = datetime(2025, 12, 31, 22, 30, tzinfo=UTC)
    table = open_table(warehouse, "events", EVENT_LAYOUT)
    table.append(
        events(
            *[
                make_event(at=cutoff - age)
                for age in (HOUR, 23 * HOUR, 61 * DAY, 365 * DAY)
            ]
        )
    )
    for file in get_parquet_mtimes(warehouse.location):
        file.write_text("destroyed for the test, so that any read of it fails")
    expected_times = [cutoff, cutoff + HOUR, cutoff + 2 * HOUR, cutoff + 40 * DAY]
    table.append(
        events(
            *[
                make_event(at=event_time)
                for event_time in (*expected_times, cutoff - MICROSECOND, None)
            ]
        )
    )

    assert (
        collect_sorted_values(
            metrics.read_events_since(table, cutoff), "event_timestamp"
        )
        == expected_times
    )


def test_service_includes_rows_partitioned_in_another_time_zone(warehouse):
    table = warehouse.table("events", EVENT_LAYOUT)
    table.append(
        events(*[make_event()] * 8, make_event(day=4, hour=12), make_event(year=None))
    )
    summary_df = compute_metric(table, metrics.platform_summary, NOW, "1h")
    assert collect_sorted_values(summary_df, "total_events") == [10]


def test_negative_metrics_and_rates_above_one_are_violations():
    valid_rows = [
        ("pii_detection_rate", 1.0),
        ("request_count", 0.0),
        ("total_tokens", 2.0),
    ]
    invalid_rows = [
        ("anomaly_count", -1.0),
        ("pii_detection_rate", -0.1),
        ("pii_detection_rate", 1.1),
    ]
    metrics_df = frame(valid_rows + invalid_rows, "metric string, metric_value double")
    assert (
        collect_sorted_rows(access.find_constraint_violations(metrics_df))
        == invalid_rows
    )


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    table = Warehouse(spark, str(tmp_path_factory.mktemp("service"))).table(
        "events", EVENT_LAYOUT
    )
    table.append(
        events(*[make_event(latency_ms=n, pii_detected=n < 3) for n in range(1, 11)])
    )
    grants = [("admin", scope) for scope in endpoints.SCOPES]
    grants += [
        ("viewer", endpoints.SUMMARY_SCOPE),
        ("viewer", "telemetry:model"),
        ("idle", None),
    ]
    return MetricService(table, frame(grants, schemas.ACCESS_GRANTS))


@pytest.mark.parametrize(
    "subject, path, field, value",
    [
        (None, "/health", "status", "ok"),
        ("viewer", "/v1/platform/summary", "avg_latency_ms", 5.5),
        ("admin", "/v1/guardrails/summary", "pii_detection_rate", 0.2),
        ("admin", "/v1/models/small/latency", "p50_latency_ms", 5),
        ("admin", "/v1/models/small/usage", "total_tokens", 150),
        ("admin", "/v1/apps/shop/health", "p95_latency_ms", 10),
    ],
)
def test_service_returns_expected_response(service, subject, path, field, value):
    assert service.answer(subject, path, as_of=NOW)[field] == value


@pytest.mark.parametrize(
    "subject, path, window, status",
    [
        (None, "/v1/platform/summary", "1h", 401),
        ("ADMIN", "/v1/platform/summary", "1h", 401),
        ("idle", "/v1/platform/summary", "1h", 403),
        ("viewer", "/v1/models/small/usage", "1h", 403),
        ("admin", "/v1/models/unseen/usage", "1h", 403),
        ("admin", "/v1/events", "1h", 404),
        ("admin", "/v1/models/a/b/usage", "1h", 404),
        ("admin", "/v1/platform/summary\n", "1h", 404),
        ("admin", "/v1/platform/summary", "30d", 422),
    ],
)
def test_service_rejects_request_with_expected_status(
    service, subject, path, window, status
):
    with pytest.raises(RequestRejectedError) as exc_info:
        service.answer(subject, path, window, NOW)
    assert exc_info.value.status == status


def test_headline_is_zero_without_events_and_rounds_half_away_from_zero():
    def compute_headline(*input_events):
        return dashboard.headline(dashboard.additive_totals(events(*input_events)))

    assert collect_sorted_rows(compute_headline()) == [(0, 0, 0, 0, 0, 0)]
    assert (
        compute_headline(
            *[make_event(latency_ms=-1)] * 199, make_event(latency_ms=-2)
        ).first()[1]
        == -1.01
    )


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9])
def test_latest_events_breaks_ties_and_sorts_null_timestamps_last(count):
    events_df = events(
        make_event("d", None),
        make_event("b"),
        make_event("c", NOW - HOUR),
        make_event("a"),
    )
    rows = collect_sorted_rows(
        dashboard.latest_events(events_df, count), "row_no", "event_id"
    )
    assert rows == list(enumerate("abcd"[:count], start=1))


def test_dashboard_refresh_populates_all_panels(tmp_path):
    events_df = events(
        make_event(),
        make_event(),
        make_event(model_name=None),
        make_event(model_name="large"),
    )
    snapshots_df = frame(
        [(1, None, "events", NOW, "append", {"total-records": "4"})], schemas.SNAPSHOTS
    )
    report = reports.refresh_dashboard(
        events_df, snapshots_df, str(tmp_path / "dashboard")
    )

    bars = collect_records(
        dashboard.get_chart_data(report["charts"], "events_by_model")
    )
    assert [tuple(bar.values()) for bar in bars] == [
        ("small", 2),
        ("large", 1),
        (None, 1),
    ]
    assert (
        report["headline"].first().total_events == report["recent_events"].count() == 4
    )
    assert collect_sorted_values(report["snapshots"], "total_records") == [4]
