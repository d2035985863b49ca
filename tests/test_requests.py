"""Test batch processing of a metric request log, using synthetic callers, requests and events."""

import pytest

from gaugehouse import schemas
from gaugehouse.functions import endpoints
from gaugehouse.functions.utc import DAY, HOUR, MINUTE, SECOND
from gaugehouse.operators import requests
from gaugehouse.operators.metrics import WINDOWS
from gaugehouse.plans.catalog import load_equivalent_sql
from gaugehouse.plans.metrics.queries import answer_metric_requests
from tests.builders import NOW, make_event, events, frame, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(
    autouse=True, params=[True, False], ids=["small log", "too large to broadcast"]
)
def log_size(request, monkeypatch):
    monkeypatch.setattr(requests, "fits_broadcast", lambda _: request.param)


def get_request_counts(request_specs, event_rows):
    """Return the shop app's health ``request_count`` for each (time, window) pair, in order."""
    path = "/v1/apps/shop/health"
    request_rows = [
        (f"{n:04d}", ts, "a", path, window)
        for n, (ts, window) in enumerate(request_specs)
    ]
    metrics_df = requests.compute_request_metrics(
        frame(request_rows, schemas.METRIC_REQUESTS),
        frame([("a", endpoints.APP_SCOPE)], schemas.ACCESS_GRANTS),
        events(*event_rows),
    )
    return [
        count
        for _, count in collect_sorted_rows(metrics_df, "request_id", "request_count")
    ]


def test_running_totals_process_few_rows_per_request(monkeypatch):
    row_counts = []
    original_running_totals = requests.with_running_totals

    def spy_running_totals(df, *args):
        row_counts.append(df.count())
        return original_running_totals(df, *args)

    monkeypatch.setattr(requests, "with_running_totals", spy_running_totals)
    event_rows = [make_event(at=NOW + n * SECOND) for n in range(-3600, 3600)]
    request_specs = [(NOW + n * MINUTE, "1h") for n in range(60)]

    assert get_request_counts(request_specs, event_rows) == [3601] * len(request_specs)
    assert row_counts[0] < 10 * len(request_specs)


def test_counts_are_point_in_time_correct_during_request_burst():
    ingestion_times = [NOW + n * SECOND / 2 for n in range(-30, 110)]
    event_rows = [
        make_event("same", ts - age, ingested_at=ts)
        for ts in ingestion_times
        for age in (0 * HOUR, HOUR)
    ]
    event_rows += [
        *event_rows[:5],
        make_event(at=NOW - DAY, ingested_at=NOW + 20 * SECOND),
    ]
    excluded_rows = [
        make_event(at=None),
        make_event(app_id=None),
        make_event(app_id="", model_metadata=None),
    ]
    request_times = [NOW, *(NOW + n * SECOND for n in range(50)), NOW + 30 * MINUTE]
    request_specs = [(ts, window) for ts in request_times for window in ("1h", "7d")]

    assert get_request_counts(request_specs, event_rows + excluded_rows) == [
        sum(
            e["ingested_at"] <= ts and e["event_timestamp"] >= ts - WINDOWS[window]
            for e in event_rows
        )
        for ts, window in request_specs
    ]


def test_handles_empty_requests_or_events():
    assert get_request_counts([], [make_event()]) == []
    assert get_request_counts([(NOW, None)], []) == [None]


def test_results_match_range_join_with_ties_nulls_and_duplicates(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    expected = run_sql(load_equivalent_sql(answer_metric_requests), str(tmp_path))
    assert_same_rows(answer_metric_requests(spark, str(tmp_path)), expected)
