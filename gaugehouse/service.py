"""Per-request metric API for use by a serving layer."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from http import HTTPStatus
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse import schemas
from gaugehouse.functions import endpoints
from gaugehouse.operators import access, metrics
from gaugehouse.sources.tables import Table, create_small_df

# Writers in other time zones partition their rows by local hour.
MAX_UTC_OFFSET = timedelta(hours=14)

PLATFORM_METRICS = {
    endpoints.PLATFORM_SUMMARY: metrics.platform_summary,
    endpoints.GUARDRAIL_SUMMARY: metrics.guardrail_summary,
}
ENTITY_METRICS = {
    endpoints.MODEL_LATENCY: metrics.model_latency,
    endpoints.MODEL_USAGE: metrics.model_usage,
    endpoints.APP_HEALTH: metrics.application_health,
}


class RequestRejectedError(Exception):
    """Raised when a metric request is rejected. ``status`` holds the HTTP status code."""

    def __init__(self, status: int, reason: str | None = None):
        super().__init__(f"{status} {reason or HTTPStatus(status).phrase}")
        self.status = status


def compute_metric(
    events: Table,
    metric_fn: Callable[..., DataFrame],
    as_of: datetime,
    window: str,
    *entity_args: str,
) -> DataFrame:
    """Compute a governed metric over one window, reading only the required partitions."""
    since = metrics.get_window_starts(as_of, window)[window]
    return metric_fn(
        metrics.read_events_since(events, since, MAX_UTC_OFFSET),
        as_of,
        window,
        *entity_args,
    )


@dataclass(frozen=True)
class MetricService:
    """Serve an event table's governed metrics to callers whose scopes are listed in ``grants``.

    Callers choose a path and a window, never columns or filters. Authentication is the
    responsibility of the serving layer.
    """

    events: Table
    grants: DataFrame

    def answer(
        self,
        subject: str | None,
        path: str,
        window: str = metrics.DEFAULT_WINDOW,
        as_of: datetime | None = None,
    ) -> dict[str, Any]:
        """Authorize a request with :func:`access.authorize` and return its response."""
        as_of = as_of or datetime.now(UTC)
        request_fields = {
            "request_id": "",
            "subject": subject,
            "path": path,
            "window_name": window,
        }
        requests = create_small_df(
            self.events.spark, [request_fields], schemas.METRIC_REQUESTS
        )
        auth_results = access.authorize(requests, self.grants)
        request = auth_results.withColumn(
            "name", endpoints.extract_entity(F.col("path"))
        ).first()
        if request.status != access.OK:
            raise RequestRejectedError(request.status)
        if request.endpoint == endpoints.HEALTH_CHECK:
            return {"status": "ok"}

        metric_fn = (PLATFORM_METRICS | ENTITY_METRICS)[request.endpoint]
        entity_args = [request.name] if request.endpoint in ENTITY_METRICS else []
        metric_row = compute_metric(
            self.events, metric_fn, as_of, request.window_name, *entity_args
        ).first()
        if metric_row is None:
            raise RequestRejectedError(
                access.FORBIDDEN, "too few events to show their aggregate"
            )
        return metric_row.asDict() | {"generated_at": as_of}
