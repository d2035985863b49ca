"""The supported metric endpoints and the authorization scope each one requires."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMARY_SCOPE = "telemetry:summary:read"
MODEL_SCOPE = "telemetry:model:read"
APP_SCOPE = "telemetry:app:read"
GUARDRAIL_SCOPE = "telemetry:guardrail:read"

# Request path templates. NAME is a model or application name: any non-empty string without a slash.
HEALTH_CHECK = "/health"
PLATFORM_SUMMARY = "/v1/platform/summary"
MODEL_LATENCY = "/v1/models/NAME/latency"
MODEL_USAGE = "/v1/models/NAME/usage"
APP_HEALTH = "/v1/apps/NAME/health"
GUARDRAIL_SUMMARY = "/v1/guardrails/summary"

SCOPE_BY_ENDPOINT = {
    PLATFORM_SUMMARY: SUMMARY_SCOPE,
    MODEL_LATENCY: MODEL_SCOPE,
    MODEL_USAGE: MODEL_SCOPE,
    APP_HEALTH: APP_SCOPE,
    GUARDRAIL_SUMMARY: GUARDRAIL_SCOPE,
}
SCOPES = tuple(dict.fromkeys(SCOPE_BY_ENDPOINT.values()))


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    map_col = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(map_col, key)


def extract_endpoint(path: Column) -> Column:
    """Return the endpoint template matching a request path, or null if none matches."""
    return F.coalesce(
        *[
            F.when(path.rlike(rf"\A{endpoint.replace('NAME', '[^/]+')}\z"), endpoint)
            for endpoint in (HEALTH_CHECK, *SCOPE_BY_ENDPOINT)
        ]
    )


def extract_entity(path: Column) -> Column:
    """Extract the model or application name from a path whose template contains NAME."""
    return F.split_part(path, F.lit("/"), F.lit(4))
