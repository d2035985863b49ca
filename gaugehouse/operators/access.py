"""Scope-based access control and constraint checks for published metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import endpoints, fields
from gaugehouse.functions.fields import flag_counts, zero_if_null, sum_columns
from gaugehouse.functions.utc import to_utc_date
from gaugehouse.operators import metrics
from gaugehouse.operators.joins import lookup_join

OK = 200
UNAUTHENTICATED = 401
FORBIDDEN = 403
NOT_FOUND = 404
UNPROCESSABLE = 422

METRICS_BY_SCOPE = {
    endpoints.SUMMARY_SCOPE: ["events", "anomalies"],
    endpoints.MODEL_SCOPE: ["events", "anomalies", "tokens"],
    endpoints.APP_SCOPE: ["events", "anomalies"],
    endpoints.GUARDRAIL_SCOPE: ["pii", "policy"],
}


def get_granted_scopes(grants: DataFrame) -> DataFrame:
    """Return each known subject with its granted ``scopes``. Scope names must match exactly."""
    valid_scope = F.when(F.col("scope").isin(*endpoints.SCOPES), F.col("scope"))
    return (
        grants.filter("subject IS NOT NULL")
        .groupBy("subject")
        .agg(F.collect_set(valid_scope).alias("scopes"))
    )


def authorize(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Add each request's ``endpoint``, ``required_scope`` and HTTP ``status``.

    A request without ``window_name`` gets the default window.
    """
    resolved_requests = requests.withColumns(
        {
            "endpoint": endpoints.extract_endpoint(F.col("path")),
            "window_name": F.coalesce("window_name", F.lit(metrics.DEFAULT_WINDOW)),
        }
    ).withColumn(
        "required_scope",
        endpoints.map_lookup(F.col("endpoint"), endpoints.SCOPE_BY_ENDPOINT),
    )
    status = (
        F.when(F.col("endpoint") == endpoints.HEALTH_CHECK, OK)
        .when(F.isnull("required_scope"), NOT_FOUND)
        .when(F.isnull("scopes"), UNAUTHENTICATED)
        .when(~F.col("window_name").isin(*metrics.WINDOWS), UNPROCESSABLE)
        .when(~F.array_contains("scopes", F.col("required_scope")), FORBIDDEN)
        .otherwise(OK)
    )
    with_scopes = lookup_join(
        resolved_requests,
        get_granted_scopes(grants),
        ["subject"],
        ["request_id"],
        "left",
    )
    return with_scopes.withColumn("status", status).drop("scopes")


def grant_usage(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Return request counts and a ``verdict`` for each known subject's granted or denied scopes.

    A grant is ``in_use``, ``unused`` (a candidate for revocation), or ``ineffective`` if its
    scope does not exist. A scope that was requested without a grant is ``not_granted``.
    """
    requested_scopes = (
        authorize(requests, grants)
        .filter(F.col("status").isin(OK, FORBIDDEN) & F.isnotnull("required_scope"))
        .groupBy("subject", F.col("required_scope").alias("scope"))
        .agg(
            F.count("*").alias("request_count"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    granted_scopes = (
        grants.select("subject", "scope", F.lit(True).alias("is_granted"))
        .dropna()
        .distinct()
    )
    verdict = (
        F.when(F.isnull("is_granted"), "not_granted")
        .when(~F.col("scope").isin(*endpoints.SCOPES), "ineffective")
        .when(F.isnull("request_count"), "unused")
        .otherwise("in_use")
    )
    return granted_scopes.join(requested_scopes, ["subject", "scope"], "full").select(
        "subject",
        "scope",
        verdict.alias("verdict"),
        zero_if_null("request_count").alias("request_count"),
        "last_requested_at",
    )


def scoped_metrics(events: DataFrame, as_of: datetime, window: str) -> DataFrame:
    """Return one window's metrics in long format, labelled with the scope required to read them."""
    counts = (
        metrics.assign_windows(events, as_of, window)
        .groupBy(fields.MODEL, "app_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(fields.ANOMALY).alias("anomalies"),
            F.sum(fields.tokens()).alias("tokens"),
            F.count_if(fields.PII).alias("pii"),
            F.count_if(fields.POLICY).alias("policy"),
        )
    )
    metric_columns = counts.columns[2:]
    entity_by_scope = {
        endpoints.SUMMARY_SCOPE: F.lit("all"),
        endpoints.MODEL_SCOPE: F.col("model_name"),
        endpoints.APP_SCOPE: F.col("app_id"),
        endpoints.GUARDRAIL_SCOPE: F.lit("all"),
    }
    entity_metrics = (
        counts.select(
            _explode_entries(entity_by_scope).alias("scope", "entity"), *metric_columns
        )
        .filter("entity IS NOT NULL")
        .groupBy("scope", "entity")
        .agg(*sum_columns(*metric_columns))
    )
    allowed_metrics = endpoints.map_lookup(F.col("scope"), METRICS_BY_SCOPE)
    return (
        metrics.suppress_small_groups(entity_metrics, "events")
        .unpivot(["scope", "entity"], metric_columns, "metric", "metric_value")
        .filter(F.array_contains(allowed_metrics, F.col("metric")))
    )


def filter_by_entitlement(metrics_df: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each :func:`scoped_metrics` row once per subject that was granted its scope."""
    subject_scopes = get_granted_scopes(grants).select(
        "subject", F.explode("scopes").alias("scope")
    )
    return lookup_join(metrics_df, subject_scopes, ["scope"], ["entity"]).select(
        "subject", *metrics_df.columns
    )


def daily_metrics(events: DataFrame) -> DataFrame:
    """Compute all published metrics per day and model or application, in long format."""
    entity_by_type = {"model": F.col(fields.MODEL), "app": F.col("app_id")}
    group_keys = ["event_date", "entity_type", "entity"]
    entity_metrics = (
        events.filter("event_timestamp IS NOT NULL")
        .select("*", _explode_entries(entity_by_type).alias("entity_type", "entity"))
        .filter("entity IS NOT NULL")
        .groupBy(
            to_utc_date("event_timestamp").alias("event_date"), "entity_type", "entity"
        )
        .agg(
            F.count("*").alias("request_count"),
            zero_if_null(F.avg(fields.LATENCY)).alias("avg_latency_ms"),
            zero_if_null(F.sum(fields.PROMPT_TOKENS)).alias("prompt_tokens"),
            zero_if_null(F.sum(fields.COMPLETION_TOKENS)).alias("completion_tokens"),
            *flag_counts(),
        )
        .withColumn("total_tokens", F.col("prompt_tokens") + F.col("completion_tokens"))
        .withColumns(metrics.guardrail_rates("request_count"))
    )
    values = {
        name: F.col(name).cast("double")
        for name in entity_metrics.columns
        if name not in group_keys
    }
    return entity_metrics.select(
        *group_keys,
        _explode_entries(values).alias("metric", "metric_value"),
        "request_count",
    )


def find_constraint_violations(metrics_df: DataFrame) -> DataFrame:
    """Return long-format metrics that must not be published: negative values and rates above 1."""
    value = F.col("metric_value")
    return metrics_df.filter(
        (value < 0) | (F.col("metric").endswith("_rate") & (value > 1))
    )


def _explode_entries(entries: dict[str, Column]) -> Column:
    """Explode ``entries`` into one row per entry, with a key column and a value column."""
    return F.explode(
        F.map_from_arrays(F.lit(list(entries)), F.array(*entries.values()))
    )
