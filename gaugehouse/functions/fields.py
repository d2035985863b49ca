"""Nested event field paths and metric expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MODEL = "model_metadata.model_name"
PROVIDER = "model_metadata.provider"
PROMPT_TOKENS = "model_metadata.prompt_tokens"
COMPLETION_TOKENS = "model_metadata.completion_tokens"
LATENCY = "model_metadata.latency_ms"
ANOMALY = "model_metadata.is_anomaly_simulated"
PII = "guardrail_flags.pii_detected"
POLICY = "guardrail_flags.content_policy_violated"
ORG_UNIT = "user_context.org_unit"
REGION = "user_context.region"

GUARDRAIL_COUNTS = {"pii_detection_count": PII, "policy_violation_count": POLICY}
FLAG_COUNTS = {"anomaly_count": ANOMALY, **GUARDRAIL_COUNTS}


def get_leaf_paths(schema: StructType) -> list[str]:
    """Return the dotted paths of all leaf fields in schema order, flattening nested structs."""
    paths = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            paths += [f"{field.name}.{leaf}" for leaf in get_leaf_paths(field.dataType)]
        else:
            paths.append(field.name)
    return paths


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def tokens() -> Column:
    """Return a call's prompt plus completion tokens, treating null counts as 0."""
    return zero_if_null(PROMPT_TOKENS) + zero_if_null(COMPLETION_TOKENS)


def consumed_tokens() -> Column:
    """Like :func:`tokens`, but also treat negative counts (sentinels for 'unknown') as 0."""
    return F.greatest(PROMPT_TOKENS, F.lit(0)) + F.greatest(COMPLETION_TOKENS, F.lit(0))


def has_valid_measurements() -> Column:
    """Check that latency and both token counts are non-null and non-negative."""
    return (
        (F.col(LATENCY) >= 0)
        & (F.col(PROMPT_TOKENS) >= 0)
        & (F.col(COMPLETION_TOKENS) >= 0)
    )


def flag_counts(*names: str) -> list[Column]:
    """Build aggregates counting true flags for the given ``FLAG_COUNTS`` keys (default: all)."""
    return [F.count_if(FLAG_COUNTS[name]).alias(name) for name in names or FLAG_COUNTS]


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]
