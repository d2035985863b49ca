"""Dead-letter queue analysis: failure reasons, payload patterns and replay eligibility."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.payload import (
    evaluate_once,
    is_json_object,
    extract_json_field,
)
from gaugehouse.functions.utc import to_utc_date
from gaugehouse.operators.joins import null_safe_join
from gaugehouse.operators.quality import with_merge_outcome
from gaugehouse.sources.scratch import materialize

Correction = Callable[[Column], Column]

# Composite key that identifies a dead letter and defines the replay order.
DEAD_LETTER_KEY_COLUMNS = ("received_at", "failed_payload", "failed_key")
MAX_ATTEMPTS = 3

# Regex replacements that collapse the well-formed parts of a payload to an ellipsis.
_TEMPLATE_RULES = (
    (r'"\w++"\s*+:\s*+(?:"(?:[^"\\]++|\\.?)*+"?|[\w.+-]++)?', "…"),
    (r'(?<=[{,])\s*+"\w*+"?\z', "…"),
    (r"…\{[…,\s]*+\}?", "…"),
    (r"(?:\n[ \t]++[^\n]*+)++", "\n…"),
    (r"…[…,\s]*+", "…"),
)
_WORDS_PATTERN = r"[\p{L}\p{N}_�]++(?: [\p{L}\p{N}_�]++)*+"
_PATTERN_KEY_COLUMNS = ("reason", "id_field", "frame")


def reason(payload: Column) -> Column:
    """Return a payload's rejection reason, or ``valid`` if it passes the current rules."""
    return (
        F.when(payload.isNull(), "no_payload")
        .when(payload.rlike(r"\A[ \t\r\n]*+\z"), "blank")
        .when(~payload.rlike(r"\A[ \t\r\n]*+\{"), "not_object")
        .when(~is_json_object(payload), "broken_json")
        .when(extract_json_field(payload, "event_id").isNull(), "missing_id")
        .otherwise("valid")
    )


def audit(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per UTC day, sender and rejection reason."""
    return dead_letters.groupBy(
        to_utc_date("received_at").alias("received_date"),
        "failed_key",
        reason(F.col("failed_payload")).alias("reason"),
    ).agg(
        F.count("*").alias("letter_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def standard_correction(payload: Column) -> Column:
    """Strip text outside the outermost braces and rename ``eventId``/``EVENT_ID`` to ``event_id``."""
    json_body = F.regexp_extract(payload, r"(?s)\A[^{]*+(\{.*\})", 1)
    return F.regexp_replace(json_body, '"(?:eventId|EVENT_ID)"', '"event_id"')


def classify_dead_letters(
    dead_letters: DataFrame,
    existing_events: DataFrame,
    correction: Correction = standard_correction,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return one row per dead letter with ``corrected_payload``, ``event_id`` and replay ``status``.

    ``dead_letters`` has one row per failed attempt. Only results with status ``replayed`` should
    be written to the event table: they are under the attempt limit, valid after correction, and
    the first occurrence of a new event ID.
    """
    corrected = materialize(
        dead_letters.groupBy("failed_key", "failed_payload", "received_at")
        .agg(F.count("*").alias("attempts"))
        .withColumn("corrected_payload", correction(F.col("failed_payload")))
        .withColumn("event_id", extract_json_field("corrected_payload", "event_id"))
    )
    retries_exhausted = F.col("attempts") >= max_attempts
    is_rejected = retries_exhausted | F.isnull("event_id")
    rejected = corrected.filter(is_rejected).withColumn(
        "status", F.when(retries_exhausted, "exhausted").otherwise("invalid")
    )
    outcome = F.col("outcome")
    replay_candidates = with_merge_outcome(
        corrected.filter(~is_rejected), existing_events, DEAD_LETTER_KEY_COLUMNS
    ).withColumn("status", F.when(outcome == "inserted", "replayed").otherwise(outcome))
    return rejected.unionByName(replay_candidates.select(rejected.columns))


def mine_payload_patterns(
    dead_letters: DataFrame, correction: Correction = standard_correction
) -> DataFrame:
    """Cluster malformed payloads by template and return one row per cluster.

    Well-formed JSON members are collapsed to an ellipsis. Payloads are then grouped by rejection
    reason, ID field spelling and the delimiters between the remaining tokens. A cluster's
    ``pattern`` keeps constant tokens and replaces variable ones with ``<*>``.
    ``correctable_count`` is the number of payloads that ``correction`` would make valid, so large
    clusters with a low count show where to add the next correction.
    """
    payload = F.col("failed_payload")
    tokenized = materialize(
        dead_letters.withColumn(
            "outline", evaluate_once(_to_payload_template(payload))
        ).select(
            *DEAD_LETTER_KEY_COLUMNS,
            reason(payload).alias("reason"),
            F.regexp_substr(payload, F.lit("(?i)event[_-]?id")).alias("id_field"),
            F.split("outline", _WORDS_PATTERN).alias("frame"),
            F.regexp_extract_all("outline", F.lit(_WORDS_PATTERN), 0).alias("words"),
            extract_json_field(correction(payload), "event_id")
            .isNotNull()
            .alias("correctable"),
        )
    )
    token_or_wildcard = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(
        "<*>"
    )
    pattern_tokens = (
        tokenized.select(
            *_PATTERN_KEY_COLUMNS, F.posexplode("words").alias("slot", "word")
        )
        .groupBy(*_PATTERN_KEY_COLUMNS, "slot")
        .agg(token_or_wildcard.alias("word"))
        .groupBy(*_PATTERN_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "word")))["word"].alias(
                "filling"
            )
        )
    )
    clusters = tokenized.groupBy(*_PATTERN_KEY_COLUMNS).agg(
        F.count("*").alias("letter_count"),
        F.count_distinct("failed_key").alias("sender_count"),
        F.count_if("correctable").alias("correctable_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(payload).alias("example_payload"),
    )
    pattern_parts = F.zip_with(
        "frame",
        F.coalesce("filling", F.array()),
        lambda delimiter, token: F.concat_ws("", delimiter, token),
    )
    return null_safe_join(
        clusters, pattern_tokens, _PATTERN_KEY_COLUMNS, "left"
    ).select(
        "reason",
        "id_field",
        F.array_join(pattern_parts, "").alias("pattern"),
        *clusters.columns[len(_PATTERN_KEY_COLUMNS) :],
    )


def _to_payload_template(payload: Column) -> Column:
    """Collapse a payload's well-formed JSON members, unescaping it first if double-encoded."""
    unescaped = F.regexp_replace(payload, r'\\(["\\])', "$1")
    template = F.when(payload.startswith('"'), unescaped).otherwise(payload)
    for pattern, replacement in _TEMPLATE_RULES:
        template = F.regexp_replace(template, pattern, replacement)
    return template
