"""Detect credentials and use ownership counts to distinguish live secrets from examples.

A string found in many owners' repositories was copied from documentation, while a random-looking
string with a single owner is probably a real key. Each candidate is therefore hashed, and its
distinct repositories and owners are counted across the corpus. Only built-in expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import DOC_KEY_COLUMN, select_with_doc_key, empty_if_null
from gaugehouse.llm.spans import SPAN_FIELDS, SpanPattern, to_spans, find_matches
from gaugehouse.operators.joins import lookup_join
from gaugehouse.sources.scratch import Scratch, materialize

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Documented API key prefixes of common services.
_SERVICE_PREFIXES = (
    "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|hf_|npm_"
)
# Common placeholders used instead of a real key.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|password|123456|(.)\1{5}"

PATTERNS = (
    SpanPattern(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(_extract_assigned_value(match)) >= 6,
        certain=True,
    ),
    SpanPattern("access", "AKIA[A-Z0-9]{16,}", certain=True),
    SpanPattern("hex", "[0-9a-f]{24,}", certain=True),
    SpanPattern("url", r"://[^\s/:@]{1,64}:[^\s/:@]{6,128}@"),
    SpanPattern(
        "opaque",
        r"(?<![\w+/.-])[\w+/-]{20}[\w+/.-]*[\w+/-]=*",
        lambda m: _is_opaque_token(m),
    ),
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Repository and owner column names, and the thresholds for treating a secret as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per input row, with spans sorted by start, then ``PATTERNS``.

    Each span has ``start`` and ``end`` in code points, ``kind``, ``certain``, ``n_repositories``,
    ``n_owners`` and a ``verdict``. The verdict is the first that applies: ``example`` if widely
    copied, ``placeholder`` if it does not look random, ``live`` if it has one owner, otherwise
    ``shared``. Matches of ``certain`` patterns are always reported, others only if live or shared.
    Null counts as one owner or repository. Raw secret values are never stored or returned.
    """
    ownership_cols = F.col(ownership.repository).alias("repository"), F.col(
        ownership.owner
    ).alias("owner")
    matches = select_with_doc_key(documents, *ownership_cols).select(
        DOC_KEY_COLUMN,
        "repository",
        "owner",
        F.inline(find_matches(F.col("text"), PATTERNS)),
    )
    value = F.when(
        F.col("kind") == "assign", _extract_assigned_value(F.col("match"))
    ).otherwise(F.col("match"))
    hashed = matches.withColumns(
        {"secret": F.unhex(F.sha2(value, 256)), "looks_random": _looks_random(value)}
    )
    is_widespread = (F.col("n_owners") >= ownership.example_owners) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_widespread, EXAMPLE)
        .when(~F.col("looks_random"), PLACEHOLDER)
        .when(F.col("n_owners") == 1, LIVE)
        .otherwise(SHARED)
    )
    with Scratch(documents.sparkSession) as scratch:
        candidates = scratch.store(hashed.drop("match", "before", "after"))
        ownership_counts = scratch.store(_count_repos_and_owners(candidates))
        with_counts = lookup_join(
            candidates,
            ownership_counts,
            ["secret"],
            spread_by=[DOC_KEY_COLUMN, "start"],
        )
        findings = with_counts.withColumn("verdict", verdict).filter(
            F.col("certain") | F.col("verdict").isin(LIVE, SHARED)
        )
        document_spans = materialize(_collect_document_spans(findings))
    joined = select_with_doc_key(documents).join(document_spans, DOC_KEY_COLUMN, "left")
    return joined.select(
        f"{DOC_KEY_COLUMN}.doc_id", empty_if_null("spans").alias("spans")
    )


def _count_repos_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret, aggregating map-side at each step."""
    return (
        candidates.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def _collect_document_spans(findings: DataFrame) -> DataFrame:
    """Collect ``spans`` per document, deduplicating those that come from duplicate rows."""
    extra_fields = ("n_repositories", "n_owners", "verdict")
    matches = F.collect_set(F.struct(*SPAN_FIELDS, *extra_fields)).alias("matches")
    spans = to_spans(F.col("matches"), *extra_fields).alias("spans")
    return findings.groupBy(DOC_KEY_COLUMN).agg(matches).select(DOC_KEY_COLUMN, spans)


def _extract_assigned_value(match: Column) -> Column:
    return F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)


def _is_opaque_token(token: Column) -> Column:
    """Check for a known service prefix, or a mix of digits and letters unlike an identifier's."""
    is_mixed = F.regexp_count(token, F.lit("[0-9][A-Z]|[A-Z][0-9]")) >= 3
    return token.rlike(rf"\A(?:{_SERVICE_PREFIXES})") | is_mixed


def _looks_random(value: Column) -> Column:
    n_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    is_one_word = value.rlike(r"\A(?:[a-z_.-]+|[A-Z_]+)\z")
    return (n_distinct_chars >= 6) & ~is_one_word & ~value.rlike(_PLACEHOLDER_PATTERN)
