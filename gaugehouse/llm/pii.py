"""PII detection and redaction using high-recall patterns and gradient-boosted trees.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are always
reported. Looser patterns generate additional candidate spans, which may overlap. The model scores
each on format and context features, and reports those that meet the calibrated threshold for their
kind. Matching, scoring and masking all run per row in the JVM, in a single scan with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.boosted_trees import BoostedTrees
from gaugehouse.llm.corpus import (
    DOC_KEY_COLUMN,
    select_with_doc_key,
    empty_if_null,
    unwrap_with_text,
    wrap_rows,
)
from gaugehouse.llm.pii_examples import NON_PII_CUES, PII_CUES
from gaugehouse.llm.spans import SpanPattern, to_spans, find_matches, mask_matches
from gaugehouse.sources.scratch import Scratch

_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard"
# Weight of recall relative to precision: missing PII is worse than masking a false positive.
_RECALL_WEIGHT = 4
_SCORE_STEPS = 50
_ROWS_PER_TASK = 50_000


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    def to_luhn_term(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), to_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(12, 19) & _passes_luhn(match)


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# Lookbehinds and possessive quantifiers keep matching linear and stack-safe on very long runs.
PATTERNS = (
    SpanPattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
        needs="@",
    ),
    SpanPattern(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, certain=True, needs="[0-9]"
    ),
    SpanPattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, certain=True),
    SpanPattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, certain=True),
    SpanPattern("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", needs="[0-9]"),
    SpanPattern(
        "account",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3})(?![0-9])",
        needs="[0-9]",
    ),
    SpanPattern(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        needs="[0-9]",
    ),
    SpanPattern(
        "birthdate", r"\b[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}\b", needs="[0-9]"
    ),
    SpanPattern(
        "number", r"(?<![\w(])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,11}\b", needs="[0-9]"
    ),
    SpanPattern("device", r"\b\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){3,7}\b", needs=":"),
    SpanPattern(
        "address",
        rf"\b[0-9]{{1,5}}(?: [A-Z][a-z]+){{1,3}} (?:{_STREET_SUFFIXES})\b",
        needs="[0-9]",
    ),
    SpanPattern(
        "contact",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=r"[\[(]at",
    ),
)


@dataclass(frozen=True)
class PiiModel:
    """A gradient-boosted tree classifier with a decision threshold for each candidate kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def train(examples: DataFrame, max_candidates: int = 200_000) -> PiiModel:
    """Train a model on documents whose ``spans`` (``start``, ``end``) annotate all their PII.

    The trees are fitted on at most ``max_candidates`` candidates from two thirds of the documents.
    Thresholds are calibrated on all candidates in the held-out third; missing kinds default to 0.5.
    """
    candidates_df = select_with_doc_key(
        examples, empty_if_null("spans").alias("marked")
    ).select(
        DOC_KEY_COLUMN,
        "marked",
        F.explode(find_matches(F.col("text"), PATTERNS)).alias("candidate"),
    )
    start = F.col("candidate.start")
    end = F.col("candidate.end")

    def covers_candidate(span: Column) -> Column:
        overlap = F.least(span["end"], end) - F.greatest(span["start"], start)
        return overlap >= 0.8 * F.greatest(span["end"] - span["start"], end - start)

    labelled_df = candidates_df.filter("NOT candidate.certain").select(
        "candidate.kind",
        _build_features(F.col("candidate")).alias("features"),
        F.exists("marked", covers_candidate).cast("double").alias("label"),
        (F.pmod(F.hash(DOC_KEY_COLUMN), F.lit(3)) == 0).alias("held_out"),
        F.xxhash64(DOC_KEY_COLUMN, "candidate.pattern_no", start).alias("draw"),
    )
    with Scratch(examples.sparkSession) as scratch:
        labelled_df = scratch.store(labelled_df)
        train_df = scratch.store(
            labelled_df.filter("NOT held_out").orderBy("draw").limit(max_candidates)
        )
        train_count = train_df.count()
        if not train_count:
            raise ValueError("the examples hold no candidate to learn from")
        classifier = GBTClassifier(
            maxIter=10, maxDepth=5, stepSize=0.4, minInstancesPerNode=3, seed=1
        )
        features_df = train_df.withColumn("features", array_to_vector("features"))
        trees = BoostedTrees.of(
            classifier.fit(features_df.repartition(train_count // _ROWS_PER_TASK + 1))
        )
        score = trees.probability(F.col("features"))
        return PiiModel(
            trees,
            _select_thresholds(
                labelled_df.filter("held_out").withColumn("score", score)
            ),
        )


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each input row.

    Spans are sorted by start offset, then by ``PATTERNS`` order. Each has ``start`` and ``end`` in
    code points, ``kind``, ``certain`` and ``score`` (1 if ``certain``). Null or empty text yields
    no spans.
    """
    spans = to_spans(F.col("accepted"), "score").alias("spans")
    return _with_accepted_matches(select_with_doc_key(documents), model).select(
        f"{DOC_KEY_COLUMN}.doc_id", spans
    )


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span with a placeholder like ``[EMAIL]``. Rows without PII are unchanged."""
    matches_df = _with_accepted_matches(wrap_rows(documents), model)
    return unwrap_with_text(matches_df, mask_matches(F.col("text"), F.col("accepted")))


def _with_accepted_matches(df: DataFrame, model: PiiModel) -> DataFrame:
    """Add an ``accepted`` column of the matches classified as PII, each with its ``score``."""
    thresholds = F.lit(
        [model.thresholds.get(pattern.kind, 0.5) for pattern in PATTERNS]
    )

    def score_match(match: Column) -> Column:
        probability = model.trees.probability(_build_features(match))
        return match.withField(
            "score", F.when(match["certain"], 1.0).otherwise(probability)
        )

    def meets_threshold(match: Column) -> Column:
        return match["score"] >= thresholds[match["pattern_no"]]

    matches_df = df.withColumn("matches", find_matches(F.col("text"), PATTERNS))
    return matches_df.withColumn(
        "accepted", F.filter(F.transform("matches", score_match), meets_threshold)
    )


def _build_features(candidate: Column) -> Column:
    match = candidate["match"]
    left_context = F.lower(candidate["before"])
    right_context = candidate["after"]
    format_features = [
        candidate["pattern_no"],
        F.length(match),
        *[
            F.regexp_count(match, F.lit(chars))
            for chars in ("[0-9]", "[A-Za-z]", " ", "-", r"\.")
        ],
        F.length(F.regexp_extract(match, "[0-9]+", 0)),
        match.rlike(r"\A[(0]"),
        _passes_luhn(match),
    ]
    context_features = [
        left_context.rlike(rf"\b(?:{'|'.join(PII_CUES)})\b"),
        left_context.rlike(rf"\b(?:{'|'.join(NON_PII_CUES)})\b"),
        left_context.rlike(r"[a-z0-9][./_-]?\z"),
        right_context.rlike(r"\A[./_-]?[A-Za-z0-9]"),
    ]
    return F.array(
        [feature.cast("double") for feature in (*format_features, *context_features)]
    )


def _select_thresholds(scored_df: DataFrame) -> dict[str, float]:
    """Select the threshold with the best weighted F-score per kind. Ties go to the nearest to 0.5."""
    threshold_grid = F.lit([step / _SCORE_STEPS for step in range(1, _SCORE_STEPS)])
    is_predicted_pii = F.col("score") >= F.col("threshold")
    is_pii = F.col("label") == 1
    f_score = F.try_divide(
        F.count_if(is_predicted_pii & is_pii),
        _RECALL_WEIGHT * F.count_if(is_pii) + F.count_if(is_predicted_pii),
    )
    best_threshold = F.max_by(
        "threshold", F.struct("quality", -F.abs(F.col("threshold") - 0.5), "threshold")
    )
    by_threshold = scored_df.withColumn("threshold", F.explode(threshold_grid)).groupBy(
        "kind", "threshold"
    )
    return dict(
        by_threshold.agg(f_score.alias("quality"))
        .groupBy("kind")
        .agg(best_threshold)
        .collect()
    )
