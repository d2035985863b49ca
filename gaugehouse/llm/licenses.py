"""Licence recognition by sentence rules, in built-in expressions and without a shuffle.

Sentences with a legal term are normalised and mapped to the identifiers of known sentences. The
document's sequence of identifiers is then matched against ordered rules. Mentioning a licence is
thus not granting it, and a licence with a clause removed, moved or added is not taken for the
original.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import bind, empty_if_null, text_or_empty
from gaugehouse.llm.license_rules import (
    CATEGORIES,
    LEGAL_TERMS_PATTERN,
    RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Licence texts wrap their lines, and write "v. 2.0".
_SENTENCE_END = r"\.\s++(?![0-9])|\n[^\p{L}\p{N}\n]*+\n"
# An SPDX line may join several licences. Each is then read as if it had a tag of its own.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_OPERATOR = rf" (?:OR|AND) (?<={_SPDX_TAG}.{{1,200}})"


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_terms: str = LEGAL_TERMS_PATTERN,
) -> DataFrame:
    """Per input row: ``doc_id``, its ``licenses``, their ``category`` and its ``sentence_ids``.

    Licences are listed once, as they appear. The category is the strictest among them, ``unknown``
    if the legal sentences fit no rule, and ``none`` without such sentences, as for a null or empty
    text. A sentence is legal if the regex ``legal_terms`` occurs in it, so sentences of your own
    may need further terms. A legal sentence that is not known has the identifier ``unknown``.
    """
    identified = documents.select(
        "doc_id",
        _extract_sentence_ids(text_or_empty(), sentences, legal_terms).alias(
            "sentence_ids"
        ),
    )
    sequence = F.concat(F.lit("<"), F.array_join("sentence_ids", "><"), F.lit(">"))
    outcomes = [
        (
            _build_rule_regex(rule),
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(rule.category).alias("category"),
            ),
        )
        for rule in rules
    ]
    strictest = [
        F.when(F.array_contains("matched.category", category), category)
        for category in (*reversed(CATEGORIES), RESERVED)
    ]
    unmatched = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    return identified.withColumn(
        "matched", _classify_matches(sequence, outcomes)
    ).select(
        "doc_id",
        F.array_distinct("matched.license").alias("licenses"),
        F.coalesce(*strictest, unmatched).alias("category"),
        "sentence_ids",
    )


def _extract_sentence_ids(
    text: Column, sentences: Mapping[str, str], legal_terms: str
) -> Column:
    known = [(rf"\b{regex}\b", F.lit(name)) for name, regex in sentences.items()]

    def identifiers(sentence: Column) -> Column:
        tagged = F.regexp_replace(sentence, _SPDX_OPERATOR, f" {_SPDX_TAG} ")
        words = F.regexp_replace(F.lower(tagged), r"[^\p{L}\p{N}]+", " ")
        found = _classify_matches(
            F.replace(words, F.lit("licenc"), F.lit("licens")), known
        )
        return bind(
            found, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN]))
        )

    legal = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(legal_terms)
    )
    return empty_if_null(
        F.when(text.rlike(legal_terms), F.flatten(F.transform(legal, identifiers)))
    )


def _classify_matches(text: Column, meanings: Sequence[tuple[str, Column]]) -> Column:
    """The meaning of every match in the text, left to right. At one place the first regex wins."""

    def meaning(match: Column) -> Column:
        return F.coalesce(
            *[F.when(match.rlike(rf"\A{regex}\z"), v) for regex, v in meanings]
        )

    any_known = "|".join(regex for regex, _ in meanings)
    return F.transform(F.regexp_extract_all(text, F.lit(any_known), 0), meaning)


def _build_rule_regex(rule: LicenseRule) -> str:
    steps = (step.partition("?") for step in rule.sentences.split())
    return "".join(f"(?:<{re.escape(name)}>){optional}" for name, optional, _ in steps)
