"""Tests for PII detection and redaction. All personal data is synthetic."""

import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from gaugehouse.llm import pii
from gaugehouse.llm.boosted_trees import BoostedTrees
from gaugehouse.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_exported_rows,
    table,
    sort_rows,
)
from tests.llm.definitions import find_spans


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(generate_synthetic_examples(spark))


def test_spans_marked_certain_match_reference_rules(spark, model):
    fragments = [
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "_",
        "ab",
        "0",
        "1.2",
        "256",
        "4242",
        "\U0001f600",
    ]
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(fragments, k=150)) for _ in range(400)]
    edge_cases = [
        "a@b.c_d@e.f",
        "0000000000000000000001.2.3.4.5.6.7.8",
        "4242 4242-42424242",
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(random_texts + edge_cases),
        (0, random_texts[0]),
        (None, random_texts[1]),
    ]
    rows += read_exported_rows("documents", "doc_id", "text", size="sf0.001")
    actual = [
        (
            row.doc_id,
            [(span.kind, span.start, span.end) for span in row.spans if span.certain],
        )
        for row in pii.find_pii(documents(spark, rows), model).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_spans(text, PII_RULES)) for doc_id, text in rows
    )


def test_high_recall_and_precision_on_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1000, seed=5)
    predictions_df = pii.find_pii(examples_df, model).selectExpr(
        "doc_id", "size(spans) > 0 AS reported"
    )
    outcomes = sort_rows(
        examples_df.join(predictions_df, "doc_id").select(
            F.size("spans") > 0, "reported"
        )
    )
    true_positives = outcomes.count((True, True))
    assert true_positives / (true_positives + outcomes.count((True, False))) > 0.95
    assert true_positives / (true_positives + outcomes.count((False, True))) > 0.9


def test_redacts_by_format_and_context_and_preserves_other_data(spark, model):
    expected_redactions = {
        "é \U0001f600 jo@example.com, 10.0.0.1": "é \U0001f600 [EMAIL], [IP]",
        "+1 (202) 555-0143 ends it": "[PHONE] ends it",
        "my phone is 2025550143 now": "my phone is [NUMBER] now",
        "both 1234567812345678 8765432187654321.": "both [ACCOUNT] [ACCOUNT].",
        "she was born 1984-03-12 there": "she was born [BIRTHDATE] there",
        "é a@b.co " * 3000: "é [EMAIL] " * 3000,
    }
    non_pii_texts = ["your order is 2025550143 now", "it was published 1984-03-12"]
    non_pii_texts.append("7" * 10**5 + "@" + "a" * 10**5)

    def build_corpus(texts):
        rows = [
            *EDGE_CASE_DOCUMENTS,
            *enumerate([*texts, *non_pii_texts]),
            (-5, next(iter(texts))),
        ]
        return documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    redacted_df = pii.redact_pii(build_corpus(expected_redactions), model)
    assert redacted_df.dtypes == build_corpus(expected_redactions).dtypes
    assert sort_rows(redacted_df) == sort_rows(
        build_corpus(expected_redactions.values())
    )


def test_redaction_scans_text_once_without_shuffle(spark, model, tmp_path, capsys):
    documents(spark, EDGE_CASE_DOCUMENTS).write.parquet(str(tmp_path / "corpus"))
    pii.redact_pii(spark.read.parquet(str(tmp_path / "corpus")), model).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("from_json"),
    ) == (1, 0, 0)
    assert len(re.findall(r"regexp_extract_all\((?:coalesce\()?text#", plan)) == len(
        pii.PATTERNS
    )


def test_boosted_trees_expression_matches_fitted_model(spark):
    rng = random.Random(2)
    points = [[rng.gauss(0, 1e-6), float(rng.randrange(4))] for _ in range(300)]
    labeled_points = [
        (point, float(point[0] * 1e6 + point[1] > rng.gauss(1, 1))) for point in points
    ]
    train_df = table(spark, labeled_points, "point array<double>, label double")
    train_df = train_df.withColumn("features", array_to_vector("point"))
    gbt_model = GBTClassifier(
        maxIter=3, maxDepth=3, minInstancesPerNode=30, seed=1
    ).fit(train_df)
    probability_expr = BoostedTrees.of(gbt_model).probability(F.col("point"))
    for probabilities, score in (
        gbt_model.transform(train_df).select("probability", probability_expr).collect()
    ):
        assert score == pytest.approx(probabilities[1], abs=1e-12)


def test_empty_input_returns_no_rows(spark, model):
    assert pii.find_pii(documents(spark, []), model).collect() == []
    assert pii.redact_pii(documents(spark, []), model).collect() == []
