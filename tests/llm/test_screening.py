import pytest

from gaugehouse.llm import screening
from gaugehouse.llm.corpus import (
    DOC_KEY_COLUMN,
    select_with_doc_key,
    unwrap_rows,
    wrap_rows,
)
from gaugehouse.operators import joins
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, sort_rows


@pytest.mark.parametrize("filter_words", [1, screening.FILTER_WORDS])
def test_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(screening, "FILTER_WORDS", filter_words)
    matched = [*EDGE_CASE_DOCUMENTS[3:7], *((doc_id, "found") for doc_id in range(50))]
    unmatched = [
        *EDGE_CASE_DOCUMENTS[:3],
        EDGE_CASE_DOCUMENTS[7],
        *((doc_id, "other") for doc_id in range(50)),
    ]
    wrapped_df = wrap_rows(documents(spark, matched + unmatched))
    findings_df = select_with_doc_key(documents(spark, set(matched))).select(
        DOC_KEY_COLUMN
    )
    for join_fn, expected in (
        (screening.with_findings, matched),
        (screening.without_findings, unmatched),
    ):
        assert sort_rows(unwrap_rows(join_fn(wrapped_df, findings_df))) == sort_rows(
            documents(spark, expected)
        )


def test_bloom_filter_has_low_false_positive_rate(spark, monkeypatch):
    # Match the load factor of the full-size filter with five million keys.
    monkeypatch.setattr(screening, "FILTER_WORDS", 1024)
    candidates_df, _ = screening.split_by_possible_findings(
        spark.range(105_000), spark.range(5000), "id"
    )
    assert 5000 <= candidates_df.count() < 5000 + 2000
