"""Verify that salted joins (large corpora) give the same results as broadcast joins (small ones)."""

import pytest

from gaugehouse.llm.decontamination import find_leaks
from gaugehouse.llm.secret_scan import scan_secrets
from gaugehouse.llm.simhash import drop_near_duplicates
from gaugehouse.llm.substrings import remove_repeats
from gaugehouse.operators import joins
from tests.llm.corpora import documents, random_words, table, sort_rows

# The credential is fake.
DUPLICATE_TEXT = " ".join([*random_words(0, 60), "token=q7Zk2mW9xT4b"])
DUPLICATE_DOCUMENTS = [(doc_id, DUPLICATE_TEXT) for doc_id in range(100)]
UNIQUE_DOCUMENTS = [
    (doc_id, " ".join(random_words(doc_id, 60))) for doc_id in range(100, 300)
]


@pytest.fixture
def corpus(spark, monkeypatch):
    """Disable broadcast joins and return a corpus where a third of the documents are duplicates."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    return documents(spark, DUPLICATE_DOCUMENTS + UNIQUE_DOCUMENTS)


def expected_by_doc_id(duplicate_value, unique_value):
    return dict.fromkeys(dict(DUPLICATE_DOCUMENTS), duplicate_value) | dict.fromkeys(
        dict(UNIQUE_DOCUMENTS), unique_value
    )


def test_deduplication_keeps_one_copy(corpus):
    deduplicated_df = drop_near_duplicates(
        corpus.union(corpus.filter("doc_id IN (0, 1, 100)"))
    )
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        [DUPLICATE_DOCUMENTS[0], *UNIQUE_DOCUMENTS]
    )


def test_hot_key_passage_is_removed_from_every_duplicate(corpus):
    removed_counts_df = remove_repeats(corpus).select("doc_id", "n_removed")
    assert sort_rows(removed_counts_df) == sort_rows(expected_by_doc_id(61, 0).items())


def test_hot_key_secret_is_counted_once_per_repository(corpus):
    counts_df = scan_secrets(corpus).select("doc_id", "spans.n_repositories")
    assert sort_rows(counts_df) == sort_rows(expected_by_doc_id([100], []).items())


def test_hot_key_benchmark_item_is_detected_in_every_duplicate(spark, corpus):
    benchmark_df = table(
        spark, [(7, " ".join(random_words(0, 20)))], "item_id long, text string"
    )
    leaks_df = find_leaks(corpus, benchmark_df).select("doc_id", "leaks.item_id")
    assert sort_rows(leaks_df) == sort_rows(expected_by_doc_id([7], []).items())
