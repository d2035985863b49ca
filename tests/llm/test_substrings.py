import random
from collections import Counter

import numpy as np
import pytest

from gaugehouse.llm.recompression import find_anchors, compute_window_hashes
from gaugehouse.llm.substrings import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_exported_rows,
    random_words,
    sort_rows,
)
from tests.llm.definitions import word_hash, split_words


def reference_substring_dedup(rows, window):
    tokenized_docs = [tuple(split_words(text)) for _, text in rows]
    ngrams_by_doc = [
        [doc[i : i + window] for i in range(len(doc) - window + 1)]
        for doc in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, doc_ngrams in zip(
        rows, tokenized_docs, ngrams_by_doc, strict=True
    ):
        removed_indices = {
            i + n
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), " ".join(remaining_words)


def generate_repetitive_words(seed, vocabulary_size, num_segments):
    """Generate words with runs, periodic patterns and copied passages about one window long."""
    rng = random.Random(seed)
    source = random_words(0, 1500, vocabulary_size)
    words = []
    for _ in range(num_segments):
        start = rng.randrange(len(source))
        period = rng.choice([1, 2, 3, 7, 50, 50, 50])
        words += (source[start : start + period] * 50)[: rng.randint(1, 50)]
        words += random_words(rng.random(), rng.randint(0, 20), vocabulary_size)
    return words


@pytest.mark.parametrize("vocabulary", [2, 5, 1000])
@pytest.mark.parametrize("window", [1, 8, 35])
def test_duplicate_windows_share_an_anchor_but_not_a_passage(vocabulary, window):
    word_hashes = np.array(
        [word_hash(word) for word in generate_repetitive_words(1, vocabulary, 1500)],
        np.uint64,
    )
    anchors, is_passage_start = find_anchors(
        word_hashes, compute_window_hashes(word_hashes, window)
    )
    windows = [word_hashes[i : i + window].tobytes() for i in range(len(anchors))]
    assert (
        len(set(zip(windows, anchors, strict=True))) == len(set(windows)) < len(windows)
    )
    assert len(set(zip(windows, is_passage_start.cumsum(), strict=True))) == len(
        windows
    )


def test_random_text_produces_few_passages():
    word_hashes = np.array(
        [word_hash(word) for word in random_words(1, 20_000)], np.uint64
    )
    assert (
        find_anchors(word_hashes, compute_window_hashes(word_hashes, 35))[1].mean()
        < 0.125
    )


@pytest.mark.parametrize("window", [6, 35])
def test_remove_repeats_matches_reference_implementation(spark, window):
    long_doc = random_words(1, 70_000)
    tokenized_docs = [
        *(
            generate_repetitive_words(seed, vocabulary, 6)
            for seed in range(40)
            for vocabulary in (3, 1000)
        ),
        long_doc,
        long_doc[2**16 - 20 : 2**16 + 20],
        long_doc[100 : 100 + window],
        long_doc[200 : 199 + window],
        ["run"] * window,
        ["longer"] * (window + 1),
    ]
    duplicate_text = " ".join(random_words(2, 50))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(map("\t ".join, tokenized_docs)),
        (None, duplicate_text),
        (None, duplicate_text),
    ]
    rows += read_exported_rows("documents", "doc_id", "text", size="sf0.001")
    result_df = remove_repeats(documents(spark, rows), window).drop("removed")
    assert sort_rows(result_df) == sort_rows(reference_substring_dedup(rows, window))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
