import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugehouse.llm import decontamination, queries
from gaugehouse.llm.decontamination import MatchRule, drop_contaminated, find_leaks
from gaugehouse.llm.majority import with_majority_bits
from gaugehouse.operators import joins
from tests.comparison import get_dataset_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_exported_rows,
    random_words,
    table,
    sort_rows,
)
from tests.llm.definitions import bitwise_majority, signed, word_hash

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("slots", [1, 2, 3, 4, 6, 18, 48])
def test_adder_tree_computes_bitwise_majority_for_every_array_length(spark, slots):
    rng = random.Random(slots)
    arrays = [
        [rng.getrandbits(64) for _ in range(n % slots + 1)] for n in range(4 * slots)
    ]
    hashes_df = table(
        spark, enumerate(list(map(signed, a)) for a in arrays), "id int, h array<long>"
    )
    actual = dict(with_majority_bits(hashes_df, "h", slots, "most").collect())
    assert actual == {
        row_id: signed(bitwise_majority(hashes)) for row_id, hashes in enumerate(arrays)
    }


def test_detects_items_of_every_length_at_every_offset(spark):
    items = {
        size: [f"i{size}x{n}" for n in range(size)] for size in (*range(1, 60), 300)
    }
    cases = [(size, offset) for size in items for offset in range(9)]
    texts = [
        " ".join(
            random_words(1, offset) + items[n] + random_words(2, offset % 2)
        ).upper()
        for n, offset in cases
    ]
    benchmark_df = table(
        spark, [(size, ", ".join(words)) for size, words in items.items()], ITEMS_SCHEMA
    )
    results = (
        find_leaks(documents(spark, enumerate(texts)), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.leaks for row in results] == [
        [(size, offset, size, 1.0)] for size, offset in cases
    ]


# A 2000-byte broadcast threshold fits one item's index, but not its variants.
@pytest.mark.parametrize(
    ("blocks", "broadcast_bytes"), [(4, 10**6), (8, 10**6), (4, 2000)]
)
def test_every_window_within_hamming_radius_is_a_candidate(
    spark, monkeypatch, blocks, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    item = [f"word{i}" for i in range(28)]
    texts = [[*item[:12], f"other{i}", *item[13:25]] for i in range(200)]

    def simhash(words):
        return bitwise_majority(
            xxh64_intdigest(b.encode(), word_hash(a)) for a, b in pairwise(words)
        )

    def is_within_radius(words):
        distances = (
            (simhash(words) ^ simhash(item[start : start + 25])).bit_count()
            for start in range(4)
        )
        return min(distances) <= rule.radius

    rule = MatchRule(blocks=blocks, min_similarity=0.0)
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(
        docs_df, table(spark, [(1, " ".join(item))], ITEMS_SCHEMA), rule
    ).orderBy("doc_id")
    expected = [is_within_radius(words) for words in texts]
    assert [row.contaminated for row in leaks_df.collect()] == expected
    assert 20 < sum(expected) < 180


def test_exact_copy_is_detected_only_via_similar_fingerprint(spark, monkeypatch):
    text = " ".join(random_words(6, 40))
    build_index = decontamination._index

    def is_detected(flipped_bits):
        perturbed_fingerprint = F.col("item_fingerprint").bitwiseXOR(
            signed(2**flipped_bits - 1)
        )
        monkeypatch.setattr(
            decontamination,
            "_index",
            lambda *args: build_index(*args).withColumn(
                "item_fingerprint", perturbed_fingerprint
            ),
        )
        leaks_df = find_leaks(
            documents(spark, [(1, text)]), table(spark, [(1, text)], ITEMS_SCHEMA)
        )
        return leaks_df.first().contaminated

    assert is_detected(MatchRule().radius)
    assert not is_detected(64)


def brute_force_passage_matches(texts, items, rule):
    """Yield the best passage for each (document, item) pair that meets ``rule.min_similarity``.

    Ties are resolved by taking the earliest passage.
    """

    def get_shingles(words):
        starts = range(max(len(words) - rule.shingle_words + 1, 1))
        return {tuple(words[start : start + rule.shingle_words]) for start in starts}

    def sum_idf(shingles):
        return math.fsum(
            math.log1p(len(items) / shingle_counts[shingle]) for shingle in shingles
        )

    shingle_counts = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )
    for item_id, item in enumerate(items):
        item_shingles = get_shingles(item)
        for doc_id, words in enumerate(texts):
            passages = [words[start : start + len(item)] for start in range(len(words))]
            scores = [
                sum_idf(item_shingles & get_shingles(passage)) for passage in passages
            ]
            start, similarity = scores.index(max(scores)), round(
                max(scores) / sum_idf(item_shingles), 12
            )
            if similarity >= rule.min_similarity:
                yield (doc_id, item_id), (
                    start,
                    len(passages[start]),
                    pytest.approx(similarity),
                )


def assert_matches_brute_force(spark, texts, items, rule):
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    rows = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))), benchmark_df, rule
    ).collect()
    actual = {
        (row.doc_id, leak.item_id): tuple(leak)[1:]
        for row in rows
        for leak in row.leaks
    }
    expected = dict(brute_force_passage_matches(texts, items, rule))
    assert len(actual) == len(expected) > 100
    assert actual == expected


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1])
def test_near_duplicate_detection_matches_brute_force(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    items = [random_words(size, size) for size in (3, 5, *range(15, 60, 3), 120)]
    items += [random_words(200, 12) + random_words(201 + n, 25) for n in range(4)]
    texts = []
    for item in items * 2:
        edit_pos = rng.randrange(len(item))
        truncated_length = math.ceil(0.85 * len(item))
        # Generate synthetic near-duplicates of the item.
        for variant in (
            [*item[:edit_pos], "edited", *item[edit_pos + 1 :]],
            [*item[:edit_pos], "added", *item[edit_pos:]],
            item[:edit_pos] + item[edit_pos + 1 :],
            item[edit_pos:] + item[:edit_pos],
            item[:truncated_length],
            item[-truncated_length:],
            item[:edit_pos] + random_words(300, 30) + item[edit_pos:],
        ):
            texts.append(
                random_words(301, rng.randrange(50))
                + variant
                + random_words(302, rng.randrange(3))
            )
    assert_matches_brute_force(
        spark, texts + [item[1:] for item in items], items, MatchRule()
    )


@pytest.mark.parametrize("min_similarity", [0.5, 0.8])
def test_detects_near_duplicates_with_evenly_spaced_edits(spark, min_similarity):
    items = [
        random_words(size, size, vocabulary=(5000, 30, 6)[size % 3])
        for size in range(14, 70, 4)
    ]
    texts = []
    for item in items:
        for num_chunks in range(1, 7):
            boundaries = [len(item) * n // num_chunks for n in range(num_chunks + 1)]
            chunks = [item[start:end] for start, end in pairwise(boundaries)]
            # Generate synthetic near-duplicates of the item.
            texts.append(sum(reversed(chunks), []))
            texts.append(sum((chunk[:-1] for chunk in chunks), []))
            texts.append(sum(([*chunk, "added"] for chunk in chunks), []))
            texts.append(sum(([*chunk[:-1], "edited"] for chunk in chunks), []))
    rule = MatchRule(radius=0, min_similarity=min_similarity)
    assert_matches_brute_force(spark, texts, items, rule)


def test_duplicate_shingles_count_once_per_passage(spark):
    rng = random.Random(1)
    items = [rng.choices("abc", k=size) for size in range(1, 30, 2)]
    texts = [rng.choices("abc", k=size) for size in range(1, 90)]
    assert_matches_brute_force(spark, texts, items, MatchRule(shingle_words=3))


def test_drops_near_duplicates_but_keeps_reordered_text_and_boilerplate(spark):
    item = random_words(3, 80)
    boilerplate = random_words(4, 40)
    questions = [
        (10 + n, " ".join(boilerplate + random_words(10 + n, 8))) for n in range(30)
    ]
    edge_case_items = [(2, None), (3, " ?! "), (1, " ".join(item)), (1, " ".join(item))]
    clean = [
        *EDGE_CASE_DOCUMENTS,
        (1, " ".join(reversed(item))),
        (2, " ".join(boilerplate + random_words(99, 8))),
    ]
    contaminated = [
        (3, " ".join([*item[:70], "edited", *item[71:]])),
        (None, " ".join(random_words(5, 100_000) + item)),
        (-5, questions[0][1]),
    ]
    benchmark_df = table(spark, questions + edge_case_items, ITEMS_SCHEMA)
    decontaminated_df = drop_contaminated(
        documents(spark, clean + contaminated), benchmark_df
    )
    assert sort_rows(decontaminated_df) == sort_rows(documents(spark, clean))


def test_leak_report_matches_substring_search(spark):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        (item_id, normalize(text))
        for item_id, text in read_exported_rows("benchmark", "item_id", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_exported_rows("documents", "doc_id", "text")
    }
    expected = {
        doc_id: ",".join(str(i) for i, item in items if item in text)
        for doc_id, text in texts.items()
    }
    report_df = queries.benchmark_leaks(spark, get_dataset_path("sf0.01"))
    assert dict(report_df.select("doc_id", "item_ids").collect()) == expected
    assert any(expected.values())


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "some words")]), (EDGE_CASE_DOCUMENTS, [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, rows, items):
    leaks_df = find_leaks(documents(spark, rows), table(spark, items, ITEMS_SCHEMA))
    assert [tuple(row)[1:] for row in leaks_df.collect()] == [(False, 0, [])] * len(
        rows
    )
