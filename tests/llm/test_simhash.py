import random
from itertools import product

import numpy as np
import pytest

from gaugehouse.llm.components import connected_components
from gaugehouse.llm.pigeonhole import (
    allocate_thresholds,
    group_bits,
    find_near_duplicate_edges,
)
from gaugehouse.llm.simhash import drop_near_duplicates, group_near_duplicates
from gaugehouse.session import preferring
from gaugehouse.sources.scratch import Scratch
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_exported_rows,
    random_words,
    table,
    sort_rows,
)
from tests.llm.definitions import (
    groups,
    bitwise_majority,
    signed,
    word_hash,
    split_words,
)


def fingerprint(text):
    words = split_words((text or "").encode().lower().decode())
    shingle_starts = range(max(len(words) - 2, bool(words)))
    return signed(
        bitwise_majority(word_hash(" ".join(words[i : i + 3])) for i in shingle_starts)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    values = np.array(sorted(fingerprints))
    hamming_distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    return values[np.argwhere(hamming_distances <= max_distance)].tolist()


def test_near_duplicate_groups_match_brute_force(spark):
    overlapping_texts = [
        " ".join(random_words(1, 900)[shift : shift + 600])
        for shift in range(0, 120, 2)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *read_exported_rows("documents", "doc_id", "text")[:400],
    ]
    rows += enumerate(
        [
            *overlapping_texts,
            " ".join(random_words(2, 70_000)),
            "Éa B",
            "Éa\x0bb",
            "éa b",
        ],
        5000,
    )
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = groups(
        brute_force_near_pairs({value for _, value in doc_fingerprints}, 3)
    )

    def min_doc_id(group):
        return min(
            (i for i, value in doc_fingerprints if value in group and i is not None),
            default=None,
        )

    expected = [
        (doc_id, value, min_doc_id(components[value]))
        for doc_id, value in doc_fingerprints
    ]
    assert sort_rows(group_near_duplicates(documents(spark, rows))) == sort_rows(
        expected
    )
    assert max(map(len, components.values())) > 3


@pytest.mark.parametrize(("distance", "partitions"), [(3, None), (3, 2), (4, 3)])
def test_edges_preserve_connectivity_in_skewed_buckets(spark, distance, partitions):
    rng = random.Random(distance)
    fingerprints = {
        signed(
            centre
            ^ sum(1 << bit for bit in rng.sample(range(width), rng.randint(2, 6)))
        )
        for centre, width in [(rng.getrandbits(64), width) for width in (24, 40, 64)]
        for _ in range(900)
    }
    with Scratch(spark) as scratch:
        fingerprints_df = scratch.store(
            table(spark, zip(fingerprints), "fingerprint long")
        )
        edges = find_near_duplicate_edges(
            fingerprints_df, distance, scratch, partitions, tile_side=100
        )
        edges = edges.distinct().collect()
    assert groups(edges) == groups(
        (a, b) for a, b in brute_force_near_pairs(fingerprints, distance) if a != b
    )


def test_allocate_thresholds_picks_lowest_cost_valid_allocation():
    rng = np.random.default_rng(1)
    costs = [
        np.vstack([np.zeros(50), (rng.random((4, 50)) ** 4).cumsum(0)])
        for _ in range(3)
    ]
    valid_allocations = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T.tolist()):
        total_costs = {
            c: sum(costs[n][t + 1, query] for n, t in enumerate(c))
            for c in valid_allocations
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(1).integers(0, 2, (500, 4)), 16)
    assert sorted(map(sorted, group_bits(bits.T @ bits, 500, 4))) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_connected_components_span_multiple_tasks(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, 1000 + n) for n in range(1, 300)]
    edges = chain + star + [(-n, -n - 1) for n in range(1, 100, 2)]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with Scratch(spark) as scratch, preferring(spark, no_coalesce_conf):
        labels = connected_components(
            table(spark, edges, "a long, b long"), scratch, 200
        ).collect()
    assert groups(labels) == groups(edges)
    assert (
        len(labels) == len(groups(edges)) and len({label for _, label in labels}) == 52
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = " ".join(random_words(3, 400))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, text),
        (7, text),
        (8, text.upper()),
        (9, text + " "),
    ]
    expected = {*EDGE_CASE_DOCUMENTS, (7, text)} - {(-1, None), (-2, "")}
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert sort_rows(deduplicated_df) == sort_rows(documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
