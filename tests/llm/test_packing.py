import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugehouse.llm import queries
from gaugehouse.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from gaugehouse.llm.tokens import TOKEN_ID_DTYPE, tokenize
from tests.comparison import get_dataset_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_exported_rows,
    random_words,
    table,
    sort_rows,
)

PIECES_SCHEMA = "doc_id long, piece int, length long, offset string"


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def validate_sequence_lengths(packed_df):
    """Assert that each sequence's pieces are contiguous and return their lengths per sequence."""
    lengths_by_sequence = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sum(lengths_by_sequence[row.sequence_id])
        lengths_by_sequence[row.sequence_id].append(row.length)
    return list(lengths_by_sequence.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    fragments = [*" \n\t\xa0\x1c　'sé7.,×ж", "  ", "it", "<|endoftext|>", "\U0001f600"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(200)]
    texts.append(" ".join(random_words(1, 30_000)))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(texts),
        *read_exported_rows("documents", "doc_id", "text")[:50],
    ]

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        lengths = [(len(token_ids) - 1) % 32 + 1] + [32] * ((len(token_ids) - 1) // 32)
        for piece_index, (length, end) in enumerate(
            zip(lengths, accumulate(lengths), strict=True)
        ):
            token_bytes = np.array(
                token_ids[end - length : end], TOKEN_ID_DTYPE
            ).tobytes()
            expected.append((doc_id, piece_index, end - length, length, token_bytes))
    pieces_df = tokenize(documents(spark, rows), get_tokenizer_path(name), 2, 32)
    assert sort_rows(pieces_df) == sort_rows(expected)


def test_sequence_count_is_within_one_percent_of_lower_bound(spark):
    token_counts = list(
        map(
            sum,
            validate_sequence_lengths(
                queries.packed_pieces(spark, get_dataset_path("sf0.01"))
            ),
        )
    )
    assert max(token_counts) <= 1024
    assert len(token_counts) <= 1.01 * sum(token_counts) / 1024


def test_capacity_limits_are_enforced_in_every_pool(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([n, 7, None]), 0, rng.randint(1, 100), "x") for n in range(2000)
    ]
    capacity = SequenceCapacity(tokens=100, documents=3, attention=0.4)
    packed_lengths = validate_sequence_lengths(
        pack_pieces(table(spark, rows, PIECES_SCHEMA), capacity, pieces_per_pool=300)
    )
    assert sorted(sum(packed_lengths, [])) == sorted(row[2] for row in rows)
    for lengths in packed_lengths:
        assert sum(lengths) <= 100 and len(lengths) <= 3
        assert len(lengths) == 1 or sum(length**2 for length in lengths) <= 4000


@pytest.mark.parametrize(("weights", "opener"), [((1, 0, 0), 1), ((0, 0, 1), 0)])
def test_weights_determine_best_fit_sequence(weights, opener):
    assignments, _ = pack_best_fit(
        np.array([70, 40, 40, 10]), SequenceCapacity(tokens=100, weights=weights)
    )
    assert assignments.tolist() == [0, 1, 1, opener]


def test_assembled_sequences_split_back_into_their_pieces(spark):
    pieces_df = tokenize(
        documents(spark, EDGE_CASE_DOCUMENTS), get_tokenizer_path(), 2, 5
    )
    actual = [
        (doc_id, token_bytes[4 * (end - length) : 4 * end])
        for _, token_bytes, doc_ids, lengths in assemble_sequences(
            pack_pieces(pieces_df, SequenceCapacity(tokens=5))
        ).collect()
        for doc_id, length, end in zip(
            doc_ids, lengths, accumulate(lengths), strict=True
        )
    ]
    assert sort_rows(actual) == sort_rows(pieces_df.select("doc_id", "ids"))


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table(spark, [(1, 0, 2000, "x"), (2, 0, None, "x")], PIECES_SCHEMA))


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(queries.build_token_pieces(documents(spark, []))).collect() == []
