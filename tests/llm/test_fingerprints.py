import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from gaugehouse.llm import fingerprints
from gaugehouse.llm.fingerprints import (
    delete,
    fingerprint,
    from_hex,
    add_paragraphs,
    to_hex,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
    table,
    sort_rows,
)


def reference_fingerprint(text):
    lanes = [0] * 144
    for paragraph in filter(None, (text or "").split("\n")):
        digest = struct.unpack(">16I", hashlib.sha512(paragraph.encode()).digest())
        signs = [2 * (word >> bit & 1) - 1 for word in digest[:4] for bit in range(32)]
        lanes = [a + b for a, b in zip(lanes, [*digest, *signs], strict=True)]
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def test_fingerprints_are_sums_of_paragraph_vectors(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a\nb\n\nc"),
        (2, "c\na\nb"),
        (3, "\n".join(random_words(1, 20_000))),
    ]
    fingerprints_df = fingerprints.fingerprint_documents(documents(spark, rows))
    assert sort_rows(fingerprints_df) == sort_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )
    assert (
        reference_fingerprint("a\nb\n\nc")
        == reference_fingerprint("c\na\nb")
        != reference_fingerprint("c\na\nb\nb")
    )


def test_stored_fingerprint_supports_incremental_updates(spark):
    stored = from_hex(to_hex(fingerprint(F.lit("one\ntwo\nthree"))))
    updated = delete(add_paragraphs(stored, F.lit("four\nfive")), F.lit("two"))
    (actual,) = spark.range(1).select(to_hex(updated)).first()
    assert actual == reference_fingerprint("five\none\nfour\nthree")


def test_similarity_approximates_paragraph_jaccard_index(spark):
    def make_text(start):
        return "\n".join(f"paragraph {i}" for i in range(start, start + 100))

    approx_cases = [
        (make_text(0), make_text(shift), (100 - shift) / (100 + shift))
        for shift in (10, 50, 100)
    ]
    exact_cases = [(make_text(0), make_text(0), 1.0), (None, "", 1.0), ("a", None, 0.0)]
    pairs_df = table(
        spark, approx_cases + exact_cases, "text string, other string, jaccard double"
    )
    for row in fingerprints.compare_versions(pairs_df, ["other"]).collect():
        is_exact = (row.text, row.other, row.jaccard) in exact_cases
        assert row.near_other == pytest.approx(row.jaccard, abs=0 if is_exact else 0.15)
        assert row.other_fingerprint == reference_fingerprint(row.other)


def test_empty_input_returns_no_rows(spark):
    assert fingerprints.fingerprint_documents(documents(spark, [])).collect() == []
