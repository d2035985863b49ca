"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from gaugehouse.llm.components import connected_components
from gaugehouse.llm.corpus import (
    DOC_KEY_COLUMN,
    select_with_doc_key,
    unwrap_rows,
    wrap_rows,
)
from gaugehouse.llm.pigeonhole import find_near_duplicate_edges
from gaugehouse.llm.screening import with_findings, without_findings
from gaugehouse.operators.joins import lookup_join
from gaugehouse.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a non-null text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are weighted by
    frequency. A text shorter than a shingle yields one shorter shingle; no words yields zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            word_lists = (text.as_py().lower().split() for text in texts)
            yield pa.array(
                [_fingerprint(words, shingle_words) for words in word_lists], pa.int64()
            )

    return compute_fingerprints(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) per row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Texts with no words are grouped like any other. ``component_id`` is null only if every id in
    the group is null.
    """
    return _assign_duplicate_groups(documents, shingle_words, max_distance).select(
        f"{DOC_KEY_COLUMN}.doc_id",
        "fingerprint",
        F.col("head.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged copy of the lowest-id row in each group.

    Texts are shuffled only if there are too many keys to drop to broadcast them, and even then
    only for rows that pass a Bloom filter of those keys.
    """
    duplicate_keys = materialize(
        _assign_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy(DOC_KEY_COLUMN)
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(F.col(DOC_KEY_COLUMN) == F.col("head")).alias("is_head"),
        )
        .filter("n_rows > 1 OR NOT is_head")
    )
    rows = wrap_rows(documents).drop("text")
    deduplicated_canonical = with_findings(
        rows, duplicate_keys.filter("is_head").select(DOC_KEY_COLUMN)
    ).dropDuplicates([DOC_KEY_COLUMN])
    return unwrap_rows(
        without_findings(rows, duplicate_keys).unionByName(deduplicated_canonical)
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, and its group's canonical document key as ``head``.

    Identical fingerprints collapse into one graph node. The joins that map the canonical key back
    to group members salt the join key of very large groups to avoid skew.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        select_with_doc_key(documents).select(DOC_KEY_COLUMN, fingerprint)
    )
    nulls_last = F.struct(
        F.isnull(f"{DOC_KEY_COLUMN}.doc_id").alias("has_no_id"), DOC_KEY_COLUMN
    )
    with Scratch(documents.sparkSession) as scratch:
        nodes = scratch.store(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min(nulls_last).alias("first")
            )
        )
        labels = connected_components(
            find_near_duplicate_edges(nodes, max_distance, scratch), scratch
        )
        labelled = scratch.store(
            nodes.join(
                labels.toDF("fingerprint", "label"), "fingerprint", "left"
            ).withColumn("label", F.coalesce("label", "fingerprint"))
        )
        canonical_keys = scratch.store(
            labelled.groupBy("label").agg(F.min("first")[DOC_KEY_COLUMN].alias("head"))
        )
        with_canonical = lookup_join(
            labelled, canonical_keys, ["label"], spread_by=["fingerprint"]
        )
        groups = materialize(with_canonical.select("fingerprint", "head"))
    return lookup_join(
        doc_fingerprints, groups, ["fingerprint"], spread_by=[DOC_KEY_COLUMN]
    )


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingle_length = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_length + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[offset + n : offset + n + _SHINGLE_BATCH_SIZE]
            for n in range(shingle_length)
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        digests = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += (
            np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
