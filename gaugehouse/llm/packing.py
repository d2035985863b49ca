"""Pack document pieces into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents, and intra-document attention cost (the sum
of squared document lengths). Pieces are packed longest first. Each is assigned to the sequence that
satisfies all three limits and is left with the smallest weighted residual norm.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.sources.scratch import materialize

PIECES_PER_POOL = 16_384


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and their weights in the best-fit residual norm.

    ``attention`` is a fraction of the attention cost of one full-length document. A piece that
    exceeds this limit on its own gets a dedicated sequence.
    """

    tokens: int = 1024
    documents: int = 64
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and the token capacity.
    Other columns and duplicate rows are preserved. Full-length pieces form their own sequences and
    skip the shuffle. The rest are hash-partitioned into pools of about ``pieces_per_pool``,
    regardless of document, and each pool is packed independently. Length ties are broken by ID.
    """
    materialized_df = materialize(pieces.drop("sequence_id", "offset"))
    is_full = F.col("length") == capacity.tokens
    is_valid_length = F.col("length").between(1, capacity.tokens)
    partial_count, invalid_count = materialized_df.agg(
        F.count_if(~is_full), F.count("*") - F.count_if(is_valid_length)
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have no length from 1 to {capacity.tokens}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "piece", "sequence_id")
        ]
        sort_order = pc.sort_indices(
            pool, [("length", "descending"), *tie_breakers]
        ).to_numpy()
        first_piece_indices, offsets = pack_best_fit(
            pool["length"].to_numpy()[sort_order], capacity
        )
        inverse_order = sort_order.argsort()
        sequence_ids = pool["sequence_id"].take(
            sort_order[first_piece_indices[inverse_order]]
        )
        packed_pool = pool.drop_columns(["sequence_id", "offset"]).append_column(
            "sequence_id", sequence_ids
        )
        return packed_pool.append_column("offset", pa.array(offsets[inverse_order]))

    # A sequence uses the materialised row ID of its first piece, which is stable on task retries.
    indexed_df = materialized_df.withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("long"),
        }
    )
    pool_id = F.pmod(
        F.xxhash64("sequence_id"),
        F.lit(max(math.ceil(partial_count / pieces_per_pool), 1)),
    )
    packed_df = (
        indexed_df.filter(~is_full)
        .groupBy(pool_id)
        .applyInArrow(pack_pool, indexed_df.schema)
    )
    return indexed_df.filter(is_full).unionByName(packed_df)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``ids``, ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order using best-fit.

    For each piece, return the index of the first piece in its sequence and its own token offset.
    """
    attention_limit = capacity.attention * capacity.tokens**2
    limits = np.array([capacity.tokens, capacity.documents, attention_limit])
    scaled_weights = np.array(capacity.weights) / limits**2
    remaining_capacity = np.empty((3, len(lengths)))
    first_piece_by_sequence: list[int] = []
    first_piece_indices, offsets = np.empty((2, len(lengths)), np.int64)

    for piece_idx, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2])
        candidates = np.flatnonzero(
            remaining_capacity[0, : len(first_piece_by_sequence)] >= length
        )
        residuals = remaining_capacity[:, candidates] - demand[:, None]
        norms = np.where(
            (residuals >= 0).all(axis=0), scaled_weights @ residuals**2, np.inf
        )
        if norms.min(initial=np.inf) < np.inf:
            sequence_idx = candidates[norms.argmin()]
        else:
            sequence_idx = len(first_piece_by_sequence)
            first_piece_by_sequence.append(piece_idx)
            remaining_capacity[:, sequence_idx] = limits
        first_piece_indices[piece_idx], offsets[piece_idx] = (
            first_piece_by_sequence[sequence_idx],
            capacity.tokens - remaining_capacity[0, sequence_idx],
        )
        remaining_capacity[:, sequence_idx] -= demand
    return first_piece_indices, offsets
