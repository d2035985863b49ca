"""Exact Hamming self-join of 64-bit fingerprints using the generalised pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds
sum to ``max_distance - m + 1``. Any fingerprint within ``max_distance`` is then within the
threshold in at least one partition. Thresholds are allocated per fingerprint, skipping partitions
where its value is frequent and using a larger search radius where it is rare. Correlated bits are
grouped together to produce this skew. See Qin et al., "GPH: Similarity Search in Hamming Space",
ICDE 2018.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.components import find_local_roots
from gaugehouse.operators.joins import broadcast_if_small
from gaugehouse.sources.scratch import Scratch

TILE_SIDE = 1024

# Bit indices within a fingerprint.
BitPositions = Sequence[int]

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 32
_HISTOGRAM_BITS = 16
_CANDIDATE_BATCH_SIZE = 2**20
_PROBE_BATCH_SIZE = 2**18


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    partition_count: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between fingerprints within Hamming distance ``max_distance``.

    ``fingerprints`` must be materialised and have distinct ``fingerprint`` values. Tasks reduce
    their verified pairs to a spanning forest, which preserves the connected components of the full
    set of pairs. Buckets with more than ``tile_side`` entries or probes are split into tiles and
    distributed across tasks. By default, larger inputs use fewer, wider bit partitions.
    """
    fingerprints = fingerprints.select("fingerprint")
    fingerprint_count = fingerprints.count()
    cooccurrences = _sum_counters(
        fingerprints, _count_bit_cooccurrences, 64 * 64
    ).reshape(64, 64)
    partitions = group_bits(
        cooccurrences,
        fingerprint_count,
        partition_count or _choose_partition_count(fingerprint_count, max_distance),
    )
    slices = [bit_slice for bits in partitions for bit_slice in _split_partition(bits)]

    def build_histograms(values: np.ndarray) -> np.ndarray:
        keys = (_project_bits(values, bits) for bits in slices)
        return np.array(
            [np.bincount(key, minlength=2**_HISTOGRAM_BITS) for key in keys]
        )

    histograms = _sum_counters(
        fingerprints, build_histograms, len(slices) << _HISTOGRAM_BITS
    )
    slice_frequencies = zip(
        slices,
        histograms.reshape(len(slices), -1) / max(fingerprint_count, 1),
        strict=True,
    )
    broadcast_frequencies = fingerprints.sparkSession.sparkContext.broadcast(
        {
            bits: _frequencies_by_distance(frequencies, len(bits), max_distance)
            for bits, frequencies in slice_frequencies
        }
    )

    def generate_entries_and_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            costs = [
                _estimate_threshold_costs(
                    values, bits, broadcast_frequencies.value, fingerprint_count
                )
                for bits in partitions
            ]
            for partition_idx, thresholds in enumerate(allocate_thresholds(costs)):
                yield from _generate_bucket_rows(
                    values, partition_idx, partitions[partition_idx], thresholds
                )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from _verify_candidates(batch, max_distance)

    schema = "bucket long, is_probe boolean, fingerprint long"
    bucket_df = scratch.store(
        fingerprints.mapInArrow(generate_entries_and_probes, schema)
    )
    tiled_df = _assign_tiles(bucket_df, scratch, tile_side).repartition(
        "bucket", "tile"
    )
    sorted_df = tiled_df.sortWithinPartitions(
        "bucket", "tile", "is_probe", "fingerprint"
    )
    return sorted_df.mapInArrow(verify_batches, "a long, b long")


def group_bits(
    cooccurrences: np.ndarray, fingerprint_count: int, partition_count: int
) -> list[BitPositions]:
    """Greedily group the most correlated bits into partitions of roughly equal width.

    ``cooccurrences[i, j]`` is the number of fingerprints, out of ``fingerprint_count``, in which
    bits i and j are both set.
    """
    joint_probs = cooccurrences / max(fingerprint_count, 1)
    abs_covariance = np.abs(
        joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    )
    np.fill_diagonal(abs_covariance, 0)
    unassigned, groups = list(range(64)), []
    for remaining in range(partition_count, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining):
            group.append(
                unassigned.pop(
                    abs_covariance[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return minimum-cost thresholds that guarantee full recall, by partition and fingerprint.

    ``costs[partition][t + 1, fingerprint]`` is the cost of threshold t, from -1 to the maximum
    distance d. Dynamic programming finds the minimum cost of allocating k of the d + 1 budget units
    to the partitions seen so far, then backtracks to recover the allocation.
    """
    threshold_count, fingerprint_count = costs[0].shape
    min_costs = np.full((threshold_count, fingerprint_count), np.inf)
    min_costs[0] = 0
    backpointers = []
    for cost in costs:
        options = [cost[: k + 1] + min_costs[k::-1] for k in range(threshold_count)]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining_budget = np.full(fingerprint_count, threshold_count - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining_budget, np.arange(fingerprint_count)])
        remaining_budget -= allocations[-1]
    return np.array(allocations[::-1]) - 1


def _choose_partition_count(fingerprint_count: int, max_distance: int) -> int:
    """Return the lowest-cost bit partition count, assuming uniformly distributed fingerprints."""

    def estimate_cost(partition_count: int) -> float:
        width = 64 // partition_count
        thresholds = [
            (max_distance - i) // partition_count for i in range(partition_count)
        ]
        probe_count = sum(
            _hamming_ball_size(width, threshold) for threshold in thresholds
        )
        return (
            partition_count + probe_count
        ) * _PROBE_COST + probe_count * fingerprint_count / 2**width

    return min(range(2, 9), key=estimate_cost)


def _sum_counters(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the ``size`` counters returned by ``count_fn`` over all fingerprint batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            sums += count_fn(batch["fingerprint"].to_numpy()).ravel()
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"counter": nonzero_indices, "total": sums[nonzero_indices]}
        )

    partial_sums_df = fingerprints.mapInArrow(sum_partition, "counter long, total long")
    nonzero_indices, sums = (
        partial_sums_df.groupBy("counter").sum("total").toArrow().columns
    )
    return np.bincount(nonzero_indices.to_numpy(), sums.to_numpy(), minlength=size)


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(64) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64)


def _split_partition(bits: BitPositions) -> list[tuple[int, ...]]:
    """Split a bit partition into slices of at most ``_HISTOGRAM_BITS`` bits."""
    slices = np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
    return [tuple(bit_slice.tolist()) for bit_slice in slices]


def _project_bits(values: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _frequencies_by_distance(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each value."""
    values = np.arange(2**width)
    table = np.zeros((max_distance + 1, len(values)), np.float32)
    table[0] = frequencies[: len(values)]
    for bit in range(width):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def _estimate_threshold_costs(
    values: np.ndarray, bits: BitPositions, frequencies: dict, fingerprint_count: int
) -> np.ndarray:
    """Estimate each threshold's candidate and probe cost, assuming independent bit slices."""
    distance_probs, *other_slice_probs = (
        frequencies[bit_slice][:, _project_bits(values, bit_slice)]
        for bit_slice in _split_partition(bits)
    )
    radii = range(len(distance_probs))
    for slice_probs in other_slice_probs:
        distance_probs = np.array(
            [(distance_probs[: d + 1] * slice_probs[d::-1]).sum(axis=0) for d in radii]
        )
    probe_counts = np.array([_hamming_ball_size(len(bits), radius) for radius in radii])
    search_costs = (
        fingerprint_count * distance_probs.cumsum(axis=0)
        + _PROBE_COST * probe_counts[:, None]
    )
    return np.vstack([np.zeros(len(values)), search_costs])


def _generate_bucket_rows(
    values: np.ndarray, partition_idx: int, bits: BitPositions, thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the index entries and probes for one bit partition.

    Each fingerprint gets one entry, plus a probe for every bucket within its threshold.
    """

    def build_batch(
        buckets: np.ndarray, is_probe: bool, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        probe_flags = np.full(len(buckets), is_probe)
        return pa.record_batch(
            {"bucket": buckets, "is_probe": probe_flags, "fingerprint": fingerprints}
        )

    bucket_keys = _project_bits(values, bits) | partition_idx << 32
    yield build_batch(bucket_keys, False, values)
    for distance in range(thresholds.max() + 1):
        bit_combinations = combinations(range(len(bits)), distance)
        flip_masks = np.array(
            [
                sum(1 << position for position in positions)
                for positions in bit_combinations
            ],
            np.int64,
        )
        probe_indices = np.flatnonzero(thresholds >= distance)
        for chunk in np.array_split(
            probe_indices, len(probe_indices) * len(flip_masks) // _PROBE_BATCH_SIZE + 1
        ):
            yield build_batch(
                (bucket_keys[chunk, None] ^ flip_masks).ravel(),
                True,
                values[chunk].repeat(len(flip_masks)),
            )


def _assign_tiles(bucket_df: DataFrame, scratch: Scratch, tile_side: int) -> DataFrame:
    """Salt skewed buckets with a ``tile`` column that pairs each entry band with each probe band."""
    is_probe = F.col("is_probe")

    def count_bands(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / tile_side), F.lit(1))

    skewed_buckets_df = scratch.store(
        bucket_df.groupBy("bucket")
        .agg(
            count_bands(is_probe).alias("probe_bands"),
            count_bands(~is_probe).alias("entry_bands"),
        )
        .filter("probe_bands * entry_bands > 1")
    )

    def explode_bands(band_count_col: str, is_salted_side: Column) -> Column:
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), band_count_col))
        return F.explode(
            F.when(is_salted_side, salt).otherwise(
                F.sequence(F.lit(0), F.col(band_count_col) - 1)
            )
        )

    return (
        bucket_df.join(broadcast_if_small(skewed_buckets_df), "bucket", "left")
        .fillna(1, ["probe_bands", "entry_bands"])
        .withColumn("probe_band", explode_bands("probe_bands", is_probe))
        .withColumn("entry_band", explode_bands("entry_bands", ~is_probe))
        .select(
            *bucket_df.columns,
            F.expr("probe_band * entry_bands + entry_band").alias("tile"),
        )
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans multiple batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        if last_start := _tile_starts(combined)[-1]:
            yield combined.slice(0, last_start)
        pending = combined.slice(last_start)
    if pending is not None:
        yield pending


def _verify_candidates(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its tile's index entries, which must be sorted before the probes."""
    values = batch["fingerprint"].to_numpy()
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    tile_starts = _tile_starts(batch)
    probe_indices = np.flatnonzero(is_probe)
    tile_indices = np.searchsorted(tile_starts, probe_indices, "right") - 1
    entry_starts = tile_starts[tile_indices]
    entry_counts = np.add.reduceat(~is_probe, tile_starts)[tile_indices]

    chunk_boundaries = np.arange(
        _CANDIDATE_BATCH_SIZE, entry_counts.sum(), _CANDIDATE_BATCH_SIZE
    )
    for chunk in np.split(
        np.arange(len(probe_indices)),
        np.searchsorted(entry_counts.cumsum(), chunk_boundaries),
    ):
        counts = entry_counts[chunk]
        entry_indices = np.arange(counts.sum()) + (
            entry_starts[chunk] - counts.cumsum() + counts
        ).repeat(counts)
        a = values[probe_indices[chunk]].repeat(counts)
        b = values[entry_indices]
        is_match = (b < a) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
        nodes = np.concatenate([a[is_match], b[is_match]])
        members, roots = find_local_roots(a[is_match], b[is_match])
        yield pa.record_batch({"a": nodes[members], "b": nodes[roots]})
