"""Substring deduplication: remove every long word sequence that occurs more than once in a corpus.

Recompression assigns equal windows the same anchor symbol, and adjacent windows usually share one.
The corpus is therefore shuffled as *passages*, each grouping the windows of one anchor occurrence:

* A passage with a unique anchor contains no duplicates.
* If all passages of an anchor are equal, all their windows are duplicates.
* Only windows of the remaining (``contested``) anchors are compared individually.

Two windows are treated as equal if their 64-bit anchor hashes and window hashes both match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gaugehouse.llm.corpus import (
    DOC_KEY_COLUMN,
    bind,
    select_with_doc_key,
    empty_if_null,
)
from gaugehouse.llm.recompression import find_anchors, compute_window_hashes
from gaugehouse.operators.joins import lookup_join
from gaugehouse.sources.scratch import Scratch, materialize

WINDOW_WORDS = 35

_WORD_BATCH_SIZE = 2**16
_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")
_POSITION_SCHEMA = "doc_id long, text_hash int, start int"


def remove_repeats(documents: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicated word sequences from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` ranges and ``text`` per input
    row. Words are split on ASCII whitespace. A word is removed if it is part of ``window_size``
    consecutive words that also occur elsewhere, including in the same document or a duplicate row.
    Every occurrence is removed. ``text`` is the remaining words joined by spaces, or empty for a
    null text. Each range has a ``start`` and an exclusive ``end``, as word offsets.
    """
    words, removed = F.col("words"), F.col("removed")

    def slice_words(start: Column, end: Column) -> Column:
        return F.slice(words, start + 1, end - start)

    retained_segments = F.zip_with(
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], F.size(words)),
        slice_words,
    )
    n_removed = F.aggregate(
        removed, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    texts = select_with_doc_key(documents)
    return (
        texts.join(_find_repeated_ranges(texts, window_size), DOC_KEY_COLUMN, "left")
        .select(
            f"{DOC_KEY_COLUMN}.doc_id",
            F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words"),
            empty_if_null("removed").alias("removed"),
        )
        .select(
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            n_removed.cast("long").alias("n_removed"),
            "removed",
            F.array_join(F.flatten(retained_segments), " ").alias("text"),
        )
    )


def _find_repeated_ranges(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the materialized ranges to remove for documents with a non-unique anchor.

    To handle skew, hot anchors and windows are aggregated map-side before the shuffle, and the
    only join on the anchor is salted.
    """
    spark = texts.sparkSession
    doc_key = F.struct(*_DOCUMENT_KEY_COLUMNS).alias(DOC_KEY_COLUMN)
    with Scratch(spark) as scratch:
        with Scratch(spark) as passage_scratch:
            passages = passage_scratch.store(_extract_passages(texts, window_size))
            shared_anchors = passage_scratch.store(
                passages.groupBy("anchor")
                .agg(
                    F.count("*").alias("n"),
                    (F.min("name") != F.max("name")).alias("contested"),
                )
                .filter("n > 1")
                .drop("n")
            )
            position_cols = [*_DOCUMENT_KEY_COLUMNS, "start"]
            candidates = scratch.store(
                lookup_join(
                    passages.drop("name"), shared_anchors, ["anchor"], position_cols
                )
            )

        passage_set = F.collect_set(F.struct("start", "size", "anchor")).alias(
            "passages"
        )
        passages_to_compare = (
            candidates.filter("contested").groupBy(doc_key).agg(passage_set)
        )
        # A unique window is the only row in its group, so min() gives its position without a join.
        unique_windows = scratch.store(
            _extract_windows(
                texts.join(passages_to_compare, DOC_KEY_COLUMN), window_size
            )
            .groupBy("anchor", "name")
            .agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in position_cols])
            .filter("n = 1")
            .select(*_DOCUMENT_KEY_COLUMNS, F.col("start").alias("cleared"))
        )

        starts = F.flatten(
            F.collect_set(F.sequence("start", F.col("start") + F.col("size") - 1))
        )
        duplicate_starts = F.sort_array(
            F.array_except(starts, F.collect_list("cleared"))
        )
        return materialize(
            candidates.unionByName(unique_windows, allowMissingColumns=True)
            .groupBy(doc_key)
            .agg(
                bind(
                    duplicate_starts,
                    lambda offsets: _merge_window_ranges(offsets, window_size),
                ).alias("removed")
            )
        )


def _merge_window_ranges(starts: Column, window_size: int) -> Column:
    """Merge overlapping or adjacent windows into word ranges. ``starts`` must be ascending."""

    def is_boundary(start: Column, neighbour_index: Column) -> Column:
        return F.coalesce(
            F.abs(F.get(starts, neighbour_index) - start) > window_size, F.lit(True)
        )

    return F.zip_with(
        F.filter(starts, lambda start, index: is_boundary(start, index - 1)),
        F.filter(starts, lambda start, index: is_boundary(start, index + 1)),
        lambda first, last: F.struct(
            first.alias("start"), (last + window_size).alias("end")
        ),
    )


def _extract_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each passage's position, ``size`` in windows, ``anchor`` and hash (``name``)."""

    def generate_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in _iter_chunk_batches(batch["text"], window_size):
                row_indices, offsets, words = zip(*chunks, strict=True)
                chunk_indices, starts, columns = _split_into_passages(
                    words, window_size
                )
                doc_keys = batch.select(_DOCUMENT_KEY_COLUMNS).take(
                    np.array(row_indices)[chunk_indices]
                )
                yield _build_position_batch(
                    doc_keys, starts + np.array(offsets)[chunk_indices], columns
                )

    flattened = texts.select(f"{DOC_KEY_COLUMN}.*", F.col("text").cast("binary"))
    return flattened.mapInArrow(
        generate_passages, f"{_POSITION_SCHEMA}, size int, anchor long, name long"
    )


def _extract_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return the position, ``anchor`` and hash (``name``) of each window in ``passages``."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch["passages"].offsets.to_numpy()
            passage_fields = [
                field.to_numpy() for field in batch["passages"].values.flatten()
            ]
            for chunks in _iter_chunk_batches(batch["text"], window_size, whole=True):
                row_indices, _, words = zip(*chunks, strict=True)
                passage_slice = slice(
                    bounds[row_indices[0]], bounds[row_indices[-1] + 1]
                )
                starts, sizes, anchors = (
                    field[passage_slice] for field in passage_fields
                )
                chunk_indices = (
                    np.arange(len(row_indices))
                    .repeat(np.diff(bounds)[list(row_indices)])
                    .repeat(sizes)
                )
                window_starts = np.arange(sizes.sum()) + (
                    starts - sizes.cumsum() + sizes
                ).repeat(sizes)
                chunk_offsets = np.cumsum([0, *map(len, words)])
                hashes = compute_window_hashes(np.concatenate(words), window_size)[
                    chunk_offsets[chunk_indices] + window_starts
                ]
                columns = {
                    "anchor": anchors.repeat(sizes),
                    "name": hashes.view(np.int64),
                }
                yield _build_position_batch(
                    batch.select(_DOCUMENT_KEY_COLUMNS).take(
                        row_indices[0] + chunk_indices
                    ),
                    window_starts,
                    columns,
                )

    flattened = documents.select(
        f"{DOC_KEY_COLUMN}.*", F.col("text").cast("binary"), "passages"
    )
    return flattened.mapInArrow(
        generate_windows, f"{_POSITION_SCHEMA}, anchor long, name long"
    )


def _iter_chunk_batches(
    texts: pa.Array, window_size: int, whole: bool = False
) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Yield batches of (row index, word offset, word hashes) sized for vectorized processing.

    Texts shorter than a window are skipped. Unless ``whole`` is set, long texts are split into
    overlapping chunks. This does not affect anchors, which depend only on their own window.
    """
    batch, n_words = [], 0
    for row_index, text in enumerate(texts):
        words = np.fromiter(map(xxh3_64_intdigest, text.as_py().split()), np.uint64)
        step = len(words) + 1 if whole else _WORD_BATCH_SIZE
        for offset in range(0, len(words) - window_size + 1, step):
            batch.append(
                (row_index, offset, words[offset : offset + step + window_size - 1])
            )
            n_words += len(batch[-1][2])
            if n_words >= _WORD_BATCH_SIZE:
                yield batch
                batch, n_words = [], 0
    if batch:
        yield batch


def _split_into_passages(
    chunks: tuple[np.ndarray, ...], window_size: int
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return each passage's chunk index, start offset within that chunk, and remaining columns."""
    words = np.concatenate(chunks)
    hashes = compute_window_hashes(words, window_size)
    anchors, is_new_anchor = find_anchors(words, hashes)

    chunk_offsets = np.cumsum([0, *map(len, chunks)])
    window_start_limits = chunk_offsets[1:] - window_size + 1
    is_boundary = np.append(is_new_anchor, True)
    is_boundary[chunk_offsets[:-1]] = is_boundary[window_start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_indices = np.searchsorted(chunk_offsets, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < window_start_limits[chunk_indices]
    columns = {
        "size": np.diff(boundaries).astype(np.int32),
        "anchor": anchors[boundaries[:-1]].view(np.int64),
        "name": np.add.reduceat(hashes, boundaries[:-1]).view(np.int64),
    }
    starts = boundaries[:-1] - chunk_offsets[chunk_indices]
    return (
        chunk_indices[is_valid],
        starts[is_valid],
        {k: v[is_valid] for k, v in columns.items()},
    )


def _build_position_batch(
    doc_keys: pa.RecordBatch, starts: np.ndarray, columns: dict
) -> pa.RecordBatch:
    position_cols = {name: doc_keys[name] for name in _DOCUMENT_KEY_COLUMNS} | {
        "start": starts.astype(np.int32)
    }
    return pa.record_batch(position_cols | columns)
