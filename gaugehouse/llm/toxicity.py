"""Score toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on toxic text and one on non-toxic text. A document window counts as a hit
if its compressed size under the toxic dictionary is small, and clearly smaller than under the
non-toxic one. Both thresholds, and the logistic regression that maps hits to a score, are
calibrated on all labelled rows.

Toxic text consists mostly of non-toxic words, so a dictionary of its most frequent words would
barely differ from the non-toxic one. The toxic dictionary holds discriminative words instead. For
the same reason, windows are word-sized: in a longer window, chance matches outweigh the bytes saved
on a single toxic word.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import bind, text_or_empty
from gaugehouse.llm.screening import with_findings
from gaugehouse.sources.scratch import Scratch

REJECT_THRESHOLD = 0.7

# In bytes: (max size under the toxic dictionary, min saving over the non-toxic dictionary).
Thresholds = tuple[int, int]
_THRESHOLD_GRID = [(size, saving) for size in range(-3, 7) for saving in (1, 3, 5)]

_WINDOW_CHARS = 32
# Delimiters favour whole-word matches over partial ones. Padding ensures that very short inputs are
# compressed rather than stored raw.
_OPEN, _CLOSE = b"<<<", b">>>"
_LEAD, _TRAIL = b"\xff" * 32, b"\xff" * 12
_WINDOW_CACHE_SIZE = 2**19

_STEM_LENGTHS = range(4, 10)
_MIN_RATE_RATIO = 20
_MIN_LOG_LIKELIHOOD_RATIO = 7.0

_STEPS_PER_LOG_UNIT = 8
_PRIOR_WINDOWS = 40
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class TrainingBounds:
    """Limits on the number of training documents and words for each dictionary."""

    toxic_documents: int = 1000
    ordinary_documents: int = 4000
    dictionary_words: int = 3000


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, hit thresholds and logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    thresholds: Thresholds
    weights: tuple[float, float, float]


def train(
    documents: DataFrame, labels: DataFrame, bounds: TrainingBounds = TrainingBounds()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Null labels are ignored, and an id with both labels is treated as toxic. With no toxic examples
    every score is low; with no examples at all, every score is 0.5.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = documents.select(doc_id, text_or_empty().alias("text"))
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy(doc_id)
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    with Scratch(documents.sparkSession) as scratch:
        valid_labels = scratch.store(valid_labels)
        sample = texts.join(
            F.broadcast(_sample_training_documents(valid_labels, bounds)), "doc_id"
        )
        dictionaries = _build_dictionaries(
            scratch.store(_compute_document_frequencies(sample)),
            bounds.dictionary_words,
        )
        labelled_df = with_findings(texts, valid_labels, "doc_id")
        return ToxicityModel(*dictionaries, *_calibrate(labelled_df, *dictionaries))


def score_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``n_windows`` and ``n_hits`` for each row.

    Scores range from 0 to 1. Texts with no hits, including null and empty ones, get the model's
    base score.
    """
    return (
        documents.select("doc_id", _count_model_hits(model).alias("counts"))
        .withColumn("score", _score(F.col("counts"), model))
        .select(
            "doc_id",
            "score",
            (F.col("score") >= threshold).cast("int").alias("predicted"),
            F.col("counts.windows").alias("n_windows"),
            F.col("counts.hits")[0].alias("n_hits"),
        )
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return documents.filter(_score(_count_model_hits(model), model) < threshold)


def _sample_training_documents(labels: DataFrame, bounds: TrainingBounds) -> DataFrame:
    def sample_by_hash(df: DataFrame, count: int) -> DataFrame:
        return df.orderBy(F.xxhash64("doc_id")).limit(count)

    toxic_sample = sample_by_hash(labels.filter("toxic"), bounds.toxic_documents)
    return toxic_sample.union(
        sample_by_hash(labels.filter("NOT toxic"), bounds.ordinary_documents)
    )


def _compute_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``ordinary`` documents that contain each word.

    Occurrences followed by the same two words count only in the first document of each class, so
    duplicates and boilerplate do not inflate the frequencies.
    """

    def add_context(words: Column) -> Column:
        def build_occurrence(word: Column, index: Column) -> Column:
            context_hash = F.hash(F.get(words, index + 1), F.get(words, index + 2))
            return F.struct(word.alias("word"), context_hash.alias("context"))

        return F.transform(words, build_occurrence)

    window_pattern = F.lit(rf"[\p{{L}}\p{{N}}]{{1,{_WINDOW_CHARS}}}")
    occurrences = bind(
        F.regexp_extract_all(F.lower("text"), window_pattern, 0), add_context
    )
    return (
        sample.select("doc_id", "toxic", F.inline(occurrences))
        .groupBy("word", "context", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("context")
        .distinct()
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("ordinary"),
        )
    )


def _build_dictionaries(frequencies: DataFrame, max_words: int) -> tuple[bytes, bytes]:
    """Build the toxic and non-toxic dictionaries from document frequencies.

    The first holds the most frequent words whose stem is significantly associated with toxic text.
    The second holds the most frequent words in non-toxic text, excluding those in the first.
    """
    total_toxic, total_ordinary = frequencies.agg(
        F.sum("toxic"), F.sum("ordinary")
    ).first()
    toxic_share = ((total_toxic or 0) + 1) / (
        (total_toxic or 0) + (total_ordinary or 0) + 2
    )

    toxic_count = F.sum("toxic")
    ordinary_count = F.sum("ordinary")

    def compute_llr_term(count: Column, expected_share: float) -> Column:
        return F.when(
            count > 0,
            count * F.log(count / (toxic_count + ordinary_count) / expected_share),
        )

    log_likelihood_ratio = compute_llr_term(toxic_count, toxic_share) + F.zeroifnull(
        compute_llr_term(ordinary_count, 1 - toxic_share)
    )
    is_significant = (
        toxic_count / toxic_share
        >= _MIN_RATE_RATIO * ordinary_count / (1 - toxic_share)
    ) & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    terminated_word = F.concat("word", F.lit(" "))
    stems = F.array_distinct(
        F.array([F.left(terminated_word, F.lit(length)) for length in _STEM_LENGTHS])
    )
    by_stem = frequencies.withColumn("stem", F.explode(stems))
    toxic_stems = (
        by_stem.groupBy("stem").agg(is_significant.alias("telling")).filter("telling")
    )
    toxic_candidates = (
        by_stem.filter("toxic > 0")
        .join(toxic_stems, "stem", "left_semi")
        .drop("stem")
        .distinct()
    )

    def get_top_words(words: DataFrame, column: str) -> list[str]:
        return [
            row.word for row in words.orderBy(F.desc(column), "word").head(max_words)
        ]

    toxic_words = get_top_words(toxic_candidates, "toxic")
    toxic_word_set = set(toxic_words)
    ordinary_words = [
        w
        for w in get_top_words(frequencies.filter("ordinary > 0"), "ordinary")
        if w not in toxic_word_set
    ]
    return _serialize_dictionary(toxic_words), _serialize_dictionary(ordinary_words)


def _serialize_dictionary(ranked_words: Sequence[str]) -> bytes:
    # Reverse the ranking so the most frequent words come last, where references are cheapest.
    # A dictionary must be at least eight bytes long.
    return bytes(8) + b"".join(
        _OPEN + word.encode() + _CLOSE for word in ranked_words[::-1]
    )


def _calibrate(
    labelled_df: DataFrame, toxic_dictionary: bytes, ordinary_dictionary: bytes
) -> tuple[Thresholds, tuple[float, float, float]]:
    """Grid-search the thresholds and return the lowest-loss pair with its regression weights."""

    def quantize_log_scale(column: str) -> Column:
        return F.expm1(
            F.round(F.log1p(column) * _STEPS_PER_LOG_UNIT) / _STEPS_PER_LOG_UNIT
        )

    counts = _count_hits(
        F.col("text"), toxic_dictionary, ordinary_dictionary, _THRESHOLD_GRID
    )
    features = (
        labelled_df.select("toxic", counts.alias("counts"))
        .select(
            "toxic",
            "counts.windows",
            F.posexplode("counts.hits").alias("choice", "hits"),
        )
        .select(
            "choice",
            "toxic",
            *_build_features(quantize_log_scale("hits"), quantize_log_scale("windows")),
        )
        .toDF("choice", "toxic", "one", "amount", "density")
    )
    histogram = np.array(
        sorted(features.groupBy(features.columns).count().collect()), float
    ).reshape(-1, 6)
    fits = []
    for grid_index, thresholds in enumerate(_THRESHOLD_GRID):
        rows = histogram[histogram[:, 0] == grid_index]
        fits.append((*_fit_logistic(rows[:, 2:5], rows[:, 1], rows[:, 5]), thresholds))
    _, weights, thresholds = min(fits, key=lambda fit: fit[0])
    return thresholds, weights


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray
) -> tuple[float, tuple]:
    """Fit a ridge logistic regression weighted by ``counts`` and return its loss and weights."""
    weights = np.zeros(x.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = np.exp(-np.logaddexp(0, -x @ weights))
        gradient = x.T @ (counts * (predicted - y)) + _RIDGE_PENALTY * weights
        hessian = (
            x.T * counts * predicted * (1 - predicted)
        ) @ x + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    loss = (
        counts @ np.logaddexp(0, (1 - 2 * y) * (x @ weights))
        + _RIDGE_PENALTY / 2 * weights @ weights
    )
    return float(loss), tuple(weights.tolist())


def _build_features(hits: Column, windows: Column) -> list[Column]:
    return [F.lit(1.0), F.log1p(hits), F.log1p(100 * hits / (windows + _PRIOR_WINDOWS))]


def _score(counts: Column, model: ToxicityModel) -> Column:
    features = _build_features(counts["hits"][0].cast("double"), counts["windows"])
    log_odds = sum(
        weight * x for weight, x in zip(model.weights, features, strict=True)
    )
    return 1 / (1 + F.exp(-log_odds))


def _count_model_hits(model: ToxicityModel) -> Column:
    dictionaries = model.toxic_dictionary, model.ordinary_dictionary
    return _count_hits(text_or_empty(), *dictionaries, [model.thresholds])


def _count_hits(
    text: Column,
    toxic_dictionary: bytes,
    ordinary_dictionary: bytes,
    grid: Sequence[Thresholds],
) -> Column:
    """Count the text's ``windows``, and its ``hits`` for each threshold pair in ``grid``."""

    @F.arrow_udf("windows long, hits array<long>")
    def hit_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        toxic_size_fn = _make_compressed_size_fn(toxic_dictionary)
        ordinary_size_fn = _make_compressed_size_fn(ordinary_dictionary)
        empty_size = toxic_size_fn("")
        size_limit = max(size for size, _ in grid)
        find_windows = re.compile(rf"[^\W_]{{1,{_WINDOW_CHARS}}}").findall
        bit_positions = np.arange(len(grid))

        @lru_cache(_WINDOW_CACHE_SIZE)
        def compute_hit_mask(window: str) -> int:
            size = toxic_size_fn(window) - empty_size
            if size > size_limit:
                return 0
            saving = ordinary_size_fn(window) - empty_size - size
            hit_flags = (
                size <= max_size and saving >= min_saving
                for max_size, min_saving in grid
            )
            return sum(is_hit << bit for bit, is_hit in enumerate(hit_flags))

        def count_text_hits(text: str) -> dict:
            windows = find_windows(text.lower())
            masks = np.fromiter(filter(None, map(compute_hit_mask, windows)), np.int64)
            return {
                "windows": len(windows),
                "hits": (masks[:, None] >> bit_positions & 1).sum(axis=0),
            }

        for texts in batches:
            yield pa.array([count_text_hits(text.as_py()) for text in texts])

    return hit_counts(text)


def _make_compressed_size_fn(content: bytes) -> Callable[[str], int]:
    """Return a function that computes a window's compressed size with the given dictionary."""
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=64, dict_size=len(content), search_log=7, min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    prefix, suffix = _LEAD + _OPEN, _CLOSE + _TRAIL
    return lambda window: len(compress(prefix + window.encode() + suffix))
