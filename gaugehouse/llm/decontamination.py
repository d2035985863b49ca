"""Detect benchmark contamination in documents with windowed SimHash, using built-in expressions.

Items and documents are fingerprinted over sliding windows with a stride of one word. The features
are word bigrams, since a frequent unigram would dominate the SimHash. Fingerprints are split into
blocks. Two fingerprints within Hamming distance ``radius`` have a block that differs in at most
``radius // blocks`` bits, so expanding one side to all such variants lets an equi-join find every
pair. All passages around a matching window are then compared exactly with the item's shingles.

A passage has the same length as the item, and matches if it contains enough of the item's shingle
weight. A single edit can move a fingerprint beyond any useful radius, but a match can contain only
a limited number of edits. Each item uses the largest of a fixed set of window sizes that fits
between the edits of every possible match, so there are no false negatives.
"""

from dataclasses import dataclass
from itertools import combinations, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import (
    DOC_KEY_COLUMN,
    bind,
    select_with_doc_key,
    empty_if_null,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from gaugehouse.llm.majority import with_majority_bits
from gaugehouse.llm.screening import with_findings, without_findings
from gaugehouse.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from gaugehouse.sources.scratch import Scratch, materialize

# Window sizes in features. Longer items can match on any of their maximum-size windows.
# Size 1 uses a unigram feature, for items too short for bigrams.
_WINDOW_SIZES = (1, 2, 3, 4, *range(6, 49, 6))
# With a similarity threshold, shorter windows find the same matches, and each size in use costs one
# fingerprint per corpus word. Odd sizes have no tied bits, so their blocks collide less often.
_COARSE_WINDOW_SIZES = (1, 2, 3, 7)
# Decimal sums are exact, so passages with the same shingles score the same regardless of order.
_WEIGHT_TYPE = "decimal(18, 16)"


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a passage to a benchmark item.

    The document must have a window at that position within ``radius`` bits of an item window, and
    the passage must contain at least ``min_similarity`` of the item's shingle weight. Shingles are
    weighted by inverse item frequency, so benchmark boilerplate contributes little.

    Windows are short enough that every passage meeting the threshold has one within the radius. If
    ``min_similarity`` is 0, they are as long as the item allows and only the radius applies.
    ``blocks`` must be 2, 4 or 8. Fewer blocks give a larger index with fewer random collisions, and
    never change the result.
    """

    radius: int = 7
    blocks: int = 4
    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.blocks not in (2, 4, 8):
            raise ValueError(
                f"a fingerprint is cut into 2, 4 or 8 blocks, not {self.blocks}"
            )


def find_leaks(
    documents: DataFrame, items: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``leaks`` for each input row.

    ``items`` must have ``item_id`` and ``text``. Each leak describes an item's best-matching passage
    in the document (the earliest on a tie): ``item_id``, ``first_word`` (zero-based), ``n_words``
    and ``similarity``. Words are runs of letters and digits, compared case-insensitively. Items and
    documents without words never match.
    """
    leaks = broadcast_if_small(_compute_leaks(documents, items, rule))
    return (
        select_with_doc_key(documents)
        .join(leaks, DOC_KEY_COLUMN, "left")
        .select(
            f"{DOC_KEY_COLUMN}.doc_id",
            F.isnotnull("leaks").alias("contaminated"),
            F.size(empty_if_null("leaks")).alias("n_items"),
            empty_if_null("leaks").alias("leaks"),
        )
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags and return the rest unchanged."""
    return unwrap_rows(
        without_findings(wrap_rows(documents), _compute_leaks(documents, items, rule))
    )


def _compute_leaks(
    documents: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Compute and materialize ``leaks``, with one row per contaminated document."""
    texts = select_with_doc_key(documents)
    with Scratch(documents.sparkSession) as scratch:
        prepared_items = scratch.store(_prepare_items(items, rule))
        distinct_items = prepared_items.drop("item_id").distinct()
        shingle_weights = scratch.store(_compute_shingle_weights(distinct_items))
        sized_items = scratch.store(
            _with_window_size(distinct_items, shingle_weights, rule)
        )
        sizes = sorted(
            size for (size,) in sized_items.select("size").distinct().collect()
        ) or [1]
        hits = _find_matching_windows(
            texts, scratch.store(_index(sized_items, sizes, rule)), sizes, rule
        )
        candidates = with_findings(
            texts, scratch.store(_build_candidate_ranges(hits, rule))
        )
        best_matches = _find_best_matches(
            _find_shared_shingles(candidates, shingle_weights), rule
        )
        leak = F.struct("item_id", "first_word", "n_words", "similarity")
        return materialize(
            lookup_join(
                best_matches,
                prepared_items.select("item", "item_id"),
                ["item"],
                spread_by=[DOC_KEY_COLUMN],
            )
            .groupBy(DOC_KEY_COLUMN)
            .agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
        )


def _prepare_items(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Tokenize items into ``words``, and add the shingle ``width`` and content hash ``item``."""
    n_words = F.size("words")
    return (
        items.select("item_id", _words(text_or_empty()).alias("words"))
        .withColumns({"item": F.xxhash64("words"), "n_words": n_words})
        .withColumn("width", F.least(n_words, F.lit(rule.shingle_words)))
        .filter("n_words > 0")
    )


def _with_window_size(
    items: DataFrame, shingle_weights: DataFrame, rule: MatchRule
) -> DataFrame:
    """Add the largest window ``size`` that guarantees an unedited window in every match of an item.

    A match contains at least ``needed`` shingles, even if they are the highest-weighted ones. They
    form contiguous segments of the item, and each boundary between segments uses at least ``seam``
    of the passage's other shingles: the width minus one, minus the words by which segments can
    overlap because the item repeats them. This bounds the number of segments, and the longest
    segment is at least as long as the average.
    """
    is_below_threshold = _similarity(F.col("weight_before")) < rule.min_similarity
    min_shingle_counts = shingle_weights.groupBy("item").agg(
        F.count_if(is_below_threshold).alias("needed")
    )

    def all_shingles_unique(length: Column) -> Column:
        return (
            F.size(F.array_distinct(_shingles(length))) == F.col("n_words") - length + 1
        )

    overlap_lengths = F.array_remove(F.sequence(F.lit(1), "width"), F.col("width"))
    max_segments = F.expr(
        "if(seam = 0, needed, (n_words - width + 1 - needed) div seam + 1)"
    )
    min_intact_words = F.ceil(F.col("needed") / max_segments) + F.col("width") - 1
    window_sizes = _COARSE_WINDOW_SIZES if rule.min_similarity > 0 else _WINDOW_SIZES
    eligible_sizes = [
        F.when(F.col("intact") >= (size + 1 if size > 1 else 1), size)
        for size in window_sizes
    ]
    return (
        items.join(min_shingle_counts, "item")
        .withColumn("seam", F.size(F.filter(overlap_lengths, all_shingles_unique)))
        .withColumn(
            "intact",
            F.when(F.col("needed") > 0, min_intact_words).otherwise(F.col("n_words")),
        )
        .select("item", "words", F.greatest(*eligible_sizes).alias("size"))
    )


def _index(items: DataFrame, sizes: list[int], rule: MatchRule) -> DataFrame:
    words = F.col("words")
    hashes = F.when(F.col("size") > 1, _hash_words(words, True)).otherwise(
        _hash_words(words, False)
    )
    hashed_items = items.select(
        "item", "size", hashes.alias("hashes"), F.size(words).alias("n_words")
    )
    windows = _fingerprint_windows(hashed_items, max(sizes))
    return _explode_blocks(windows, rule).selectExpr(
        "block", "fingerprint AS item_fingerprint", "item", "n_words"
    )


def _find_matching_windows(
    texts: DataFrame, index: DataFrame, sizes: list[int], rule: MatchRule
) -> DataFrame:
    """Return the document windows, with their ``start``, within the radius of an item window."""

    def build_features(
        words: Column, use_bigrams: bool, window_sizes: list[int]
    ) -> Column:
        return F.struct(
            _hash_words(words, use_bigrams).alias("hashes"),
            F.lit(window_sizes).alias("sizes"),
        )

    feature_specs = [
        (use_bigrams, list(group))
        for use_bigrams, group in groupby(sizes, lambda size: size > 1)
    ]
    features = bind(
        _words(F.col("text")),
        lambda w: F.array([build_features(w, *spec) for spec in feature_specs]),
    )
    hashed_texts = texts.select(DOC_KEY_COLUMN, F.inline(features))
    hashes_by_size = hashed_texts.select(
        DOC_KEY_COLUMN, "hashes", F.explode("sizes").alias("size")
    )
    windows = _explode_blocks(_fingerprint_windows(hashes_by_size, max(sizes)), rule)
    hamming_distance = F.expr("bit_count(fingerprint ^ item_fingerprint)")
    return _join_near_blocks(windows, index, rule).filter(
        hamming_distance <= rule.radius
    )


def _join_near_blocks(
    windows: DataFrame, index: DataFrame, rule: MatchRule
) -> DataFrame:
    """Join document and item blocks that differ in at most ``radius // blocks`` bits.

    Either side can be expanded into bit-flip variants. The items are expanded if their variants
    can be broadcast. Otherwise the documents are, which costs more probes but still avoids a
    shuffle. The windows are shuffled only if the index itself is too large to broadcast.
    """
    index_variants = _explode_block_variants(index, rule)
    if fits_broadcast(index_variants):
        return windows.join(F.broadcast(index_variants), "block")
    if fits_broadcast(index):
        return _explode_block_variants(windows, rule).join(F.broadcast(index), "block")
    return lookup_join(
        windows, index_variants, ["block"], spread_by=[DOC_KEY_COLUMN, "start"]
    )


def _explode_block_variants(blocks: DataFrame, rule: MatchRule) -> DataFrame:
    """Explode each ``block`` into all variants with up to ``radius // blocks`` bits flipped."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(rule.radius // rule.blocks + 1)
        for bits in combinations(range(64 // rule.blocks), n_flips)
    ]
    blocks_with_masks = blocks.withColumn("flip", F.explode(F.lit(flip_masks)))
    return blocks_with_masks.withColumn("block", F.expr("block ^ flip")).drop("flip")


def _fingerprint_windows(df: DataFrame, max_size: int) -> DataFrame:
    """Return one row per sliding window of ``size`` ``hashes``, with its ``start`` and SimHash."""
    windows = df.withColumn(
        "start", F.explode(_window_offsets("hashes", F.col("size")))
    ).withColumn("hashes", F.slice("hashes", F.col("start") + 1, F.col("size")))
    return with_majority_bits(windows, "hashes", max_size, "fingerprint")


def _explode_blocks(windows: DataFrame, rule: MatchRule) -> DataFrame:
    """Return one row per ``block``, a join key packing the window size, block index and bits."""
    block_width = 64 // rule.blocks
    bits_sql = f"shiftrightunsigned(fingerprint, block_no * {block_width}) & {2**block_width - 1}L"
    block_key = F.expr(
        f"shiftleft(CAST(size * {rule.blocks} + block_no AS LONG), {block_width}) | ({bits_sql})"
    )
    exploded = windows.withColumn(
        "block_no", F.explode(F.lit(list(range(rule.blocks))))
    )
    return exploded.withColumn("block", block_key)


def _build_candidate_ranges(hits: DataFrame, rule: MatchRule) -> DataFrame:
    """Build each document's candidate ranges (``stretches``), covering all passages around its hits.

    A passage has ``span`` shingles, and a range covers ``span`` passages starting at consecutive
    words from ``first``. Each hit therefore needs at most two ranges, and nearby hits share them.
    """
    range_indices = F.expr(
        "sequence(greatest(start - span + 1, 0) div span, start div span)"
    )
    candidate_range = F.struct(
        "item", F.expr("int(stretch_no * span)").alias("first"), "span", "width"
    )
    return (
        hits.withColumn("width", F.least("n_words", F.lit(rule.shingle_words)))
        .withColumn("span", F.expr("n_words - width + 1"))
        .withColumn("stretch_no", F.explode(range_indices))
        .groupBy(DOC_KEY_COLUMN)
        .agg(F.collect_set(candidate_range).alias("stretches"))
    )


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Return each item's distinct shingles, with their inverse item frequency as ``weight``.

    ``weight_before`` is the running sum in descending weight order, excluding the current shingle.
    ``total`` is the item's total weight.
    """
    shingle = F.explode(F.array_distinct(_shingles(F.col("width")))).alias("shingle")
    item_shingles = items.select("item", "n_words", "width", shingle)
    weight = F.log1p(items.count() / F.count("*")).cast(_WEIGHT_TYPE)
    weights = item_shingles.groupBy("shingle").agg(weight.alias("weight"))
    item_window = Window.partitionBy("item")
    preceding_window = item_window.orderBy(F.desc("weight"), "shingle").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return lookup_join(item_shingles, weights, ["shingle"], spread_by=["item"]).select(
        "*",
        F.zeroifnull(F.sum("weight").over(preceding_window)).alias("weight_before"),
        F.sum("weight").over(item_window).alias("total"),
    )


def _find_shared_shingles(
    candidates: DataFrame, shingle_weights: DataFrame
) -> DataFrame:
    """Return the offsets (``at``) where a range shares a shingle with its item, always including 0."""

    def slice_ranges(words: Column) -> Column:
        def slice_range(candidate_range: Column) -> Column:
            length = 2 * (candidate_range["span"] - 1) + candidate_range["width"]
            return candidate_range.withField(
                "words", F.slice(words, candidate_range["first"] + 1, length)
            )

        return F.transform("stretches", slice_range)

    shingles = (
        candidates.select(
            DOC_KEY_COLUMN, F.inline(bind(_words(F.col("text")), slice_ranges))
        )
        .withColumn("length", F.size("words"))
        .select("*", F.posexplode(_shingles(F.col("width"))).alias("at", "shingle"))
        .drop("words")
    )
    weights = shingle_weights.select("item", "shingle", "weight", "total")
    joined = lookup_join(
        shingles,
        weights,
        ["item", "shingle"],
        spread_by=[DOC_KEY_COLUMN, "first"],
        how="left",
    )
    return joined.filter("weight IS NOT NULL OR at = 0")


def _find_best_matches(shared_shingles: DataFrame, rule: MatchRule) -> DataFrame:
    """Find the best passage per document and item, using a sliding sum of weights over each range."""
    range_window = Window.partitionBy(DOC_KEY_COLUMN, "item", "first")
    # A repeated shingle counts only after its previous occurrence has left the passage.
    previous_offset = F.lag("at", 1, -1).over(
        Window.partitionBy(DOC_KEY_COLUMN, "item", "first", "shingle").orderBy("at")
    )
    weight_deltas = F.array(
        F.expr("struct(greatest(at - span, previous) + 1 AS shift, weight AS change)"),
        F.expr("struct(at + 1 AS shift, -weight AS change)"),
    )
    matched_weight = F.sum("change").over(range_window.orderBy("shift"))
    passages = (
        shared_shingles.repartition(DOC_KEY_COLUMN, "item")
        .withColumns(
            {"previous": previous_offset, "total": F.max("total").over(range_window)}
        )
        .select("*", F.inline(weight_deltas))
        .filter("shift < span")
        .select(
            DOC_KEY_COLUMN,
            "item",
            F.expr("first + shift").alias("first_word"),
            F.expr("least(span + width - 1, length - shift)").alias("n_words"),
            F.zeroifnull(_similarity(matched_weight)).alias("similarity"),
        )
    )
    best_match = F.max(
        F.struct("similarity", -F.col("first_word"), "first_word", "n_words")
    )
    return (
        passages.filter(F.col("similarity") >= rule.min_similarity)
        .groupBy(DOC_KEY_COLUMN, "item")
        .agg(best_match.alias("best"))
        .select(
            DOC_KEY_COLUMN, "item", "best.first_word", "best.n_words", "best.similarity"
        )
    )


def _similarity(weight: Column) -> Column:
    return F.round(weight.cast("double") / F.col("total").cast("double"), 12)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _hash_words(words: Column, use_bigrams: bool) -> Column:
    if not use_bigrams:
        return F.transform(words, lambda word: F.xxhash64(word))
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda next_word, i: F.xxhash64(words[i], next_word))


def _window_offsets(array: str, length: Column) -> Column:
    """Return the start offset of every window of ``length`` elements, or null if none fits."""
    last_offset = F.size(array) - length
    return F.when(last_offset >= 0, F.sequence(F.lit(0), last_offset))


def _shingles(length: Column) -> Column:
    """Return all ``length``-word shingles of the ``words`` column, in order."""
    return F.transform(
        _window_offsets("words", length),
        lambda offset: F.array_join(F.slice("words", offset + 1, length), " "),
    )
