"""Homomorphic multiset hashing of a text's paragraphs, using built-in expressions.

Each paragraph (a non-empty line) is hashed to a wide vector of integer lanes. The fingerprint is
the element-wise sum of these vectors modulo a power of two. It is therefore independent of
paragraph order, and can be updated incrementally without reading the unchanged paragraphs.

The leading lanes hold the paragraph's SHA-512 digest for reliable equality checks. The remaining
lanes each hold +1 or -1, so their dot product estimates how many paragraphs two texts share.
The hash protects against accidental collisions, but not against deliberate collision attacks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import bind, empty_if_null

LANE_BITS = 32
DIGEST_LANES = 16
SIGN_LANES = 128

_MODULUS = 2**LANE_BITS
_LANE_DIGITS = LANE_BITS // 4


def fingerprint(text: Column | str) -> Column:
    """Return a text's fingerprint as an array of lanes, all zero for null or empty text."""
    paragraphs = empty_if_null(F.array_remove(F.split(text, "\n"), ""))
    digests = F.transform(
        paragraphs, lambda paragraph: from_hex(F.sha2(paragraph, 512))
    )
    return F.transform(bind(digests, _lane_sums), _apply_modulus)


def add_paragraphs(lanes: Column, paragraphs: Column | str) -> Column:
    """Return the fingerprint after inserting the lines of ``paragraphs`` anywhere in the text."""
    return F.zip_with(
        lanes, fingerprint(paragraphs), lambda lane, added: _apply_modulus(lane + added)
    )


def delete(lanes: Column, paragraphs: Column | str) -> Column:
    """Return the fingerprint after removing the lines of ``paragraphs`` from the text."""
    return F.zip_with(
        lanes,
        fingerprint(paragraphs),
        lambda lane, removed: _apply_modulus(lane - removed),
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' paragraphs from their fingerprints.

    Equal fingerprints give exactly 1. The standard error is about 0.05 for unrelated texts.
    """

    def estimate_from_signs(signs: Column) -> Column:
        a, b = signs[0], signs[1]
        intersection = _dot_product(a, b)
        return F.try_divide(
            intersection, _dot_product(a, a) + _dot_product(b, b) - intersection
        )

    estimate = bind(
        F.array(_extract_sign_lanes(left), _extract_sign_lanes(right)),
        estimate_from_signs,
    )
    return F.when(left == right, 1.0).otherwise(F.greatest(estimate, F.lit(0.0)))


def to_hex(lanes: Column | str) -> Column:
    """Encode a fingerprint as a fixed-length lowercase hex string."""
    hex_lanes = F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _LANE_DIGITS, "0"))
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Decode a hex string into an array of lanes."""
    hex_lanes = F.regexp_extract_all(hex_string, F.lit(f".{{{_LANE_DIGITS}}}"), 0)
    return F.transform(
        hex_lanes, lambda hex_lane: F.conv(hex_lane, 16, 10).cast("long")
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the hex-encoded ``fingerprint`` of ``text`` for each input row."""
    return documents.select("doc_id", to_hex(fingerprint("text")).alias("fingerprint"))


def compare_versions(documents: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with other text columns in the same row.

    Each column name in ``versions`` adds ``<name>_fingerprint`` and ``near_<name>``, the score from
    :func:`estimate_jaccard_similarity`. Existing columns with these names are overwritten.
    """
    source_columns = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in versions
    }
    base_fingerprint = F.col("fingerprint")
    return (
        documents.withColumns(
            {name: fingerprint(text) for name, text in source_columns.items()}
        )
        .withColumns(
            {
                f"near_{v}": estimate_jaccard_similarity(
                    base_fingerprint, F.col(f"{v}_fingerprint")
                )
                for v in versions
            }
        )
        .withColumns({name: to_hex(name) for name in source_columns})
    )


def _lane_sums(digests: Column) -> Column:
    def get_lane_values(lane_index: Column) -> Column:
        return F.transform(digests, lambda digest: digest[lane_index])

    def sum_lane(lane_index: Column) -> Column:
        return F.aggregate(
            get_lane_values(lane_index), F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    def sum_signs(values: Column) -> Column:
        def count_ones(bit: Column) -> Column:
            return F.aggregate(values, F.lit(0), lambda acc, x: acc + F.bit_get(x, bit))

        return F.transform(
            _index_range(LANE_BITS), lambda bit: 2 * count_ones(bit) - F.size(values)
        )

    sign_sums = F.transform(
        _index_range(SIGN_LANES // LANE_BITS),
        lambda i: bind(get_lane_values(i), sum_signs),
    )
    return F.concat(
        F.transform(_index_range(DIGEST_LANES), sum_lane), F.flatten(sign_sums)
    )


def _extract_sign_lanes(lanes: Column) -> Column:
    half_modulus = _MODULUS // 2
    return F.transform(
        F.slice(lanes, DIGEST_LANES + 1, SIGN_LANES),
        lambda lane: (_apply_modulus(lane + half_modulus) - half_modulus).cast(
            "double"
        ),
    )


def _dot_product(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _apply_modulus(lane: Column) -> Column:
    return lane.bitwiseAND(_MODULUS - 1)


def _index_range(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))
