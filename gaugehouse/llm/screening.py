"""Join a corpus with materialized per-document findings while shuffling as little text as possible.

Findings are broadcast if they are small enough. Otherwise a fixed-size Bloom filter is broadcast,
and only rows that pass it are shuffled for the exact join. The false positive rate is about 1% at
five million keys and 20% at twenty million. With far more keys every row is shuffled, but the
result is always the same.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import DOC_KEY_COLUMN
from gaugehouse.operators.joins import fits_broadcast

# Maximum number of 64-bit words in the Bloom filter. Each key sets a few bits in a single word.
FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def with_findings(
    rows: DataFrame, findings: DataFrame, key: str = DOC_KEY_COLUMN
) -> DataFrame:
    """Inner join ``rows`` and ``findings`` on ``key``, which must have the same type in both."""
    if fits_broadcast(findings):
        return rows.join(F.broadcast(findings), key)
    candidates, _ = split_by_possible_findings(rows, findings, key)
    return candidates.join(findings, key)


def without_findings(
    rows: DataFrame, findings: DataFrame, key: str = DOC_KEY_COLUMN
) -> DataFrame:
    """Return the rows whose ``key`` is not in ``findings`` (a left anti join)."""
    keys = findings.select(key)
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), key, "left_anti")
    candidates, unmatched = split_by_possible_findings(rows, keys, key)
    return candidates.join(keys, key, "left_anti").unionByName(unmatched)


def split_by_possible_findings(
    rows: DataFrame, findings: DataFrame, key: str = DOC_KEY_COLUMN
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter."""
    word_index = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)).alias("_word_no")
    bit_positions = (f"int(xxhash64({key}, {i}) & 63)" for i in range(_BITS_PER_KEY))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = findings.groupBy(word_index).agg(F.bit_or(bitmask).alias("_word"))
    probed = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word_no", "left"
    )
    may_match = F.col("_word").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(may_match).select(rows.columns), probed.filter(
        ~may_match
    ).select(rows.columns)
