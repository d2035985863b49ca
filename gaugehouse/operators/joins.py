"""Skew-resistant join utilities."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

BROADCAST_BYTES = 32 * 1024 * 1024
LOOKUP_SALT_BUCKETS = 32
HOT_KEY_FRACTION = 0.001
GROUP_SALT_BUCKETS = 1024
_SALT = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. Supports inner and left join types."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within ``BROADCAST_BYTES``. Triggers a job."""
    row_bytes = F.lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it fits; otherwise leave it to be shuffled."""
    return F.broadcast(stored) if fits_broadcast(stored) else stored


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that both sides are shuffled and neither is broadcast.

    Spark would otherwise decide by compressed size and collect many times that for each join.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Null-safe join a large batch or streaming DataFrame to a much smaller lookup table.

    The table is broadcast if its measured size fits. Otherwise hot keys are salted: their lookup
    rows are replicated ``LOOKUP_SALT_BUCKETS`` times, and each input row matches one replica based
    on its ``spread_by`` columns. In a stream any key may become hot, so all keys are salted.
    """
    if fits_broadcast(table):
        return null_safe_join(df, F.broadcast(table), keys, how)
    is_hot_key = F.lit(True)
    if not df.isStreaming:
        key_hash = F.xxhash64(
            *[F.col(name).cast(df.schema[name].dataType) for name in keys]
        )
        is_hot_key = key_hash.isin(
            df.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_FRACTION)
            .first()[0]
        )
    max_salt = F.when(is_hot_key, LOOKUP_SALT_BUCKETS - 1).otherwise(0)
    replicated = table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
    salted = df.withColumn(
        _SALT, F.when(is_hot_key, _salt(spread_by, LOOKUP_SALT_BUCKETS)).otherwise(0)
    )
    return null_safe_join(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
    refine: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add group aggregates to every row, avoiding the single task per group that a window needs.

    Rows are salted by their ``spread_by`` columns, and each group's aggregate row is replicated
    only to its non-empty salt buckets. ``refine`` may add columns to the aggregate rows or filter
    them; removing an aggregate row drops its whole group.
    """
    salted = df.withColumn(_SALT, _salt(spread_by, GROUP_SALT_BUCKETS))
    aggregated = salted.groupBy(*keys).agg(
        F.collect_set(_SALT).alias(_SALT), *aggregates
    )
    replicated = refine(aggregated).withColumn(_SALT, F.explode(_SALT))
    return null_safe_join(salted, replicated, [*keys, _SALT]).drop(_SALT)


def _salt(columns: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.hash(*columns), F.lit(num_buckets))
