"""Deterministic stratified sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.joins import null_safe_join
from gaugehouse.operators.ordering import top_n_per_group

_UNIFORM_BITS = 52


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly from each group, keeping all rows of smaller groups.

    Adds ``sample_no``, ``group_rows`` and the ``weight`` that scales the sample up to its group.

    Each row gets an exponentially distributed arrival time derived from a hash of its values and
    the seed. The earliest arrivals are selected, so the result is independent of row order.
    Duplicate rows must be sampled independently, so they are counted, and arrival times are
    generated only for their ``size`` earliest copies: with ``m`` copies remaining, the next
    interarrival time is an exponential variate divided by ``m``.
    """
    columns = df.columns

    def draw_interarrival_time(copy_no: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *columns, copy_no), 64 - _UNIFORM_BITS
        )
        return -F.log((hash_bits + 0.5) / 2.0**_UNIFORM_BITS) / (
            F.col("_copies") - copy_no + 1
        )

    copy_no = F.col("_copy")
    arrival_time = F.when(copy_no == 1, draw_interarrival_time(copy_no)).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), copy_no),
            F.lit(0.0),
            lambda acc, n: acc + draw_interarrival_time(n),
        )
    )
    candidate_count = F.least("_copies", F.lit(size)).cast("int")
    candidates = (
        df.groupBy(columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), candidate_count)))
        .select(*columns, arrival_time.alias("_arrival"))
    )
    sampled = top_n_per_group(
        candidates, keys, ["_arrival", *columns], size, "sample_no"
    )
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    return null_safe_join(sampled, group_sizes, keys).select(
        *keys,
        "sample_no",
        "group_rows",
        (F.col("group_rows") / F.least("group_rows", F.lit(size))).alias("weight"),
        *[name for name in columns if name not in keys],
    )
