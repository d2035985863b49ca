"""Skew-resistant ordered operations: top-N, running aggregates and exact percentiles.

A plain window sorts all rows of a partition key in one task. These operators avoid that by either
pruning rows before the shuffle, or splitting the sort range into blocks and propagating only the
per-block aggregates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.operators.joins import null_safe_join
from gaugehouse.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_BLOCK = "_block"
_IS_CARRY_ROW = "_carried"
_BLOCKS_PER_LOG_UNIT = 256


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n(rows: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered in a leading ``row_no`` column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(row_number.alias("row_no"), "*")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    rank_column: str = "row_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in ``rank_column``.

    Spark pushes rank limits of up to 1000 down into each scan task, so at most ``n`` rows per
    group and task are shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = rows.withColumn(rank_column, F.row_number().over(window))
    return ranked.filter(F.col(rank_column) <= n)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    totals: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    ``block`` is a coarse bucketing expression that must be non-decreasing in ``order``, such as a
    timestamp truncated to the hour. If omitted, evenly sized blocks are derived by range
    partitioning, at the cost of materializing the rows.
    """
    return _with_running_aggregates(rows, keys, order, totals, block, F.sum)


def with_running_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    maxima: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Like :func:`with_running_totals`, but compute running maxima."""
    return _with_running_aggregates(rows, keys, order, maxima, block, F.max)


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
    block: Column | None,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    if block is None:
        range_partitioned = rows.repartitionByRange(*keys, *order)
        block_rows = materialize(
            range_partitioned.withColumn(_BLOCK, F.spark_partition_id())
        )
    else:
        block_rows = rows.withColumn(_BLOCK, block)
    block_rows = block_rows.withColumns(dict(values))

    # Seed each block with a carry row that sorts first and aggregates all preceding blocks.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        block_rows.groupBy(*keys, _BLOCK)
        .agg(*[agg_func(name).alias(name) for name in values])
        .withColumns(
            {_IS_CARRY_ROW: F.lit(True)}
            | {name: agg_func(name).over(preceding_window) for name in values}
        )
    )
    running_window = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(F.asc_nulls_last(_IS_CARRY_ROW), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        block_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter(F.isnull(_IS_CARRY_ROW))
        .drop(_BLOCK, _IS_CARRY_ROW)
    )


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    flags: Sequence[str] = (),
) -> DataFrame:
    """Compute exact percentiles and summary statistics of a numeric column per group.

    Uses the nearest-rank method: the non-null value at ascending rank ``ceil(percent / 100 * n)``.
    The result also includes ``row_count``, ``value_count`` (n), ``mean``, ``maximum`` and, for each
    boolean column in ``flags``, its count of true values under the same name.

    The input is read once and reduced to counts per distinct value. These counts are summed into
    narrow value buckets, and only buckets that contain a target rank are sorted.
    """
    numeric_value = F.nanvl(F.col(value_column).cast("double"), F.lit(float("inf")))
    bucket = F.rint(
        F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * _BLOCKS_PER_LOG_UNIT
    )
    value_counts = (
        rows.groupBy(*keys, value_column, *flags).count().withColumn(_BLOCK, bucket)
    )

    target_ranks = {
        name: F.expr(f"(value_count * {percent:d} + 99) DIV 100")
        for name, percent in percentiles.items()
    }
    is_target_bucket = F.col("value_count") == 0
    for rank in target_ranks.values():
        is_target_bucket |= (rank - F.col("below")).between(1, F.col("in_band"))
    target_buckets = _compute_bucket_stats(
        value_counts, keys, value_column, flags
    ).filter(is_target_bucket)

    cumulative_count = F.col("below") + F.sum("count").over(
        Window.partitionBy(*keys, _BLOCK).orderBy(value_column)
    )
    stat_columns = ("row_count", "value_count", "mean", "maximum", *flags)
    return (
        null_safe_join(value_counts.drop(*flags), target_buckets, [*keys, _BLOCK])
        .repartition(*keys)
        .withColumn("reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            *[F.max(name).alias(name) for name in stat_columns],
            *[
                F.min(F.when(F.col("reached") >= rank, F.col(value_column))).alias(name)
                for name, rank in target_ranks.items()
            ],
        )
    )


def _compute_bucket_stats(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    flags: Sequence[str],
) -> DataFrame:
    """Count values within (``in_band``) and ``below`` each bucket, and add group statistics."""
    count = F.col("count")
    group_window = Window.partitionBy(*keys)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    bucket_size = count_rows_where(F.isnotnull(value_column))
    bucket_sum = F.sum(F.col(value_column).cast("double") * count)
    return value_counts.groupBy(*keys, _BLOCK).agg(
        bucket_size.alias("in_band"),
        (F.sum(bucket_size).over(group_window.orderBy(_BLOCK)) - bucket_size).alias(
            "below"
        ),
        F.sum(F.sum(count)).over(group_window).alias("row_count"),
        F.sum(bucket_size).over(group_window).alias("value_count"),
        F.try_divide(
            F.sum(bucket_sum).over(group_window), F.sum(bucket_size).over(group_window)
        ).alias("mean"),
        F.max(F.max(value_column)).over(group_window).alias("maximum"),
        *[
            F.sum(count_rows_where(F.col(flag))).over(group_window).alias(flag)
            for flag in flags
        ],
    )
