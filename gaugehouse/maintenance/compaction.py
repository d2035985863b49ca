"""Compact the small files left by frequent writes into fewer, larger files."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.operators.files import CompactionPolicy
from gaugehouse.sources import swaps
from gaugehouse.sources.scratch import Scratch
from gaugehouse.sources.tables import CatalogTable, create_small_df

_OUTPUTS_SCHEMA = (
    StructType()
    .add("_name", "string")
    .add("_outputs", "long")
    .add("_last_output", "long")
)


def compact(
    table: CatalogTable,
    policy: CompactionPolicy = CompactionPolicy(),
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[int, int]:
    """Compact small files in fragmented partitions; return the counts of files read and written.

    Files at or above the target size are never opened. Partitions are processed in bounded batches,
    and their files are replaced only after the row counts match. If ``fold`` is given, it is
    applied to the rows and its output is written instead, so the row count may change.
    """
    swaps.recover_pending_swaps(table)
    small_file_rows = table.read().filter(
        F.col("_metadata.file_size") < policy.target_bytes
    )
    small_files = (
        table.files()
        .filter(F.col("file_size_in_bytes") < policy.target_bytes)
        .withColumn("partition", F.to_json("file_partition"))
        .select("partition", "file_path", "record_count", "file_size_in_bytes")
    )
    files_read = files_written = 0
    with Scratch(table.spark) as scratch:
        file_listing = scratch.store(small_files.hint("rebalance", "partition"))
        for batch in swaps.iter_batches(
            _find_fragmented_partitions(file_listing, policy)
        ):
            partition_names = [row.partition for row in batch]
            existing_df = small_file_rows.filter(
                swaps.partition_name(table).isin(partition_names)
            )
            old_files = file_listing.filter(F.col("partition").isin(partition_names))
            compacted_df = (
                table.layout.arrange(fold(existing_df))
                if fold
                else _dealt(existing_df, table, batch)
            )
            expected_rows = None if fold else sum(row.records for row in batch)
            files_written += swaps.replace_files(
                table,
                existing_df,
                compacted_df,
                "replace",
                expected_rows,
                old_files=old_files,
            )
            files_read += sum(row.inputs for row in batch)
    return files_read, files_written


def _find_fragmented_partitions(
    small_files: DataFrame, policy: CompactionPolicy
) -> DataFrame:
    """Return the partitions to compact, with their row counts and input and output file counts."""
    return (
        small_files.groupBy("partition")
        .agg(
            F.count("*").alias("inputs"),
            F.sum("record_count").alias("records"),
            F.ceil(F.sum("file_size_in_bytes") / policy.target_bytes).alias("outputs"),
        )
        .filter(
            (F.col("inputs") >= policy.min_input_files) & F.expr("outputs < inputs")
        )
    )


def _dealt(df: DataFrame, table: CatalogTable, plan: Sequence[Row]) -> DataFrame:
    """Repartition each table partition's rows evenly, with one task per planned output file."""
    cumulative_outputs = list(accumulate(row.outputs for row in plan))
    num_tasks = max(
        table.spark.sparkContext.defaultParallelism,
        2 * (cumulative_outputs[-1] - len(plan)),
    )
    salted_df = df.withColumns(
        {
            "_partition": F.struct(*table.layout.partition_by),
            "_draw": F.xxhash64("_metadata.file_name", "_metadata.row_index"),
        }
    )
    records = [
        {"_name": row.partition, "_outputs": row.outputs, "_last_output": last_output}
        for row, last_output in zip(plan, cumulative_outputs, strict=True)
    ]
    plan_df = create_small_df(table.spark, records, _OUTPUTS_SCHEMA).withColumn(
        "_partition", F.from_json("_name", salted_df.schema["_partition"].dataType)
    )
    task_id = F.pmod(
        F.col("_last_output") - F.pmod("_draw", "_outputs"), F.lit(num_tasks)
    )
    joined_df = salted_df.join(F.broadcast(plan_df), "_partition")
    return joined_df.repartitionById(num_tasks, task_id.cast("int")).select(df.columns)
