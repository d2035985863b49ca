"""Replace individual data files of a plain Parquet table with newly written ones.

Spark can only overwrite whole partitions, which deletes their previous files. This module first
writes the new files to a hidden staging directory in the table, counts their rows and saves a
change log. It then moves the new files in and archives the old ones in another hidden directory::

    _staged/<id>/     new files, until they are moved into the table
    _pending/<id>/    the change log, until fully applied; then moved to _done/ or the history
    _replaced/<id>/   files removed from the table

A failure loses no data, and the next job completes the moves. The moves are not atomic: concurrent
readers can see duplicate rows, so only rewrite a table while nothing else is using it.
"""

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime
from itertools import islice
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gaugehouse.functions.utc import timestamp_lit
from gaugehouse.session import preferring
from gaugehouse.sources.storage import Location, get_source_files, read_files
from gaugehouse.sources.tables import (
    CatalogTable,
    IncompatibleTableError,
    get_write_settings,
)

STAGED = "_staged"
PENDING = "_pending"
REPLACED = "_replaced"
PARTITION_BATCH_SIZE = 1000

# One row per added (sign 1) or removed (-1) file, plus one for the commit itself (0).
# Paths are relative to the table root.
CHANGE_LOG_SCHEMA = (
    "snapshot_id long, committed_at timestamp, operation string, sign int, path string,"
    " hidden_path string, record_count long"
)

_MOVE_PARALLELISM = 16
_MOVES_AT_ONCE = 4096


class RowCountError(RuntimeError):
    """Raised when a rewrite produces an unexpected row count."""


def validate_row_count(expected: int, actual: int) -> None:
    """Raise ``RowCountError`` if a rewrite lost or added rows."""
    if expected != actual:
        raise RowCountError(f"{expected} rows were rewritten as {actual}")


def partition_name(table: CatalogTable) -> Column:
    """Return a row's partition values as a JSON string. Filtering on it prunes partitions."""
    return F.to_json(F.struct(*table.layout.partition_by)).alias("partition")


def iter_batches(
    df: DataFrame, size: int = PARTITION_BATCH_SIZE
) -> Iterator[list[Row]]:
    """Yield the rows of ``df`` on the driver in batches of at most ``size``."""
    row_iter = df.toLocalIterator()
    while batch := list(islice(row_iter, size)):
        yield batch


def replace_files(
    table: CatalogTable,
    old: DataFrame | None,
    new: DataFrame,
    operation: str,
    expected_rows: int | None = None,
    swap_id: str | None = None,
    at: datetime | None = None,
    old_files: DataFrame | None = None,
) -> int:
    """Replace the source files of ``old`` with ``new`` and return the number of files written.

    ``new`` is written without repartitioning, one file per task and table partition. If
    ``expected_rows`` is given and the staged row count differs, the table is left unchanged. If
    the source files of ``old`` are already listed, pass them as ``old_files`` to avoid a scan.
    """
    if not table.is_plain:
        raise IncompatibleTableError(
            f"the files of {table.name} are managed by its writer"
        )
    spark = table.spark
    layout = table.layout
    attempt_id = uuid4()
    staging_dir = table.location / f"{STAGED}/{attempt_id.hex}"
    staging_prefix = f"{STAGED}/{attempt_id.hex}/"
    with preferring(new.sparkSession, get_write_settings(layout)):
        new.write.save(
            staging_dir.path, table.provider, partitionBy=list(layout.partition_by)
        )

    staged_df = read_files(spark, [staging_dir.path], table.provider, layout.schema)
    changes = _to_change_entries(
        table,
        get_source_files(staged_df, []),
        1,
        F.concat(F.lit(staging_prefix), "path"),
    )
    if old is not None:
        removed_files = get_source_files(old, []) if old_files is None else old_files
        archive_path = F.concat(F.lit(f"{REPLACED}/{attempt_id.hex}/"), F.sha1("path"))
        changes = changes.union(
            _to_change_entries(table, removed_files, -1, archive_path)
        )
    commit_columns = {
        "snapshot_id": F.lit(attempt_id.int >> 65),
        "committed_at": timestamp_lit(at or datetime.now(UTC)),
        "operation": F.lit(operation),
    }
    commit_marker = spark.range(0, 1, 1, 1).select(F.lit(0).alias("sign"))
    staged_log_dir = staging_dir / ".changes/list"
    change_log = changes.unionByName(
        commit_marker, allowMissingColumns=True
    ).withColumns(commit_columns)
    change_log.write.parquet(staged_log_dir.path)

    totals = _summarize_changes(staged_log_dir)
    if expected_rows is not None:
        validate_row_count(expected_rows, totals.added_rows)
    pending_dir = table.location / f"{PENDING}/{swap_id or attempt_id.hex}"
    staged_log_dir.move_to(pending_dir)
    _complete_swap(table, pending_dir, totals)
    staging_dir.file_system.delete(staging_dir.handle, True)
    return totals.added_files


def recover_pending_swaps(table: CatalogTable) -> None:
    """Complete any file moves left unfinished by a failed job."""
    for swap_id in (table.location / PENDING).names():
        pending_dir = table.location / f"{PENDING}/{swap_id}"
        _complete_swap(table, pending_dir, _summarize_changes(pending_dir))


def relative_path(table: CatalogTable, file_path: Column | str) -> Column:
    """Return a data file's path relative to the table root: partition directories and file name."""
    return F.substring_index(file_path, "/", -len(table.layout.partition_by) - 1)


def _to_change_entries(
    table: CatalogTable, files: DataFrame, sign: int, hidden_path: Column
) -> DataFrame:
    return files.withColumn("path", relative_path(table, "file_path")).select(
        F.lit(sign).alias("sign"),
        "path",
        hidden_path.alias("hidden_path"),
        "record_count",
    )


def _summarize_changes(log_dir: Location) -> Row:
    changes = log_dir.spark.read.schema(CHANGE_LOG_SCHEMA).parquet(log_dir.path)
    sign = F.col("sign")
    return changes.agg(
        F.count_if(sign > 0).alias("added_files"),
        F.count_if(sign < 0).alias("removed_files"),
        F.zeroifnull(F.sum(F.when(sign > 0, F.col("record_count")))).alias(
            "added_rows"
        ),
    ).first()


def _complete_swap(table: CatalogTable, pending_dir: Location, totals: Row) -> None:
    changes = table.spark.read.schema(CHANGE_LOG_SCHEMA).parquet(pending_dir.path)
    partition_dir = F.regexp_extract("path", "(?s)(.*)/", 1).alias("folder")
    for sign, file_count, source_column, target_column, update_catalog in (
        (1, totals.added_files, "hidden_path", "path", table.add_partitions),
        (-1, totals.removed_files, "path", "hidden_path", table.drop_empty_partitions),
    ):
        files = changes.filter(F.col("sign") == sign)
        _move_files(
            table.location, files.select(source_column, target_column), file_count
        )
        if file_count and table.layout.partition_by:
            for batch in iter_batches(files.select(partition_dir).distinct()):
                update_catalog({row.folder for row in batch})
    pending_dir.move_to(table.change_lists() / pending_dir.name)
    table.refresh()


def _move_files(
    base_dir: Location, moves: DataFrame, file_count: int | None = None
) -> None:
    """Move each source file under ``base_dir`` to its target, skipping completed moves."""
    file_count = moves.count() if file_count is None else file_count
    if file_count:
        partitioned_moves = moves.repartition(file_count // _MOVES_AT_ONCE + 1)
        uri = base_dir.handle.toUri()
        if uri.getScheme() == "file":
            _move_on_executors(uri.getPath(), partitioned_moves)
        else:
            _move_on_driver(base_dir, partitioned_moves)


def _move_on_executors(base_dir: str, moves: DataFrame) -> None:
    def move_file(source: Path, target: Path) -> None:
        target.parent.mkdir(parents=True, exist_ok=True)
        # Another attempt of the same task may move the file first.
        with suppress(FileNotFoundError):
            if not target.exists():
                source.rename(target)
        if source.exists() or not target.exists():
            raise OSError(f"cannot move {source} to {target}")
        # On a mounted file system, Hadoop stores the checksum in a .crc sidecar file.
        with suppress(FileNotFoundError):
            source.with_name(f".{source.name}.crc").rename(
                target.with_name(f".{target.name}.crc")
            )

    def process_partition(rows: Iterable[Row]) -> None:
        for source, target in rows:
            move_file(Path(base_dir, source), Path(base_dir, target))

    moves.foreachPartition(process_partition)


def _move_on_driver(base_dir: Location, moves: DataFrame) -> None:
    """Move files in batches on the driver, because Python workers have no Hadoop client."""

    def move_file(paths: Row) -> None:
        source, target = (base_dir / path for path in paths)
        if source.exists() or not target.exists():
            source.move_to(target)

    with ThreadPoolExecutor(_MOVE_PARALLELISM) as pool:
        for batch in iter_batches(moves, _MOVES_AT_ONCE):
            list(pool.map(move_file, batch))
