"""Tables backed by Spark's built-in writers and catalog."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from gaugehouse import schemas
from gaugehouse.operators.joins import null_safe_join
from gaugehouse.session import preferring
from gaugehouse.sources.scratch import Scratch
from gaugehouse.sources.storage import Location, get_source_files, read_files
from gaugehouse.sources.streams import BatchId, Schedule

# Columns whose values differ between attempts to write the same row.
_PROCESSING_TIME_COLUMNS = ("ingested_at", "dlq_processed_at")
_STREAM_METADATA_DIR = "_spark_metadata"
_LAYOUTS_DIR = "_layouts"


class IncompatibleTableError(ValueError):
    """Raised when a table has an unexpected schema or does not support the requested write."""


@dataclass(frozen=True)
class Layout:
    """A table's schema and partition columns."""

    schema: StructType
    partition_by: tuple[str, ...] = ()

    def widened(self, columns: StructType) -> "Layout":
        """Return a copy of this layout with any new ``columns`` appended to the schema."""
        return replace(
            self, schema=schemas.concat_schemas(self.schema, self.lacking(columns))
        )

    def lacking(self, columns: StructType) -> StructType:
        """Return the ``columns`` missing from this schema, raising on a type mismatch."""
        existing_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        for field in columns:
            new_type = field.dataType.simpleString()
            if existing_types.get(field.name, new_type) != new_type:
                raise IncompatibleTableError(
                    f"{field.name} is {existing_types[field.name]}, not {new_type}"
                )
        return StructType(
            [field for field in columns if field.name not in existing_types]
        ).toNullable()

    def require(self, expected: "Layout") -> None:
        """Validate that rows with the ``expected`` layout can be written to this one."""
        if self.partition_by != expected.partition_by:
            raise IncompatibleTableError(
                f"the table is partitioned by {self.partition_by}, not by {expected.partition_by}"
            )
        if missing_columns := self.lacking(expected.schema).names:
            raise IncompatibleTableError(f"the table has no columns {missing_columns}")

    def pick(self, df: DataFrame) -> DataFrame:
        """Drop the columns of ``df`` that are not in the table schema."""
        return df.select([name for name in df.columns if name in self.schema.names])

    def arrange(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema, filling missing columns with null, and rebalance it.

        Rebalancing yields few, large files: a small partition goes to one task, a large one to many.
        """
        self.require(replace(self, schema=df.schema))
        input_columns = set(df.columns)
        select_exprs = [
            (
                _quote_identifier(field.name)
                if field.name in input_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
            )
            for field in self.schema
        ]
        return df.selectExpr(*select_exprs).hint("rebalance", *self.partition_by)


class Table(ABC):
    """The storage-independent table interface used by jobs."""

    spark: SparkSession
    name: str
    layout: Layout

    @abstractmethod
    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the current rows, optionally restricted by a partition filter."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows, filling missing columns with null and rejecting unknown columns."""

    @abstractmethod
    def append_stream(self, df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Append a stream with exactly-once semantics."""

    @abstractmethod
    def add_columns(self, columns: StructType) -> None:
        """Add any new columns as nullable, without rewriting data files."""

    def snapshots(self) -> DataFrame | None:
        """Return the table's commits as ``schemas.SNAPSHOTS``, or None if it has no history."""
        return None

    def files(self) -> DataFrame:
        """Return the table's current data files as ``schemas.DATA_FILES``."""
        null_snapshot_id = F.lit(None).cast("long")
        extra_columns = {
            "table_name": F.lit(self.name),
            "file_format": F.upper(F.substring_index("file_path", ".", -1)),
            "added_snapshot_id": null_snapshot_id,
            "deleted_snapshot_id": null_snapshot_id,
        }
        return (
            self._listed_files()
            .withColumns(extra_columns)
            .select(schemas.DATA_FILES.names)
        )

    def _listed_files(self) -> DataFrame:
        # No data columns are selected, so Spark reads only the footer of each Parquet file.
        return get_source_files(self.read(), self.layout.partition_by)


class FolderTable(Table):
    """A Parquet or JSON directory with an explicit schema, written by batch jobs or one stream."""

    _OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.file_format = file_format
        self.name = path.rpartition("/")[2]

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        schema = self.layout.schema
        paths = [self.path] if self.exists() else []
        df = read_files(self.spark, paths, self.file_format, schema, **self._OPTIONS)
        return _filter_partitions(df, partition_filter).select(schema.names)

    def append(self, df: DataFrame) -> None:
        _reject_mixed_writers(Location(self.spark, self.path), df)
        with preferring(df.sparkSession, get_write_settings(self.layout)):
            self.layout.arrange(df).write.save(
                self.path,
                self.file_format,
                "append",
                self._partitioning(),
                **self._OPTIONS,
            )

    def append_stream(self, df: DataFrame, schedule: Schedule) -> StreamingQuery:
        _reject_mixed_writers(Location(self.spark, self.path), df)
        with preferring(
            self.spark, get_write_settings(self.layout) | schedule.settings(self.spark)
        ):
            return schedule.writer(self.layout.arrange(df)).start(
                self.path,
                self.file_format,
                partitionBy=self._partitioning(),
                **self._OPTIONS,
            )

    def add_columns(self, columns: StructType) -> None:
        self.layout = self.layout.widened(columns)

    def _partitioning(self) -> list[str] | None:
        return list(self.layout.partition_by) or None


class CatalogTable(Table):
    """A table in a Spark catalog, in any format the session has a connector for.

    Supports alternating streaming and batch writes. Plain Parquet allows one writer at a time.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.identifier = identifier(name)
        describe_rows = spark.sql(f"DESCRIBE EXTENDED {self.identifier}").collect()
        labels = [row[0] for row in describe_rows]
        details = {row[0]: row[1] for row in describe_rows}
        # DESCRIBE repeats the partition columns under their own header, followed by a blank row.
        start = (
            labels.index("# col_name") + 1
            if "# col_name" in labels
            else labels.index("")
        )
        partition_by = tuple(labels[start : labels.index("", start)])
        self.layout = Layout(spark.table(self.identifier).schema, partition_by)
        self.provider = details["Provider"].lower()
        self.location = Location(spark, details["Location"])
        self._is_bucketed = "Num Buckets" in details

    @classmethod
    def register(
        cls,
        spark: SparkSession,
        name: str,
        layout: Layout,
        path: str,
        provider: str = "parquet",
    ) -> "CatalogTable":
        """Register ``database.table`` in the catalog, including any existing data at ``path``."""
        database = identifier(name.rpartition(".")[0])
        location = Location(spark, path)
        parent_path = location.path.rpartition("/")[0]
        partition_columns = map(_quote_identifier, layout.partition_by)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(parent_path)}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {identifier(name)} ({_to_column_ddl(layout.schema)})"
            f" USING {provider} LOCATION {_quote_literal(location.path)}"
            + (
                f" PARTITIONED BY ({', '.join(partition_columns)})"
                if layout.partition_by
                else ""
            )
        )
        table = cls(spark, name)
        if table.is_plain and layout.partition_by and location.names():
            spark.catalog.recoverPartitions(table.identifier)
        table._note_layout()
        return table

    @staticmethod
    def noted_layout(spark: SparkSession, path: str) -> Layout | None:
        """Load the latest layout saved under ``path``, if any, for use with a non-persistent catalog."""
        layouts_dir = Location(spark, path) / _LAYOUTS_DIR
        if not (file_names := layouts_dir.names()):
            return None
        schema, partition_by = json.loads((layouts_dir / file_names[-1]).read_text())
        return Layout(StructType.fromJson(schema), tuple(partition_by))

    @property
    def is_plain(self) -> bool:
        """Whether this is a plain Parquet table, with no bucketing or file sink metadata log."""
        is_writer_managed = (
            self._is_bucketed or (self.location / _STREAM_METADATA_DIR).exists()
        )
        return self.provider == "parquet" and not is_writer_managed

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        self.refresh()
        return _filter_partitions(self.spark.table(self.identifier), partition_filter)

    def refresh(self) -> None:
        self.spark.catalog.refreshTable(self.identifier)

    def append(self, df: DataFrame) -> None:
        _reject_mixed_writers(self.location, df)
        with preferring(df.sparkSession, get_write_settings(self.layout)):
            self.layout.arrange(df).write.insertInto(self.identifier)
        # A micro-batch has its own session, so the table's session must refresh to see new files.
        if df.sparkSession is not self.spark:
            self.refresh()

    def append_missing(self, df: DataFrame) -> None:
        """Append only the rows that a failed attempt did not write.

        Rows must be distinct from each other and from earlier data, e.g. by message offset.
        """
        join_keys = [
            name for name in df.columns if name not in _PROCESSING_TIME_COLUMNS
        ]
        with Scratch(self.spark) as scratch:
            df = scratch.store(df)
            existing_df = self.read(self.partitions_of(df))
            missing_df = scratch.store(
                null_safe_join(df, existing_df, join_keys, "left_anti")
            )
            if not missing_df.isEmpty():
                self.append(missing_df)

    def append_batch(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a micro-batch idempotently, so retries do not create duplicates."""
        (self.append_missing if batch_id.is_retry else self.append)(df)

    def append_stream(self, df: DataFrame, schedule: Schedule) -> StreamingQuery:
        # Avoid Spark's file sink, whose metadata log would prevent batch loads and compaction.
        return schedule.for_each_batch(df, self.append_batch, cached=False)

    def add_columns(self, columns: StructType) -> None:
        if new_columns := self.layout.lacking(columns):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD COLUMNS ({_to_column_ddl(new_columns)})"
            )
            self.layout = replace(
                self.layout, schema=self.spark.table(self.identifier).schema
            )
            self._note_layout()

    def partitions_of(self, batch_df: DataFrame) -> Column:
        """Build a filter matching the partitions present in ``batch_df``."""
        partition_key = F.to_json(F.struct(*self.layout.partition_by))
        affected_partitions = (
            batch_df.select(*self.layout.partition_by).distinct().select(partition_key)
        )
        return partition_key.isin([row[0] for row in affected_partitions.collect()])

    def add_partitions(self, partition_dirs: Iterable[str]) -> None:
        """Register partition directories, such as ``year=2026/month=1``, in the catalog."""
        if clauses := " ".join(map(_partition_clause, partition_dirs)):
            self.spark.sql(f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {clauses}")

    def drop_empty_partitions(self, partition_dirs: Iterable[str]) -> None:
        """Drop each given partition from the catalog if its directory is empty."""
        empty_dirs = [
            path for path in partition_dirs if (self.location / path).is_empty()
        ]
        if clauses := ", ".join(map(_partition_clause, empty_dirs)):
            self.spark.sql(f"ALTER TABLE {self.identifier} DROP IF EXISTS {clauses}")

    def change_lists(self) -> Location:
        """Return the directory containing the change logs of completed rewrites."""
        return self.location / "_done"

    def snapshots(self) -> DataFrame | None:
        if self.provider != "iceberg":
            return None
        commits = self._metadata_table("snapshots").withColumn(
            "table_name", F.lit(self.name)
        )
        return commits.select(schemas.SNAPSHOTS.names)

    def _listed_files(self) -> DataFrame:
        if self.provider != "iceberg":
            return super()._listed_files()
        files = self._metadata_table("files")
        partition = F.col("partition") if "partition" in files.columns else F.struct()
        return files.withColumn("file_partition", partition)

    def _metadata_table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.identifier}.{name}")

    def _note_layout(self) -> None:
        layout_file = (
            self.location / f"{_LAYOUTS_DIR}/{len(self.layout.schema):05d}.json"
        )
        if self.is_plain and not layout_file.exists():
            layout_file.publish(
                json.dumps([self.layout.schema.jsonValue(), self.layout.partition_by])
            )


def identifier(dotted_name: str) -> str:
    """Quote a name, optionally database-qualified, as a SQL identifier."""
    return ".".join(map(_quote_identifier, dotted_name.split(".")))


def get_write_settings(layout: Layout) -> dict[str, str]:
    """Return the recommended Spark SQL settings for writing a table with this layout."""
    # Spark's default encoding has no min/max statistics, which prevents data skipping on timestamps.
    settings = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    if layout.partition_by:
        # Per-file overhead dominates small writes to many partitions, so don't coalesce to one task.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
    return settings


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few job status records without starting a Python worker."""
    records_json = json.dumps(list(records), default=lambda dt: dt.isoformat())
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))
    )


def _reject_mixed_writers(folder: Location, df: DataFrame) -> None:
    """Reject mixed batch and streaming writes, as Spark reads only the files in a file sink's log."""
    has_stream_metadata = (folder / _STREAM_METADATA_DIR).exists()
    if has_stream_metadata != df.isStreaming and (
        has_stream_metadata or folder.names()
    ):
        raise IncompatibleTableError(
            f"{folder.path} cannot take both batches and a stream; use a catalog table"
        )


def _filter_partitions(df: DataFrame, partition_filter: Column | None) -> DataFrame:
    return df if partition_filter is None else df.filter(partition_filter)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _partition_clause(folder: str) -> str:
    partition_spec = (
        map(unquote, segment.split("=", 1)) for segment in folder.split("/")
    )
    return f"PARTITION ({', '.join(f'{_quote_identifier(name)} = {_quote_literal(value)}' for name, value in partition_spec)})"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _to_column_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        + (
            f" COMMENT {_quote_literal(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )
        for field in schema
    )
