"""File utilities for any storage that Spark supports (local, HDFS, object stores)."""

from collections.abc import Sequence
from copy import copy
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gaugehouse.session import preferring

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Location:
    """A file or directory, accessed through the Hadoop FileSystem for its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._java_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._java_path(path)
        self.file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.handle = self.file_system.makeQualified(hadoop_path)
        self.path: str = self.handle.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child.handle = self._java_path(child.path)
        return child

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self.file_system.exists(self.handle)

    def is_empty(self) -> bool:
        return not self.file_system.listStatusIterator(self.handle).hasNext()

    def make_folder(self) -> None:
        if not self.file_system.mkdirs(self.handle):
            raise OSError(f"cannot create {self.path}")

    def names(self, pattern: str = "[^._]*") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        statuses = self.file_system.globStatus((self / pattern).handle) or []
        return [status.getPath().getName() for status in statuses]

    def move_to(self, target: "Location") -> None:
        self.file_system.mkdirs(target.handle.getParent())
        if target.exists() or not self.file_system.rename(self.handle, target.handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: str | DataFrame) -> None:
        """Atomically create a text file or Parquet directory by renaming a temporary path."""
        temp_location = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.{uuid4().hex}"
        )
        if isinstance(content, DataFrame):
            content.write.parquet(temp_location.path)
        else:
            stream = self.file_system.create(temp_location.handle, False)
            try:
                stream.write(content.encode())
            finally:
                stream.close()
        temp_location.move_to(self)

    def _java(self, class_name: str) -> JavaObject:
        return getattr(self.spark._jvm, class_name)


def read_files(
    spark: SparkSession,
    paths: list[str],
    file_format: str,
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read many files or directories, listing them with one task per core rather than per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return spark.read.load(paths, file_format, schema, **options)


def list_objects(spark: SparkSession, *directories: str) -> DataFrame:
    """Recursively list each non-hidden file's path, size and modification time without opening it."""
    return read_files(
        spark, list(directories), "binaryFile", recursiveFileLookup=True
    ).selectExpr("path", "length AS size_bytes", "modificationTime AS modified_at")


def normalize_scan_path(path_column: str = "_metadata.file_path") -> Column:
    """Convert a URL-encoded path from a scan or stream to the format used by file listings."""
    return F.regexp_replace(_unescape_path(path_column), r"\A(\w+):///", "$1:/")


def parse_partition_values(
    relative_path: str, partition_fields: Sequence[StructField]
) -> Column:
    """Parse a file's ``name=value`` directories into a struct of partition values, as a scan would."""
    values = []
    for depth, field in enumerate(partition_fields, start=1):
        segment = F.split_part(relative_path, F.lit("/"), F.lit(depth))
        raw_value = F.nullif(
            _unescape_path(F.substring_index(segment, "=", -1)), F.lit(_NULL_PARTITION)
        )
        values.append(raw_value.cast(field.dataType).alias(field.name))
    return F.struct(*values)


def get_source_files(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return each source file's path, partition, size and number of rows in ``df``."""
    grouped_by_file = df.groupBy(
        "_metadata.file_path", "_metadata.file_size", *partition_by
    )
    return grouped_by_file.agg(F.count("*").alias("record_count")).select(
        normalize_scan_path("file_path").alias("file_path"),
        F.struct(*partition_by).alias("file_partition"),
        "record_count",
        F.col("file_size").alias("file_size_in_bytes"),
    )


def _unescape_path(path: Column | str) -> Column:
    # The path is percent-encoded, but a plus sign is literal and must not decode to a space.
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
