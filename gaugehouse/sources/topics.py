"""Message topics backed by Kafka or by a directory of Parquet files with the same schema."""

import json
import math
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import schemas
from gaugehouse.functions.utc import EPOCH, MICROSECOND
from gaugehouse.operators.joins import broadcast_if_small
from gaugehouse.sources.storage import (
    Location,
    list_objects,
    read_files,
    normalize_scan_path,
)
from gaugehouse.sources.streams import get_last_batch_id
from gaugehouse.sources.tables import create_empty_df

EARLIEST = "earliest"
LATEST = "latest"


class Backlog(NamedTuple):
    """Consumer lag: the number of unread messages and, if known, their oldest broker timestamp."""

    messages: int
    oldest: datetime | None = None


class Topic(ABC):
    """A source and sink for messages with the ``schemas.MESSAGES`` schema."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    @abstractmethod
    def backlog(self, checkpoint: str) -> Backlog:
        """Return the backlog after a query's committed offsets, without reading payloads."""

    @abstractmethod
    def stream(
        self, start: str = EARLIEST, checkpoints: str | None = None
    ) -> DataFrame:
        """Read the topic as a streaming DataFrame.

        ``start`` is ``"earliest"`` or ``"latest"`` and only applies to the consumer's first run.
        Later runs resume from the progress stored under ``checkpoints``.
        """

    @abstractmethod
    def publish(self, df: DataFrame, key: Column, value: Column, order: Column) -> None:
        """Publish one binary key/value message per row, sorted by ``order`` within each key."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector on the session's classpath."""

    spark: SparkSession
    servers: str
    name: str
    fail_on_data_loss: bool = False
    extra_options: Mapping[str, str] = field(default_factory=dict)
    rows_per_key_and_write: int = 5_000_000

    def reader_options(self, start: str = EARLIEST) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": _validate_start_position(start),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            # Split a topic partition skewed by a hot key across several tasks.
            "maxRecordsPerPartition": "500000",
            **self.extra_options,
        }

    def writer_options(self) -> dict[str, str]:
        # An idempotent producer preserves per-key ordering across retries.
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.extra_options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka connector records to the library's message schema."""
        return records.select(
            F.col("partition").cast("long").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            "key",
            "value",
            "timestamp",
        )

    def read(self) -> DataFrame:
        return self.as_messages(
            self.spark.read.load(format="kafka", **self.reader_options())
        )

    def backlog(self, checkpoint: str) -> Backlog:
        """Sum the lag of all partitions, using the beginning offset where none is committed."""
        committed = _read_committed_offsets(self.spark, checkpoint).get(self.name, {})
        ranges = self.offset_ranges().items()
        return Backlog(
            sum(end - committed.get(str(part), start) for part, (start, end) in ranges)
        )

    def offset_ranges(self) -> dict[int, tuple[int, int]]:
        """Fetch each partition's current beginning and end offsets from the broker."""
        jvm = self.spark._jvm
        kafka = jvm.org.apache.kafka
        properties = jvm.java.util.Properties()
        for name, value in self.reader_options().items():
            if name.startswith("kafka."):
                properties.put(name.removeprefix("kafka."), value)
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            properties, deserializer, deserializer
        )
        try:
            part_ids = [info.partition() for info in consumer.partitionsFor(self.name)]
            partitions = [
                kafka.common.TopicPartition(self.name, part_id) for part_id in part_ids
            ]
            starts = consumer.beginningOffsets(partitions)
            ends = consumer.endOffsets(partitions)
            return {part.partition(): (starts[part], ends[part]) for part in partitions}
        finally:
            consumer.close()

    def stream(
        self, start: str = EARLIEST, checkpoints: str | None = None
    ) -> DataFrame:
        options = self.reader_options(start)
        return self.as_messages(self.spark.readStream.load(format="kafka", **options))

    def publish(self, df: DataFrame, key: Column, value: Column, order: Column) -> None:
        """Publish rows using one task per key in each write, as Kafka only orders per producer.

        To bound task size, large inputs are written in consecutive ranges of ``order``, each with
        about ``rows_per_key_and_write`` rows of the hottest key.
        """
        null_key_salt = F.when(key.isNull(), F.xxhash64(order))
        for in_range in build_time_range_filters(
            df, key, order, self.rows_per_key_and_write
        ):
            partitioned_df = df.filter(in_range).repartition(key, null_key_salt)
            sorted_df = partitioned_df.sortWithinPartitions(order)
            records = sorted_df.select(key.alias("key"), value.alias("value"))
            records.write.save(format="kafka", **self.writer_options())


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a Parquet file or a landing directory of Parquet files."""

    spark: SparkSession
    path: str
    partitions: int = 12
    max_files_per_batch: int | None = None

    def read(self) -> DataFrame:
        if not Location(self.spark, self.path).exists():
            return create_empty_df(self.spark, schemas.MESSAGES)
        return self.spark.read.schema(schemas.MESSAGES).parquet(
            self.path, recursiveFileLookup=True
        )

    def backlog(self, checkpoint: str) -> Backlog:
        """Compute the backlog from files that the checkpoint does not list as committed."""
        unread = self._files()
        if offsets := _read_committed_offsets(self.spark, checkpoint):
            log_paths = [f"{checkpoint}/sources/0"]
            source_log = read_files(
                self.spark, log_paths, "json", "path string, batchId long"
            )
            committed = source_log.filter(F.col("batchId") <= offsets["logOffset"])
            unread = unread.join(
                committed.select(normalize_scan_path("path").alias("path")),
                "path",
                "anti",
            )
        (since,) = unread.agg(F.unix_micros(F.min("modified_at"))).first()
        if since is None:
            return Backlog(0)
        is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
            F.lit(since)
        )
        per_file = self.read().filter(is_recent).groupBy("_metadata.file_path")
        file_stats = per_file.agg(
            F.count("*").alias("count"), F.min("timestamp").alias("oldest")
        )
        pending = file_stats.join(
            unread, normalize_scan_path("file_path") == F.col("path"), "semi"
        )
        count, oldest = pending.agg(
            F.sum("count"), F.unix_micros(F.min("oldest"))
        ).first()
        return Backlog(count, EPOCH + oldest * MICROSECOND) if count else Backlog(0)

    def stream(
        self, start: str = EARLIEST, checkpoints: str | None = None
    ) -> DataFrame:
        # Spark needs a glob pattern to stream a single file or a directory that does not exist yet.
        parent, _, name = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", self.path).rpartition(
            "/"
        )
        # The default maxFileAge silently skips files over a week older than the newest file.
        reader = self.spark.readStream.schema(schemas.MESSAGES).option(
            "maxFileAge", "36500d"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        messages = reader.parquet(
            f"{parent or '.'}/{{{name}}}", recursiveFileLookup=True
        )
        if _validate_start_position(start) == EARLIEST:
            return messages
        if checkpoints is None:
            raise ValueError(
                "starting at 'latest' needs a checkpoint folder to remember where"
            )
        manifest = Location(self.spark, f"{checkpoints}/files_at_first_start")
        if not manifest.exists():
            manifest.publish(self._files().select("path"))
        excluded = broadcast_if_small(
            self.spark.read.schema("path string").parquet(manifest.path)
        )
        messages_with_path = messages.withColumn("path", normalize_scan_path())
        return messages_with_path.join(excluded, "path", "anti").drop("path")

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition and offset, e.g. mirrored from Kafka."""
        messages.select(schemas.MESSAGES.names).write.parquet(self.path, "append")

    def publish(self, df: DataFrame, key: Column, value: Column, order: Column) -> None:
        """Write rows as messages with non-contiguous offsets that follow ``order`` within each key.

        The sort is range-partitioned, so a hot key is split across tasks but stays ordered.
        """
        last_offset = self.read().agg(F.max("msg_offset")).first()[0]
        next_offset = 0 if last_offset is None else last_offset + 1
        sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
            key, order, "_origin"
        )
        partition_hash = F.when(key.isNull(), F.xxhash64(order)).otherwise(
            F.xxhash64(key)
        )
        self.append(
            sorted_df.select(
                F.pmod(partition_hash, F.lit(self.partitions)).alias("partition_id"),
                (F.monotonically_increasing_id() + next_offset).alias("msg_offset"),
                key.alias("key"),
                value.alias("value"),
                F.current_timestamp().alias("timestamp"),
            )
        )

    def _files(self) -> DataFrame:
        paths = [self.path] if Location(self.spark, self.path).exists() else []
        return list_objects(self.spark, *paths)


def build_time_range_filters(
    df: DataFrame, key: Column, time_col: Column, rows_per_key: int
) -> list[Column]:
    """Build time range filters covering all rows, one per ``rows_per_key`` of the hottest key."""
    keyed = df.filter(key.isNotNull())
    max_key_count = keyed.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    num_ranges = math.ceil(max_key_count / rows_per_key)
    if num_ranges <= 1:
        return [F.lit(True)]
    fractions = F.lit([i / num_ranges for i in range(1, num_ranges)])
    quantiles = keyed.agg(
        F.percentile_approx(F.unix_micros(time_col), fractions)
    ).first()[0] or [0]
    bounds = [F.timestamp_micros(F.lit(micros)) for micros in sorted(set(quantiles))]
    inner_filters = [
        (time_col > low) & (time_col <= high) for low, high in pairwise(bounds)
    ]
    return [
        time_col.isNull() | (time_col <= bounds[0]),
        *inner_filters,
        time_col > bounds[-1],
    ]


def _read_committed_offsets(spark: SparkSession, checkpoint: str) -> dict:
    """Return the source offsets of the last committed batch, or an empty dict if there is none."""
    checkpoint_dir = Location(spark, checkpoint)
    batch_id = get_last_batch_id(checkpoint_dir, "commits")
    if batch_id < 0:
        return {}
    return json.loads(
        (checkpoint_dir / f"offsets/{batch_id}").read_text().splitlines()[-1]
    )


def _validate_start_position(start: str) -> str:
    if start not in (EARLIEST, LATEST):
        raise ValueError(
            f"the start position is {EARLIEST!r} or {LATEST!r}, not {start!r}"
        )
    return start
