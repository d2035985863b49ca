"""Utilities for starting, monitoring and stopping streaming queries."""

import threading
import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugehouse.functions.utc import format_interval
from gaugehouse.session import preferring
from gaugehouse.sources.storage import Location

CONTINUOUS_TRIGGER = timedelta(0)
_POLL_SECONDS = 0.05
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


class BatchId(NamedTuple):
    """A micro-batch ID and a retry flag. A retried batch may already be partially written."""

    number: int
    is_retry: bool = False


def get_last_batch_id(checkpoint: Location, log_name: str) -> int:
    """Return the last batch ID in the ``offsets`` (started) or ``commits`` (completed) log, or -1."""
    return max(map(int, (checkpoint / log_name).names("[0-9]*")), default=-1)


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    Without ``trigger``, the query processes all available data and then stops.
    """

    checkpoint: str
    trigger: timedelta | None = None

    def settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the recommended Spark SQL settings for starting the query."""
        # State that grows with IDs, applications or time must stay off the executor heap.
        settings = {
            "spark.sql.streaming.stateStore.providerClass": (
                f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        if Location(spark, self.checkpoint).path.startswith("file:"):
            # On a mounted file system, the default manager spawns several processes per rename.
            settings["spark.sql.streaming.checkpointFileManagerClass"] = (
                f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
            )
        if spark.sparkContext.master.startswith("local"):
            # State partitions are never coalesced, and each one commits on every batch.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        return settings

    def writer(self, df: DataFrame, output_mode: str = "append") -> DataStreamWriter:
        writer = df.writeStream.outputMode(output_mode)
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.trigger is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=format_interval(self.trigger))

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, BatchId], object],
        output_mode: str = "append",
        cached: bool = True,
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on every micro-batch.

        After a crash, the last batch is replayed and marked as a retry. ``cached`` persists the
        batch while ``handler`` runs, so it can be reused without recomputation.
        """
        last_started_id = get_last_batch_id(
            Location(df.sparkSession, self.checkpoint), "offsets"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            session = batch_df.sparkSession
            with ExitStack() as cleanup:
                # Spark disables AQE for stateful queries. The batch is already planned at this
                # point, and downstream writes need AQE to split large partitions.
                cleanup.callback(
                    session.conf.set,
                    _AQE_ENABLED_KEY,
                    session.conf.get(_AQE_ENABLED_KEY),
                )
                session.conf.set(
                    _AQE_ENABLED_KEY, df.sparkSession.conf.get(_AQE_ENABLED_KEY)
                )
                if cached:
                    cleanup.callback(batch_df.persist().unpersist)
                handler(
                    batch_df, BatchId(batch_id, is_retry=batch_id <= last_started_id)
                )

        with preferring(df.sparkSession, self.settings(df.sparkSession)):
            return self.writer(df, output_mode).foreachBatch(process_batch).start()


class StreamGroup:
    """Streaming queries managed as a unit. Exiting the ``with`` block stops all of them."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self.stop()
        if exc_type is None:
            self._raise_failure()

    def catch_up(self) -> None:
        """Block until every query has processed all currently available data."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, stop_event: threading.Event | None = None) -> None:
        """Block until all queries end or ``stop_event`` is set. If one fails, stop all and raise."""
        stop_event = stop_event or threading.Event()
        with self:
            while any(query.isActive for query in self.queries) and not stop_event.wait(
                _POLL_SECONDS
            ):
                self._raise_failure()

    def stop(self, grace_period: timedelta = timedelta(seconds=30)) -> None:
        """Stop all queries, giving in-flight batches up to ``grace_period`` to finish."""
        deadline = time.monotonic() + grace_period.total_seconds()
        for query in self.queries:
            while _is_mid_batch(query) and time.monotonic() < deadline:
                time.sleep(_POLL_SECONDS)
            query.stop()

    def _raise_failure(self) -> None:
        for query in self.queries:
            if error := query.exception():
                raise error


def _is_mid_batch(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]
