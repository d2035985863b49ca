"""Streaming jobs take a stream of messages, a warehouse and a schedule, and return a ``Job``."""

from collections.abc import Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.sources.streams import Schedule, StreamGroup
from gaugehouse.sources.tables import Layout
from gaugehouse.sources.warehouse import Warehouse

_POLL_INTERVAL_SECONDS = 5


class LateRowsError(RuntimeError):
    """Raised when a watermark drops rows in a job that requires complete results."""


class Output(Protocol):
    """A table or view that a job keeps up to date."""

    def read(self) -> DataFrame: ...


class Job(NamedTuple):
    """A running streaming query and its output tables, keyed by name."""

    query: StreamingQuery
    tables: Mapping[str, Output]
    fails_on_late_rows: bool = False

    def finish(self) -> Mapping[str, Output]:
        """Wait for the query to terminate and return its output tables."""
        with StreamGroup(self.query):
            terminated = False
            while not terminated:
                terminated = self.query.awaitTermination(_POLL_INTERVAL_SECONDS)
                if self.fails_on_late_rows and (dropped := self.late_rows()):
                    raise LateRowsError(f"the watermark dropped {dropped} late rows")
        return self.tables

    def late_rows(self) -> int:
        """Return the number of rows dropped by the watermark in recent micro-batches."""
        operators = (
            op
            for progress in self.query.recentProgress
            for op in progress.stateOperators
        )
        return sum(op.numRowsDroppedByWatermark for op in operators)


def start_append_job(
    stream: DataFrame, name: str, warehouse: Warehouse, schedule: Schedule
) -> Job:
    """Append each row of a stream exactly once to a Parquet directory in the warehouse."""
    table = warehouse.folder(name, Layout(stream.schema))
    return Job(table.append_stream(stream, schedule), {name: table})
