"""Serving tables that expose the current state of a streaming aggregate.

Each micro-batch appends only its updated rows to a changelog. The serving table is a catalog view
of the latest row per key, so replaying a batch is idempotent. The changelog's small files are
periodically compacted down to those latest rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.maintenance.compaction import compact
from gaugehouse.operators.files import CompactionPolicy
from gaugehouse.operators.messages import decode_calls_with_event_time
from gaugehouse.operators.ordering import top_n_per_group
from gaugehouse.schemas import POSITION_COLUMNS
from gaugehouse.sources.streams import BatchId, Schedule
from gaugehouse.sources.tables import Layout, identifier
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.job import Job

STATUS_TABLE = "app_status"
BATCHES_PER_FOLD = 64


@dataclass(frozen=True)
class View:
    """A view registered in the catalog."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(identifier(self.name))


def start_upsert_job(
    aggregate: DataFrame,
    keys: Sequence[str],
    tables: Mapping[str, str],
    warehouse: Warehouse,
    schedule: Schedule,
    partition_by: tuple[str, ...] = (),
) -> Job:
    """After every micro-batch, upsert the changed rows of ``aggregate`` into the named tables.

    ``tables`` maps each name to a SQL predicate that filters the latest rows. ``partition_by``
    must be derived from the keys so that a row never moves between partitions.
    """
    spark = warehouse.spark
    group_cols = [*partition_by, *keys]

    def with_changed_at(changes: DataFrame) -> DataFrame:
        return changes.withColumn("changed_at", F.current_timestamp())

    def get_latest_records(changes: DataFrame) -> DataFrame:
        return top_n_per_group(changes, group_cols, [F.desc("changed_at")], 1).drop(
            "row_no"
        )

    layout = Layout(with_changed_at(aggregate).schema, partition_by)
    changelog = warehouse.without_history().table(
        f"{next(iter(tables))}_changes", layout
    )
    views = {name: View(spark, warehouse.full_name(name)) for name in tables}
    for name, condition in tables.items():
        spark.sql(f"""CREATE VIEW IF NOT EXISTS {identifier(views[name].name)} AS
            SELECT * EXCEPT (changed_at, age) FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(map(identifier, group_cols))} ORDER BY changed_at DESC
                ) AS age FROM {changelog.identifier}
            ) WHERE age = 1 AND ({condition})""")

    def write_batch(changes: DataFrame, batch_id: BatchId) -> None:
        changelog.append(with_changed_at(changes))
        if changelog.is_plain and (batch_id.number + 1) % BATCHES_PER_FOLD == 0:
            compact(
                changelog, CompactionPolicy(min_input_files=2), fold=get_latest_records
            )

    return Job(
        schedule.for_each_batch(aggregate, write_batch, "update", cached=False), views
    )


def app_status(stream: DataFrame) -> DataFrame:
    """Aggregate each application's running totals and latest call by event time, not arrival."""
    latest = F.max(
        F.struct("event_timestamp", *POSITION_COLUMNS, "event_id", fields.MODEL)
    )
    return (
        decode_calls_with_event_time(stream, "app_id", "model_metadata")
        .filter("app_id IS NOT NULL")
        .groupBy("app_id")
        .agg(
            F.count("*").alias("request_count"),
            F.sum(fields.tokens()).alias("total_tokens"),
            *fields.flag_counts("anomaly_count"),
            latest["event_id"].alias("last_event_id"),
            latest["event_timestamp"].alias("last_event_at"),
            latest["model_name"].alias("last_model"),
        )
    )


def start_app_status(
    stream: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> Job:
    """Upsert the output of :func:`app_status` into a serving table."""
    return start_upsert_job(
        app_status(stream), ["app_id"], {STATUS_TABLE: "true"}, warehouse, schedule
    )
