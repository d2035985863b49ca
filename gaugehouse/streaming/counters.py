"""Streaming counts of received, processed and failed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from gaugehouse.functions.fields import sum_columns
from gaugehouse.functions.utc import to_utc_date, truncate_to_hour
from gaugehouse.operators import messages
from gaugehouse.operators.ordering import with_running_totals
from gaugehouse.sources.streams import BatchId, Schedule
from gaugehouse.sources.tables import Layout
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.job import Job

COUNTER_LOG = "ingest_counts"
COUNTERS = ("received", "processed", "failed", "no_event_time")
COUNTER_LOG_LAYOUT = Layout(
    StructType(
        [
            StructField("hour_start", TimestampType()),
            *[StructField(name, LongType()) for name in ("batch_id", *COUNTERS)],
        ]
    )
)


def start_counting(stream: DataFrame, warehouse: Warehouse, schedule: Schedule) -> Job:
    """Idempotently append each micro-batch's counts per hour of broker time to a log table."""
    log_table = warehouse.table(COUNTER_LOG, COUNTER_LOG_LAYOUT)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        decoded = messages.decode(batch_df, messages.select_payload_schema("timestamp"))
        is_valid = F.col("is_valid")
        counts = (
            messages.with_event_time(decoded)
            .groupBy(truncate_to_hour("received_at").alias("hour_start"))
            .agg(
                F.lit(batch_id.number).cast("long").alias("batch_id"),
                F.count("*").alias("received"),
                F.count_if(is_valid).alias("processed"),
                F.count_if(~is_valid).alias("failed"),
                F.count_if(is_valid & F.isnull("event_timestamp")).alias(
                    "no_event_time"
                ),
            )
        )
        log_table.append_batch(counts, batch_id)

    return Job(
        schedule.for_each_batch(stream, write_batch, cached=False),
        {COUNTER_LOG: log_table},
    )


def aggregate_hourly_counters(log_df: DataFrame) -> DataFrame:
    """Sum the logged counts by hour and add running totals up to and including each hour."""
    return with_running_totals(
        log_df.groupBy("hour_start").agg(*sum_columns(*COUNTERS)),
        [],
        ["hour_start"],
        {f"{name}_total": F.col(name) for name in ("received", "processed", "failed")},
        block=to_utc_date("hour_start"),
    )
