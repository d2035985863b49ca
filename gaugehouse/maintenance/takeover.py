"""Resume ingestion from a stopped consumer using only its offset log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.utc import timestamp_lit
from gaugehouse.operators import messages
from gaugehouse.operators.consumer_health import backlog
from gaugehouse.operators.joins import lookup_join
from gaugehouse.session import run_concurrently
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.streams import BatchId
from gaugehouse.sources.tables import CatalogTable


def ingest_backlog(
    topic: DataFrame,
    consumer_offsets: DataFrame,
    offset_log: CatalogTable,
    events: CatalogTable,
    quarantine: CatalogTable,
) -> bool:
    """Ingest messages past all committed offsets as one batch. Return False if there are none.

    ``consumer_offsets`` is the stopped consumer's offset log and ``offset_log`` is this job's, with
    the same columns. The batch's offset ranges are logged as an attempt before any data is written,
    and committed once both outputs are written. A run that finds an uncommitted attempt retries
    that exact batch, so a crash at any point neither loses nor duplicates a message.
    """
    job_offsets = offset_log.read()
    all_offsets = consumer_offsets.unionByName(job_offsets)
    committed_offsets = job_offsets.filter("committed_at IS NOT NULL")
    batch_no = _get_max_batch_id(
        job_offsets.join(committed_offsets, "batch_id", "left_anti")
    )
    is_retry = batch_no is not None
    if not is_retry:
        batch_no = (_get_max_batch_id(all_offsets) or 0) + 1
        planned_ranges = materialize(
            _build_offset_ranges(backlog(topic, all_offsets), batch_no)
        )
        if planned_ranges.isEmpty():
            return False
        offset_log.append(planned_ranges)

    attempt_df = offset_log.read().filter(F.col("batch_id") == batch_no)
    batch_df = _read_attempt_messages(attempt_df, topic)
    batch_id = BatchId(batch_no, is_retry)
    valid_df = events.layout.pick(messages.to_events(messages.decode(batch_df)))
    rejected_df = messages.to_dead_letters(
        messages.decode(batch_df, messages.select_payload_schema())
    )
    run_concurrently(
        events.spark,
        lambda: events.append_batch(valid_df, batch_id),
        lambda: quarantine.append_batch(rejected_df, batch_id),
    )
    offset_log.append(attempt_df.withColumn("committed_at", F.current_timestamp()))
    return True


def _read_attempt_messages(attempt_df: DataFrame, topic: DataFrame) -> DataFrame:
    offset_ranges = attempt_df.select("partition_id", "start_offset", "end_offset")
    in_range_df = lookup_join(
        topic, offset_ranges, ["partition_id"], ["msg_offset"]
    ).filter("msg_offset >= start_offset AND msg_offset < end_offset")
    # Unlike the join, a broker timestamp filter is pushed down, so the scan skips older payloads.
    min_timestamp_micros = in_range_df.agg(F.unix_micros(F.min("timestamp"))).first()[0]
    return in_range_df.filter(
        F.col("timestamp") >= F.timestamp_micros(F.lit(min_timestamp_micros or 0))
    )


def _get_max_batch_id(offsets: DataFrame) -> int | None:
    return offsets.agg(F.max("batch_id")).first()[0]


def _build_offset_ranges(pending_messages: DataFrame, batch_no: int) -> DataFrame:
    return pending_messages.groupBy("partition_id").agg(
        F.lit(batch_no).cast("long").alias("batch_id"),
        F.min("msg_offset").alias("start_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        timestamp_lit(datetime.now(UTC)).alias("started_at"),
    )
