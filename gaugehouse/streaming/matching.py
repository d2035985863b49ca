"""Streaming joins: calls to model latency baselines, and the flat feed to the nested feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse import schemas
from gaugehouse.functions import fields
from gaugehouse.functions.utc import MINUTE, format_interval, period_index
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.latency import select_model_latencies
from gaugehouse.operators.messages import decode, select_payload_schema, valid
from gaugehouse.schemas import POSITION_COLUMNS
from gaugehouse.session import preferring
from gaugehouse.sources.streams import Schedule
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.job import Job, start_append_job

MATCH_TABLE = "matched_calls"
BROKER_WATERMARK_DELAY = timedelta(minutes=10)
SALT_BUCKETS = 4


def detect_baseline_breaches(stream: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return calls whose latency exceeds their model's ``baseline_p99_ms``.

    ``baselines`` is re-evaluated for every micro-batch, so pass a materialized result.
    """
    calls = select_model_latencies(
        valid(decode(stream, select_payload_schema("app_id", "model_metadata")))
    )
    latencies = calls.select(
        *POSITION_COLUMNS, "event_id", "app_id", "model", "latency_ms"
    )
    joined = lookup_join(latencies, baselines, ["model"], POSITION_COLUMNS)
    return joined.filter("latency_ms > baseline_p99_ms")


def join_feeds(
    flat: DataFrame,
    nested: DataFrame,
    tolerance: timedelta = timedelta(minutes=5),
    broker_disorder: timedelta = BROKER_WATERMARK_DELAY,
    spread: int = SALT_BUCKETS,
) -> DataFrame:
    """Join flat and nested messages on event ID where broker times are within ``tolerance``.

    Both streams are watermarked on broker time with a delay of ``broker_disorder``, and Spark
    evicts a message from state once it can no longer match. The join key includes a time bucket,
    which splits a hot ID across keys and avoids comparing messages far apart in time. To handle
    skew within a time bucket, the key is also salted with ``spread`` values, at the cost of
    keeping that many copies of the flat feed in state.
    """
    period = max(8 * tolerance, MINUTE)
    flat_at = F.col("flat_at")
    has_id = F.col("event_id") != ""
    candidate_periods = F.sequence(
        period_index(flat_at - tolerance, period),
        period_index(flat_at + tolerance, period),
    )
    flat_side = (
        valid(decode(flat, schemas.FLAT_PAYLOAD))
        .filter(has_id)
        .selectExpr(
            "partition_id AS flat_partition",
            "msg_offset AS flat_offset",
            "received_at AS flat_at",
            "event_id AS flat_id",
            "latency_ms AS flat_latency_ms",
            "service_name",
        )
        .withColumn("flat_period", F.explode(candidate_periods))
        .withColumn("flat_share", F.explode(F.lit(list(range(spread)))))
        .withWatermark("flat_at", format_interval(broker_disorder))
    )
    nested_side = (
        valid(decode(nested, select_payload_schema("app_id", "model_metadata")))
        .filter(has_id)
        .select(
            F.col("partition_id").alias("nested_partition"),
            F.col("msg_offset").alias("nested_offset"),
            F.col("received_at").alias("nested_at"),
            "event_id",
            F.col(fields.LATENCY).alias("nested_latency_ms"),
            "app_id",
            period_index("received_at", period).alias("nested_period"),
            F.pmod(F.hash(*POSITION_COLUMNS), F.lit(spread)).alias("nested_share"),
        )
        .withWatermark("nested_at", format_interval(broker_disorder))
    )
    tolerance_sql = f"INTERVAL {format_interval(tolerance)}"
    join_condition = F.expr(
        f"""flat_id = event_id AND flat_period = nested_period AND flat_share = nested_share
        AND flat_at >= nested_at - {tolerance_sql} AND flat_at <= nested_at + {tolerance_sql}"""
    )
    return flat_side.join(nested_side, join_condition).selectExpr(
        "flat_partition",
        "flat_offset",
        "nested_partition",
        "nested_offset",
        "event_id",
        "flat_latency_ms",
        "nested_latency_ms",
        "service_name <=> app_id AS same_app",
    )


def start_feed_matching(
    flat: DataFrame,
    nested: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    broker_disorder: timedelta = BROKER_WATERMARK_DELAY,
    spread: int = SALT_BUCKETS,
) -> Job:
    """Append the output of :func:`join_feeds` to a table.

    ``broker_disorder`` must cover the maximum lag between topic partitions, e.g. while catching
    up after an outage. If a message arrives later than that, ``Job.finish`` raises
    ``LateRowsError``.
    """
    matches = join_feeds(flat, nested, broker_disorder=broker_disorder, spread=spread)
    # Skip no-data batches: an inner join emits nothing in them, and the next batch evicts state.
    with preferring(
        flat.sparkSession, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        job = start_append_job(matches, MATCH_TABLE, warehouse, schedule)
    return job._replace(fails_on_late_rows=True)
