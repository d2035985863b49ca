"""Topic health checks: offset gaps, late and out-of-order events, and partition skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.fields import zero_if_null, sum_columns
from gaugehouse.functions.payload import decode_utf8
from gaugehouse.functions.utc import (
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed,
    to_micros,
    period_index,
)
from gaugehouse.operators.joins import with_group_aggregates
from gaugehouse.operators.messages import decode_calls_with_event_time
from gaugehouse.operators.ordering import with_running_maxima
from gaugehouse.schemas import POSITION_COLUMNS
from gaugehouse.sources.scratch import materialize

OFFSET_BLOCK_BITS = 16
ALLOWED_DELAYS_MINUTES = (1, 10, 60, 360, 1440, 2880)


def offset_block() -> Column:
    """Return the index of a message's offset block within its topic partition.

    Offsets are unique within a partition, so a block holds at most 65,536 messages.
    """
    return F.shiftright("msg_offset", OFFSET_BLOCK_BITS)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each partition.

    Gaps within a block are found by comparing adjacent messages, and gaps between blocks by
    comparing each block's first offset with the previous block's last.
    """
    message = F.struct(
        F.col("msg_offset").alias("offset"), F.col("timestamp").alias("at")
    )
    offsets = messages.select(
        *POSITION_COLUMNS, "timestamp", offset_block().alias("block")
    )
    block_window = Window.partitionBy("partition_id", "block").orderBy("msg_offset")
    intra_block_pairs = offsets.select(
        "partition_id",
        F.lag(message).over(block_window).alias("low"),
        message.alias("high"),
    )
    block_bounds = offsets.groupBy("partition_id", "block").agg(
        *[
            F.struct(
                offset_agg("msg_offset").alias("offset"),
                timestamp_agg("timestamp", "msg_offset").alias("at"),
            ).alias(name)
            for name, offset_agg, timestamp_agg in (
                ("first", F.min, F.min_by),
                ("last", F.max, F.max_by),
            )
        ]
    )
    partition_window = Window.partitionBy("partition_id").orderBy("block")
    inter_block_pairs = block_bounds.select(
        "partition_id",
        F.lag("last").over(partition_window).alias("low"),
        F.col("first").alias("high"),
    )
    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .filter("high.offset - 1 > low.offset")
        .selectExpr(
            "partition_id",
            "low.offset + 1 AS first_missing",
            "high.offset - 1 AS last_missing",
            "high.offset - low.offset - 1 AS missing_count",
            "low.at AS before_gap_at",
            "high.at AS after_gap_at",
        )
    )


def out_of_order(messages: DataFrame) -> DataFrame:
    """Return the number of out-of-order events and the maximum event-time lag per key.

    An event is out of order if one with the same key and a later event time precedes it in its
    topic partition.
    """
    events = materialize(
        decode_calls_with_event_time(messages.filter("key IS NOT NULL"))
        .filter("event_timestamp IS NOT NULL")
        .select("message_key", *POSITION_COLUMNS, "event_timestamp")
    )
    with_max_event_time = with_running_maxima(
        events,
        ["message_key", "partition_id"],
        ["msg_offset"],
        {"latest": F.col("event_timestamp")},
        block=offset_block(),
    )
    lag_ms = elapsed("event_timestamp", "latest", MILLISECOND)
    return with_max_event_time.groupBy("message_key").agg(
        F.count("*").alias("message_count"),
        F.count_if(lag_ms > 0).alias("out_of_order"),
        F.max(lag_ms).alias("max_behind_ms"),
    )


def watermark_losses(
    messages: DataFrame,
    delays_minutes: Sequence[int] = ALLOWED_DELAYS_MINUTES,
    trigger_interval: timedelta = 5 * SECOND,
    max_clock_skew: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count the events a watermark would treat as late, per application and watermark delay.

    The watermark trails the maximum event time of all earlier micro-batches, each of which spans
    ``trigger_interval`` of broker time. One producer with a fast clock can therefore make all
    others late. The ``guarded`` metrics model a job that first filters out events timestamped more
    than ``max_clock_skew`` after their arrival; these are counted in ``future_count``.
    """
    events = materialize(
        decode_calls_with_event_time(messages, "app_id")
        .filter("event_timestamp IS NOT NULL")
        .select(
            "app_id",
            "msg_offset",
            period_index("received_at", trigger_interval).alias("batch_no"),
            F.unix_micros("event_timestamp").alias("at"),
            (F.col("event_timestamp") > F.col("received_at") + max_clock_skew).alias(
                "is_future"
            ),
        )
    )
    event_time = F.col("at")
    is_plausible = ~F.col("is_future")
    truncated_to_ms = event_time - F.pmod(event_time, F.lit(1000))
    max_times = {
        "newest": F.max(truncated_to_ms),
        "newest_plausible": F.max(F.when(is_plausible, truncated_to_ms)),
    }

    def compute_prior_maxima(batches: DataFrame) -> DataFrame:
        shifted_maxima = batches.select(
            (F.col("batch_no") + 1).alias("batch_no"), *max_times
        )
        probes = batches.drop(*max_times).withColumn("is_batch", F.lit(True))
        return with_running_maxima(
            probes.unionByName(shifted_maxima, allowMissingColumns=True),
            [],
            ["batch_no", "is_batch"],
            {name: F.col(name) for name in max_times},
            block=F.shiftright("batch_no", 10),
        ).filter("is_batch")

    def is_late(max_time_column: str, delay_minutes: int) -> Column:
        return event_time <= F.col(max_time_column) - to_micros(delay_minutes * MINUTE)

    late_counts = [
        F.struct(
            F.lit(delay).alias("allowed_minutes"),
            F.count_if(is_late("newest", delay)).alias("late_count"),
            F.count_if(is_plausible & is_late("newest_plausible", delay)).alias(
                "guarded_late_count"
            ),
        )
        for delay in delays_minutes
    ]
    aggregates = [max_time.alias(name) for name, max_time in max_times.items()]
    return (
        with_group_aggregates(
            events, ["batch_no"], aggregates, ["msg_offset"], compute_prior_maxima
        )
        .groupBy("app_id")
        .agg(
            F.array(late_counts).alias("outcomes"),
            F.count_if("is_future").alias("future_count"),
            F.count("*").alias("event_count"),
        )
        .select("app_id", F.inline("outcomes"), "future_count", "event_count")
        .withColumn("late_share", F.col("late_count") / F.col("event_count"))
        .withColumn(
            "guarded_late_share", F.col("guarded_late_count") / F.col("event_count")
        )
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's message count relative to the mean, and its most frequent key."""
    key_stats = messages.groupBy("partition_id", "key").agg(
        F.count("*").alias("message_count"),
        F.sum(zero_if_null(F.length("value"))).alias("payload_bytes"),
    )
    message_count = F.col("message_count")
    ranked_key = F.when(
        F.isnotnull("key"), F.struct(-message_count, "key", message_count)
    )
    partition_stats = materialize(
        key_stats.groupBy("partition_id").agg(
            *sum_columns("message_count", "payload_bytes"),
            F.count("key").alias("key_count"),
            F.min(ranked_key).alias("top"),
        )
    )
    return partition_stats.select(
        "partition_id",
        "message_count",
        "payload_bytes",
        "key_count",
        decode_utf8("top.key").alias("top_key"),
        (zero_if_null("top.message_count") / message_count).alias("top_key_share"),
        (message_count / partition_stats.agg(F.avg(message_count)).scalar()).alias(
            "load_ratio"
        ),
    )
