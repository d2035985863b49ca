"""Consumer lag, throughput, latency and outages, from a topic's messages and the offset log.

The offset log has one row per micro-batch attempt and topic partition, covering the offsets
from ``start_offset`` (inclusive) to ``end_offset`` (exclusive). A failed attempt has a null
``committed_at``.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.utc import (
    EPOCH,
    HOUR,
    MICROSECOND,
    MILLISECOND,
    SECOND,
    elapsed,
    truncate_to_hour,
    to_utc,
    to_micros,
    period_index,
    period_start,
)
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.ordering import exact_percentiles, with_running_totals
from gaugehouse.operators.topic_health import offset_block
from gaugehouse.schemas import POSITION_COLUMNS
from gaugehouse.sources.scratch import materialize

# Offset ranges are split into aligned buckets of 1, 256, 65536, ... offsets.
_BUCKET_BITS = 8
_BUCKET_SHIFTS = list(range(0, 64, _BUCKET_BITS))


def get_resume_offsets(progress: DataFrame) -> DataFrame:
    """Return the offset from which a new consumer resumes each partition."""
    commits = progress.filter("committed_at IS NOT NULL")
    return commits.groupBy("partition_id").agg(F.max("end_offset").alias("resume_at"))


def backlog(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each partition's messages from its resume offset onward, or all if it has none."""
    with_resume_offsets = lookup_join(
        messages, get_resume_offsets(progress), ["partition_id"], ["msg_offset"], "left"
    )
    return with_resume_offsets.filter(
        "resume_at IS NULL OR msg_offset >= resume_at"
    ).drop("resume_at")


def hourly_lag(
    messages: DataFrame,
    progress: DataFrame,
    first_check: datetime,
    last_check: datetime,
) -> DataFrame:
    """Compute each partition's lag (log end offset minus committed offset) at each hour boundary."""
    first_hour, last_hour = (
        (to_utc(check) - EPOCH) // HOUR for check in (first_check, last_check)
    )

    def get_next_check_index(time_column: str) -> Column:
        rounded_up = period_index(F.col(time_column) - MICROSECOND, HOUR) + 1
        return F.least(
            F.greatest(rounded_up, F.lit(first_hour)), F.lit(last_hour + 1)
        ).alias("check_no")

    arrivals = messages.select(
        "partition_id", get_next_check_index("timestamp"), "msg_offset"
    )
    commits = progress.filter("committed_at IS NOT NULL").select(
        "partition_id", get_next_check_index("committed_at"), "end_offset"
    )
    hourly_offsets = (
        arrivals.unionByName(commits, allowMissingColumns=True)
        .groupBy("partition_id", "check_no")
        .agg(
            F.min("msg_offset").alias("least"),
            F.max("msg_offset").alias("greatest"),
            F.max("end_offset").alias("committed"),
        )
    )
    partition_window = Window.partitionBy("partition_id")
    running_window = partition_window.orderBy("check_no")
    committed_offset = F.coalesce(
        F.max("committed").over(running_window), F.min("least").over(partition_window)
    )
    offset_states = hourly_offsets.select(
        "partition_id",
        "check_no",
        (F.lead("check_no", default=last_hour + 1).over(running_window) - 1).alias(
            "holds_until"
        ),
        (F.max("greatest").over(running_window) + 1).alias("log_end_offset"),
        committed_offset.alias("committed_offset"),
    )
    return (
        offset_states.filter(
            F.isnotnull("log_end_offset") & (F.col("check_no") <= last_hour)
        )
        .withColumn("check_no", F.explode(F.sequence("check_no", "holds_until")))
        .select(
            "partition_id",
            period_start(F.col("check_no"), HOUR).alias("checked_at"),
            "log_end_offset",
            "committed_offset",
            F.expr("greatest(log_end_offset - committed_offset, 0)").alias(
                "offset_lag"
            ),
        )
    )


def batch_throughput(progress: DataFrame) -> DataFrame:
    """Return each micro-batch's attempt count and its last attempt's size, duration and throughput."""
    attempts = progress.groupBy("batch_id", "started_at").agg(
        F.count("*").alias("partition_count"),
        F.sum(F.expr("greatest(end_offset - start_offset, 0)")).alias("offset_count"),
        F.every(F.isnotnull("committed_at")).alias("succeeded"),
        F.max("committed_at").alias("committed_at"),
    )
    last_attempts = attempts.groupBy("batch_id").agg(
        F.count("*").alias("attempts"),
        *[F.max_by(name, "started_at").alias(name) for name in attempts.columns[1:]],
    )
    duration = F.when(
        F.col("succeeded"), elapsed("started_at", "committed_at", MILLISECOND)
    )
    throughput = F.when(
        duration > 0, F.try_divide(1000.0 * F.col("offset_count"), duration)
    )
    batch_stats = last_attempts.withColumns(
        {"duration_ms": duration, "offsets_per_second": throughput}
    )
    return batch_stats.drop("committed_at")


def with_commit_time(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each message's position, broker timestamp and ``done_at`` (earliest commit, or null).

    This avoids a range join because offset ranges can overlap and span far more offsets than
    there are messages. Each range is split into aligned buckets, which are deduplicated by
    earliest commit. Each message is then equi-joined to its containing bucket of each size.
    All lookup keys are unique.
    """
    buckets = _get_committed_buckets(progress)
    offset_commits = buckets.filter("shift = 0").select(
        "partition_id",
        F.col("piece").alias("msg_offset"),
        F.col("done_at").alias("done_alone"),
    )
    bucketed_messages = messages.select(
        *POSITION_COLUMNS,
        "timestamp",
        F.shiftright("msg_offset", _BUCKET_BITS).alias("stretch"),
    )
    bucket_commits = (
        bucketed_messages.select("partition_id", "stretch")
        .distinct()
        .withColumn("shift", F.explode(F.lit(_BUCKET_SHIFTS[1:])))
        .withColumn("piece", F.expr(f"shiftright(stretch, shift - {_BUCKET_BITS})"))
        .join(buckets.filter("shift > 0"), ["partition_id", "shift", "piece"])
        .groupBy("partition_id", "stretch")
        .agg(F.min("done_at").alias("done_in_bulk"))
    )
    return (
        bucketed_messages.join(offset_commits, list(POSITION_COLUMNS), "left")
        .join(bucket_commits, ["partition_id", "stretch"], "left")
        .select(
            *POSITION_COLUMNS,
            "timestamp",
            F.least("done_alone", "done_in_bulk").alias("done_at"),
        )
    )


def _get_committed_buckets(progress: DataFrame) -> DataFrame:
    """Return the earliest commit per bucket (the offsets where ``offset >> shift == piece``).

    At each bucket size, a range emits the fully covered buckets in ``[low, high)``, excluding
    those in ``[inner_low, inner_high)``, which are covered by the next larger size.
    """
    alignment_mask = -(1 << _BUCKET_BITS)
    return (
        progress.filter("committed_at IS NOT NULL")
        .withColumn("shift", F.explode(F.lit(_BUCKET_SHIFTS)))
        .selectExpr(
            "partition_id",
            "committed_at",
            "shift",
            "shiftright(start_offset - 1, shift) + 1 AS low",
            "shiftright(end_offset, shift) AS high",
        )
        .filter("low < high")
        .withColumn("inner_low", F.expr(f"least(-(-low & {alignment_mask}), high)"))
        .withColumn(
            "inner_high", F.expr(f"greatest(high & {alignment_mask}, inner_low)")
        )
        .selectExpr(
            "*", "stack(2, low, inner_low, inner_high, high) AS (first, beyond)"
        )
        .filter("first < beyond")
        .withColumn("piece", F.expr("explode(sequence(first, beyond - 1))"))
        .groupBy("partition_id", "shift", "piece")
        .agg(F.min("committed_at").alias("done_at"))
    )


def processing_latency(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Compute arrival-to-commit latency statistics per hour of broker time."""
    latencies = with_commit_time(messages, progress).select(
        truncate_to_hour("timestamp").alias("hour_start"),
        elapsed("timestamp", "done_at", MILLISECOND).alias("wait_ms"),
    )
    return exact_percentiles(
        latencies, ["hour_start"], "wait_ms", {"p95_wait_ms": 95}
    ).selectExpr(
        "hour_start",
        "row_count AS message_count",
        "row_count - value_count AS pending_count",
        "mean AS avg_wait_ms",
        "p95_wait_ms",
        "maximum AS max_wait_ms",
    )


def detect_outages(
    messages: DataFrame,
    progress: DataFrame,
    max_latency: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find runs of consecutive messages in a partition that were committed late or not at all."""
    latency_us = F.unix_micros("done_at") - F.unix_micros("timestamp")
    with_delay_flag = materialize(
        with_commit_time(messages, progress).withColumn(
            "delayed", F.coalesce(latency_us > to_micros(max_latency), F.lit(True))
        )
    )
    # Gaps and islands: delayed messages in one run share the same running count of on-time messages.
    with_run_ids = with_running_totals(
        with_delay_flag,
        ["partition_id"],
        ["msg_offset"],
        {"run": (~F.col("delayed")).cast("int")},
        block=offset_block(),
    )
    return (
        with_run_ids.filter("delayed")
        .groupBy("partition_id", "run")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("backlog"),
            F.min("timestamp").alias("began_at"),
            F.when(F.every(F.isnotnull("done_at")), F.max("done_at")).alias(
                "recovered_at"
            ),
        )
        .withColumn("recovery_seconds", elapsed("began_at", "recovered_at", SECOND))
        .drop("run")
    )
