"""Application health trends, provider incidents and flag hotspots."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.fields import zero_if_null, sum_columns
from gaugehouse.functions.utc import EPOCH, HOUR, to_utc, period_index, period_start
from gaugehouse.operators.metrics import suppress_small_groups
from gaugehouse.sources.scratch import materialize

SEGMENT_COLUMNS = ("app_id", "provider", "org_unit", "region")
FLAGS = {"anomaly": fields.ANOMALY, "pii": fields.PII, "policy": fields.POLICY}


def rolling_health(
    events: DataFrame, as_of: datetime, points: int = 168, trailing_hours: int = 24
) -> DataFrame:
    """Compute trailing-window health per application at the last ``points`` hour boundaries.

    Events are pre-aggregated by hour. Within a window, each model is counted only in the last
    hour the application used it, which turns the distinct model count into a plain sum.
    """
    last_end = (to_utc(as_of) - EPOCH) // HOUR
    first_end = last_end - points + 1
    event_time = F.col("event_timestamp")
    hour = F.col("hour_no")
    window_end = F.col("end_no")
    hourly_stats = (
        events.filter(
            F.isnotnull("app_id")
            & (event_time >= period_start(F.lit(first_end - trailing_hours), HOUR))
            & (event_time < period_start(F.lit(last_end), HOUR))
        )
        .groupBy(
            "app_id", fields.MODEL, period_index(event_time, HOUR).alias("hour_no")
        )
        .agg(
            F.count("*").alias("request_count"),
            F.count(fields.LATENCY).alias("latency_count"),
            F.sum(F.col(fields.LATENCY).cast("double")).alias("latency_sum"),
            *fields.flag_counts(),
        )
    )
    next_active_hour = F.lead(hour, default=last_end).over(
        Window.partitionBy("app_id", "model_name").orderBy(hour)
    )
    window_ends = F.sequence(
        F.greatest(hour + 1, F.lit(first_end)),
        F.least(hour + trailing_hours, F.lit(last_end)),
    )
    mean_latency = F.try_divide(F.sum("latency_sum"), F.sum("latency_count"))
    window_stats = (
        hourly_stats.withColumn("next_use", next_active_hour)
        .withColumn("end_no", F.explode(window_ends))
        .groupBy("app_id", period_start(window_end, HOUR).alias("window_end"))
        .agg(
            *sum_columns("request_count"),
            zero_if_null(mean_latency).alias("avg_latency_ms"),
            F.count_if(
                F.isnotnull("model_name") & (F.col("next_use") >= window_end)
            ).alias("model_count"),
            *sum_columns(*fields.FLAG_COUNTS),
        )
    )
    return suppress_small_groups(window_stats, "request_count")


def detect_provider_incidents(
    events: DataFrame, min_anomalies: int = 2, max_requests_per_anomaly: int = 5
) -> DataFrame:
    """Group each provider's consecutive degraded hours into incidents.

    An hour is degraded if it has at least ``min_anomalies`` anomalies and an anomaly rate of at
    least ``1 / max_requests_per_anomaly``. Window functions run over one row per provider and hour.
    """
    is_anomaly = F.col(fields.ANOMALY)
    hour = F.col("hour_no")
    hourly_app_stats = materialize(
        events.filter(F.isnotnull(fields.PROVIDER) & F.isnotnull("event_timestamp"))
        .groupBy(
            fields.PROVIDER,
            period_index("event_timestamp", HOUR).alias("hour_no"),
            F.when(is_anomaly, F.col("app_id")).alias("hit_app"),
        )
        .agg(
            F.count("*").alias("request_count"),
            *fields.flag_counts("anomaly_count"),
            F.max(F.when(is_anomaly, F.col(fields.LATENCY))).alias("max_latency_ms"),
        )
    )
    anomaly_count = F.col("anomaly_count")
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    run_id = hour - F.row_number().over(Window.partitionBy("provider").orderBy(hour))
    degraded_hours = (
        hourly_app_stats.groupBy("provider", "hour_no")
        .agg(*sum_columns("request_count", "anomaly_count"))
        .filter(
            (anomaly_count >= min_anomalies)
            & (anomaly_count * max_requests_per_anomaly >= F.col("request_count"))
        )
        .select("provider", "hour_no", run_id.alias("run"))
    )
    return (
        hourly_app_stats.join(degraded_hours, ["provider", "hour_no"])
        .groupBy("provider", "run")
        .agg(
            period_start(F.min(hour), HOUR).alias("started_at"),
            period_start(F.max(hour) + 1, HOUR).alias("ended_at"),
            *sum_columns("anomaly_count"),
            F.count_distinct("hit_app").alias("app_count"),
            F.max("max_latency_ms").alias("max_latency_ms"),
            *sum_columns("request_count"),
        )
        .drop("run")
    )


def find_flag_hotspots(
    events: DataFrame, min_flagged: int = 5, min_lift: int = 2
) -> DataFrame:
    """Find segments, defined by one or two ``SEGMENT_COLUMNS``, where a flag is overrepresented.

    ``lift`` is the segment's flag rate divided by the overall rate. The threshold is checked
    with exact integer arithmetic so that a lift of exactly ``min_lift`` passes.
    """
    base_counts = events.groupBy(
        "app_id", fields.PROVIDER, fields.ORG_UNIT, fields.REGION
    ).agg(
        F.count("*").alias("request_count"),
        *[F.count_if(flag).alias(name) for name, flag in FLAGS.items()],
    )
    aggregates = sum_columns("request_count", *FLAGS)
    overall_counts = base_counts.agg(F.struct(*aggregates)).scalar()
    grouping_sets = [
        list(columns)
        for size in (1, 2)
        for columns in combinations(SEGMENT_COLUMNS, size)
    ]
    null_count = sum(F.isnull(name).cast("int") for name in SEGMENT_COLUMNS)
    segments = (
        base_counts.groupingSets(grouping_sets, *SEGMENT_COLUMNS)
        .agg(F.bit_count(F.grouping_id()).alias("left_open"), *aggregates)
        .filter(null_count == F.col("left_open"))
    )
    flag_structs = F.array(
        *[
            F.struct(
                F.lit(name).alias("flag_name"),
                F.col(name).alias("flagged_count"),
                F.col(f"overall.{name}").alias("all_flagged"),
            )
            for name in FLAGS
        ]
    )
    observed = F.col("flagged_count").cast("decimal(18)") * F.col(
        "overall.request_count"
    )
    expected = F.col("request_count").cast("decimal(18)") * F.col("all_flagged")
    return (
        suppress_small_groups(segments, "request_count")
        .withColumn("overall", overall_counts)
        .select("*", F.inline(flag_structs))
        .filter(
            (F.col("flagged_count") >= min_flagged) & (observed >= expected * min_lift)
        )
        .select(
            "flag_name",
            *SEGMENT_COLUMNS,
            "request_count",
            "flagged_count",
            F.try_divide(observed.cast("double"), expected.cast("double")).alias(
                "lift"
            ),
        )
    )
