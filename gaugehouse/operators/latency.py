"""Model latency analysis: distributions, daily regressions, outliers and version comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.utc import to_utc_date
from gaugehouse.operators.metrics import suppress_small_groups
from gaugehouse.operators.ordering import exact_percentiles, top_n_per_group, nulls_last

HISTOGRAM_BOUNDS_MS = (0, 125, 250, 500, 1000, 2000, 4000, 8000)


def select_model_latencies(events: DataFrame) -> DataFrame:
    """Add ``model`` and ``latency_ms`` columns and drop events where either is null."""
    latencies = events.withColumns(
        {"model": F.col(fields.MODEL), "latency_ms": F.col(fields.LATENCY)}
    )
    return latencies.filter("model IS NOT NULL AND latency_ms IS NOT NULL")


def detect_daily_regressions(
    events: DataFrame, max_p50_ratio: float = 1.25
) -> DataFrame:
    """Compute exact percentiles per model and day, and flag day-over-day median regressions."""
    dated_latencies = (
        select_model_latencies(events)
        .filter("event_timestamp IS NOT NULL")
        .withColumn("event_date", to_utc_date("event_timestamp"))
    )
    percentiles = {f"p{percent}_latency_ms": percent for percent in (50, 95, 99)}
    daily_stats = exact_percentiles(
        dated_latencies, ["model", "event_date"], "latency_ms", percentiles
    ).select(
        "model", "event_date", F.col("value_count").alias("latency_count"), *percentiles
    )
    previous_day_window = (
        Window.partitionBy("model")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-1, -1)
    )
    is_regression = F.col("p50_latency_ms") > max_p50_ratio * F.col("previous_p50_ms")
    return (
        suppress_small_groups(daily_stats, "latency_count")
        .withColumn(
            "previous_p50_ms", F.max("p50_latency_ms").over(previous_day_window)
        )
        .withColumn("regressed", F.coalesce(is_regression, F.lit(False)))
    )


def baseline_p99(events: DataFrame) -> DataFrame:
    """Compute each model's exact p99 latency over calls explicitly marked as non-anomalous."""
    normal_calls = select_model_latencies(events).filter(
        ~F.col(fields.ANOMALY) & (F.col("latency_ms") >= 0)
    )
    baselines = exact_percentiles(
        normal_calls, ["model"], "latency_ms", {"baseline_p99_ms": 99}
    )
    return suppress_small_groups(baselines, "value_count").select(
        "model", "baseline_p99_ms"
    )


def build_histogram(
    events: DataFrame, bounds_ms: Sequence[int] = HISTOGRAM_BOUNDS_MS
) -> DataFrame:
    """Compute call counts and cumulative share per model and latency bucket, even if empty."""
    latency = F.col("latency_ms")
    cumulative_counts = [
        *(F.count_if(latency < bound) for bound in bounds_ms[1:]),
        F.count("*"),
    ]
    model_counts = (
        select_model_latencies(events)
        .filter(latency >= bounds_ms[0])
        .groupBy("model")
        .agg(F.array(*cumulative_counts).alias("up_to"), F.count("*").alias("calls"))
    )
    bucket = F.col("bucket")
    return (
        suppress_small_groups(model_counts, "calls")
        .select("*", F.posexplode("up_to").alias("bucket", "reached"))
        .select(
            "model",
            F.get(F.lit(list(bounds_ms)), bucket).cast("long").alias("lower_ms"),
            (F.col("reached") - fields.zero_if_null(F.get("up_to", bucket - 1))).alias(
                "request_count"
            ),
            (F.col("reached") / F.col("calls")).alias("cumulative_share"),
        )
    )


def get_slowest_calls(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` slowest distinct calls per model, counting a retried call once.

    Each input partition is first reduced to its slowest calls, so only those are deduplicated.
    """
    id_columns = ["event_id", "event_timestamp", "app_id"]
    order = [F.desc("latency_ms"), *nulls_last(*id_columns)]
    rank_in_partition = F.dense_rank().over(
        Window.partitionBy("model", "task").orderBy(*order)
    )
    candidates = (
        select_model_latencies(events)
        .select("model", *id_columns, "latency_ms")
        .withColumn("task", F.spark_partition_id())
        .withColumn("rank", rank_in_partition)
        .filter(F.col("rank") <= n)
        .drop("task", "rank")
        .distinct()
    )
    slowest_calls = top_n_per_group(candidates, ["model"], order, n)
    return slowest_calls.select("model", "row_no", *id_columns, "latency_ms")


def compare_model_versions(
    upgraded_events: DataFrame, baseline_events: DataFrame
) -> DataFrame:
    """Compute latency and GPU utilization per model version, with the pre-upgrade latency."""
    model = F.col(fields.MODEL).alias("model")
    latency = F.col(fields.LATENCY)
    gpu = F.when(
        F.col("gpu_utilization_pct").between(0, 100), F.col("gpu_utilization_pct")
    )
    paired_gpu = F.when(latency.isNotNull(), gpu)
    paired_latency = F.when(gpu.isNotNull(), latency)
    both_have_variance = (F.min(paired_gpu) < F.max(paired_gpu)) & (
        F.min(paired_latency) < F.max(paired_latency)
    )
    # The built-in correlation raises an error on a constant column.
    correlation = F.try_divide(
        F.covar_pop(gpu, latency),
        F.stddev_pop(paired_gpu) * F.stddev_pop(paired_latency),
    )
    version_stats = (
        upgraded_events.filter(F.isnotnull(fields.MODEL))
        .groupBy(model, "model_version")
        .agg(
            F.count("*").alias("request_count"),
            F.avg(latency).alias("avg_latency_ms"),
            F.avg(gpu).alias("avg_gpu_pct"),
            F.when(both_have_variance, correlation).alias("gpu_latency_corr"),
        )
    )
    baselines = baseline_events.groupBy(model).agg(
        F.avg(latency).alias("baseline_latency_ms")
    )
    return (
        suppress_small_groups(version_stats, "request_count")
        .join(baselines, "model", "left")
        .select(
            *version_stats.columns[:4],
            "baseline_latency_ms",
            "avg_gpu_pct",
            "gpu_latency_corr",
        )
    )
