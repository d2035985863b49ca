"""K-means clustering of applications by workload profile."""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.operators.metrics import suppress_small_groups
from gaugehouse.sources.scratch import materialize

FEATURE_FIELDS = {
    "log_prompt": fields.PROMPT_TOKENS,
    "log_completion": fields.COMPLETION_TOKENS,
    "log_latency": fields.LATENCY,
}
NUM_STARTS = 24
_FIXED_POINT_SCALE = 2.0**44
# A run has converged when an iteration reduces its cost by less than this fraction.
_TOLERANCE = 1e-4

Centroids = Sequence[Sequence[float]]


class _KMeansStepResult(NamedTuple):
    """One iteration's cost (sum of squared distances), input centroids and new cluster means."""

    cost: float
    centres: Centroids
    means: Centroids


def build_app_profiles(events: DataFrame) -> DataFrame:
    """Compute each application's mean of ln(1 + value) for every field in ``FEATURE_FIELDS``.

    The logarithms are summed as fixed-point integers, so results do not depend on row order.
    """

    def mean_log(field: str) -> Column:
        scaled_log = (
            F.rint(F.log1p(field) * _FIXED_POINT_SCALE).cast("long").cast("decimal(18)")
        )
        return F.avg(scaled_log).cast("double") / _FIXED_POINT_SCALE

    means = [
        mean_log(field).alias(feature) for feature, field in FEATURE_FIELDS.items()
    ]
    profiles = (
        events.filter(F.isnotnull("app_id") & fields.has_valid_measurements())
        .groupBy("app_id")
        .agg(F.count("*").alias("calls"), *means)
    )
    return suppress_small_groups(profiles, "calls").drop("calls")


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 5,
    seed: int = 0,
    num_starts: int = NUM_STARTS,
) -> DataFrame:
    """Add each profile's ``cluster_no`` and its ``distance`` from that cluster's mean.

    A single k-means run often converges to a poor local optimum, so multiple runs execute in
    parallel, keyed by the ``start`` column. Each iteration updates all runs in one aggregation
    and collects only per-cluster results to the driver.
    """
    points = materialize(profiles)
    active_runs = _init_centroids(points, num_clusters, seed, num_starts)
    results = {}
    while active_runs:
        step_results = _run_lloyd_step(points, active_runs)
        active_runs = {}
        for run_id, result in step_results.items():
            if len(result.means) == len(result.centres):
                previous_cost = results[run_id].cost if run_id in results else math.inf
                results[run_id] = result
                if result.means != result.centres and result.cost < previous_cost * (
                    1 - _TOLERANCE
                ):
                    active_runs[run_id] = result.means
    if not results:
        return points.withColumns({"cluster_no": F.lit(1), "distance": F.lit(0.0)})

    best = min(results.values())
    means, centroids = zip(
        *sorted(zip(best.means, best.centres, strict=True)), strict=True
    )
    squared_distance = F.get(
        _squared_distances(_centroids_lit(means)), F.col("cluster_no") - 1
    )
    clustered_df = points.withColumn(
        "cluster_no", _nearest_centroid(_squared_distances(_centroids_lit(centroids)))
    )
    return clustered_df.withColumn("distance", F.sqrt(squared_distance))


def _init_centroids(
    points: DataFrame, num_clusters: int, seed: int, num_starts: int
) -> dict[int, Centroids]:
    """Sample centroids with k-means++, weighting by squared distance to the nearest centroid."""
    centroids_by_run: dict[int, Centroids] = {
        run_id: [] for run_id in range(num_starts)
    }
    for step in range(num_clusters):
        weight = F.coalesce(F.array_min("squares"), F.lit(1.0))
        random_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(step), "start", *FEATURE_FIELDS), 1
        )
        sampling_key = F.struct(
            -F.log((random_bits + 0.5) / 2.0**63) / weight,
            F.array(*FEATURE_FIELDS).alias("point"),
        )
        candidates = _compute_distances_per_start(points, centroids_by_run).filter(
            weight > 0
        )
        for run_id, point in (
            candidates.groupBy("start").agg(F.min(sampling_key)["point"]).collect()
        ):
            centroids_by_run[run_id] = [*centroids_by_run[run_id], point]
    return centroids_by_run


def _run_lloyd_step(
    points: DataFrame, centroids_by_run: Mapping[int, Centroids]
) -> dict[int, _KMeansStepResult]:
    """Run one iteration of Lloyd's algorithm. Decimal sums make it independent of row order."""

    def decimal_sum(value: Column) -> Column:
        return F.sum(value.cast("decimal(28, 18)")).cast("double")

    mean = F.array(
        [decimal_sum(F.col(feature)) / F.count("*") for feature in FEATURE_FIELDS]
    )
    clusters = _compute_distances_per_start(points, centroids_by_run).groupBy(
        "start", _nearest_centroid(F.col("squares"))
    )
    costs = defaultdict(float)
    means = defaultdict(list)
    cluster_stats = clusters.agg(decimal_sum(F.array_min("squares")), mean)
    for run_id, _, cost, cluster_mean in sorted(cluster_stats.collect()):
        costs[run_id] += cost
        means[run_id].append(cluster_mean)
    return {
        run_id: _KMeansStepResult(
            costs[run_id], centroids_by_run[run_id], means[run_id]
        )
        for run_id in costs
    }


def _compute_distances_per_start(
    points: DataFrame, centroids_by_run: Mapping[int, Centroids]
) -> DataFrame:
    """Return one row per point and ``start``, with squared centroid distances in ``squares``."""
    runs_json = json.dumps(
        [
            {"start": run_id, "centres": centroids}
            for run_id, centroids in centroids_by_run.items()
        ]
    )
    runs = F.from_json(
        F.lit(runs_json), "array<struct<start: int, centres: array<array<double>>>>"
    )
    return points.select(*FEATURE_FIELDS, F.inline(runs)).withColumn(
        "squares", _squared_distances(F.col("centres"))
    )


def _centroids_lit(centroids: Centroids) -> Column:
    return F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")


def _squared_distances(centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return sum(
            (F.col(feature) - centroid[i]) ** 2
            for i, feature in enumerate(FEATURE_FIELDS)
        )

    return F.transform(centroids, squared_distance)


def _nearest_centroid(squared_distances: Column) -> Column:
    return F.array_position(squared_distances, F.array_min(squared_distances)).cast(
        "int"
    )
