"""Point-in-time metrics for a request log, computed as of each request's timestamp.

A request at time ``t`` over a window ``w`` covers the events with ``ingested_at <= t`` and
``event_timestamp >= t - w``. A range join of requests to events would duplicate most of the table
per request. Instead, the same set is expressed by inclusion-exclusion as

    (ingested by t) - (occurred before t - w) + (occurred before t - w but ingested after t)

where each term is a running total along one timeline. Each event emits a few deltas on these
timelines and each request probes them at three points, so the cost scales with the number of
events plus the number of requests.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import endpoints, fields
from gaugehouse.functions.fields import zero_if_null, sum_columns
from gaugehouse.functions.utc import to_micros
from gaugehouse.operators import access
from gaugehouse.operators.joins import fits_broadcast, with_group_aggregates
from gaugehouse.operators.metrics import MIN_GROUP_SIZE, WINDOWS
from gaugehouse.operators.ordering import with_running_totals
from gaugehouse.session import run_concurrently
from gaugehouse.sources.scratch import materialize

_LATENCY_ENDPOINTS = (
    endpoints.PLATFORM_SUMMARY,
    endpoints.MODEL_LATENCY,
    endpoints.APP_HEALTH,
)
_GUARDRAIL_ENDPOINTS = (
    endpoints.PLATFORM_SUMMARY,
    endpoints.APP_HEALTH,
    endpoints.GUARDRAIL_SUMMARY,
)
ENDPOINTS_BY_METRIC = {
    "request_count": tuple(endpoints.SCOPE_BY_ENDPOINT),
    "avg_latency_ms": _LATENCY_ENDPOINTS,
    "anomaly_count": _LATENCY_ENDPOINTS,
    "pii_detection_count": _GUARDRAIL_ENDPOINTS,
    "policy_violation_count": _GUARDRAIL_ENDPOINTS,
    "total_tokens": (endpoints.MODEL_USAGE,),
}

# Timeline IDs. The third term has one timeline per window, identified by the window length.
_INGESTED, _HAPPENED = -1, -2
_WINDOW_MICROS = {name: to_micros(length) for name, length in WINDOWS.items()}
_LOOKBACK_MICROS = sorted(_WINDOW_MICROS.values(), reverse=True)
_EVERYTHING, _MODEL, _APP = "*", "m/", "a/"

# Target number of probes per time bucket. A delta is matched to the next probe within its bucket.
_PROBES_PER_BUCKET = 6
_MAX_COLLECTED_PROBES = 16
# A timeline is hot if more than this fraction of requests probe it, which bounds how many are hot.
_HOT_TIMELINE_FRACTION = 0.0001


def compute_request_metrics(
    requests: DataFrame, grants: DataFrame, events: DataFrame
) -> DataFrame:
    """Return metrics for each authorized request, or status 403 if it covers too few events."""
    scope = F.col("required_scope")
    entity_name = endpoints.extract_entity(F.col("path"))
    authorized = materialize(
        access.authorize(requests, grants)
        .filter((F.col("status") == access.OK) & scope.isNotNull())
        .select(
            "request_id",
            "endpoint",
            F.when(scope == endpoints.MODEL_SCOPE, F.concat(F.lit(_MODEL), entity_name))
            .when(scope == endpoints.APP_SCOPE, F.concat(F.lit(_APP), entity_name))
            .otherwise(_EVERYTHING)
            .alias("entity"),
            F.unix_micros("requested_at").alias("asked"),
            endpoints.map_lookup(F.col("window_name"), _WINDOW_MICROS).alias("reach"),
        )
    )
    request_stats = authorized.agg(
        zero_if_null(F.min("asked")), zero_if_null(F.max("asked")), F.count("*")
    )
    (start, end, request_count), event_count = run_concurrently(
        events.sparkSession, request_stats.first, events.count
    )
    # A single task sorts the deltas of each block, and likewise the blocks of each timeline, so
    # both counts should grow only with the square root of the event count.
    block_micros = (
        16 * (end - start + _LOOKBACK_MICROS[0]) // (math.isqrt(event_count) + 1)
    )
    block = F.shiftright("at", block_micros.bit_length() - 1)
    probes = _build_probes(authorized)
    bucketize = _make_time_bucketer(probes, request_count, end - start + 1)
    deltas = _compact_deltas(
        bucketize(_compute_deltas(events, start, end)), bucketize(probes), start
    )
    request_metrics = with_group_aggregates(
        authorized,
        ["entity", "asked", "reach"],
        aggregates=[],
        spread_by=["request_id"],
        refine=lambda request_keys: _with_window_totals(request_keys, deltas, block),
    ).withColumn(
        "avg_latency_ms", zero_if_null(F.try_divide("latency_sum", "latency_count"))
    )

    meets_min_size = F.col("request_count") >= MIN_GROUP_SIZE
    return request_metrics.select(
        "request_id",
        F.when(meets_min_size, access.OK).otherwise(access.FORBIDDEN).alias("status"),
        *[
            F.when(
                meets_min_size & F.col("endpoint").isin(*paths), F.col(metric)
            ).alias(metric)
            for metric, paths in ENDPOINTS_BY_METRIC.items()
        ],
    )


def _compute_deltas(events: DataFrame, start: int, end: int) -> DataFrame:
    """Compute the signed changes to each entity's totals by timeline and timestamp.

    ``start`` and ``end`` are the earliest and latest request times in epoch microseconds. Deltas in
    ranges that no such request can probe are collapsed onto one timestamp per range, and events
    that are not visible to any request are filtered out.
    """
    measures = {
        "request_count": F.lit(1),
        "latency_count": F.isnotnull(fields.LATENCY).cast("int"),
        "latency_sum": F.col(fields.LATENCY),
        **{name: F.col(flag).cast("int") for name, flag in fields.FLAG_COUNTS.items()},
        "total_tokens": fields.tokens(),
    }
    entities = F.array(
        F.lit(_EVERYTHING),
        F.concat(F.lit(_MODEL), fields.MODEL),
        F.concat(F.lit(_APP), "app_id"),
    )
    visible_events = events.filter(
        (
            F.col("event_timestamp")
            >= F.timestamp_micros(F.lit(start - _LOOKBACK_MICROS[0]))
        )
        & (F.col("ingested_at") <= F.timestamp_micros(F.lit(end)))
    ).select(
        entities.alias("entities"),
        F.greatest(F.unix_micros("ingested_at"), F.lit(start)).alias("ingested"),
        (F.unix_micros("event_timestamp") + 1).alias("past"),
        *[measure.alias(name) for name, measure in measures.items()],
    )

    ingested_at = F.col("ingested")
    after_event = F.col("past")
    next_probe_at = F.coalesce(
        *[
            F.when(
                after_event <= end - lookback,
                F.greatest(after_event, F.lit(start - lookback)),
            )
            for lookback in _LOOKBACK_MICROS
        ]
    )
    base_points = [
        _make_probe(_INGESTED, ingested_at, F.lit(1)),
        _make_probe(_HAPPENED, next_probe_at, F.lit(-1)),
    ]
    late_points = []
    for lookback in _LOOKBACK_MICROS:
        expires_at = F.greatest(after_event + lookback, F.lit(start))
        is_late = (ingested_at > expires_at).cast("int")
        late_points += [
            _make_probe(lookback, expires_at, is_late),
            _make_probe(lookback, ingested_at, -is_late),
        ]
    late_for_any_window = ingested_at > F.greatest(
        after_event + _LOOKBACK_MICROS[-1], F.lit(start)
    )
    points = F.when(late_for_any_window, F.array(*base_points, *late_points)).otherwise(
        F.array(*base_points)
    )
    return (
        visible_events.select("entities", *measures, F.inline(points))
        .filter("sign != 0 AND at IS NOT NULL")
        .withColumn("entity", F.explode("entities"))
        .filter("entity IS NOT NULL")
        .select(
            "entity",
            "line",
            "at",
            *[(F.col("sign") * F.col(name)).alias(name) for name in measures],
        )
    )


def _make_time_bucketer(
    probes: DataFrame, request_count: int, period_micros: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``slot_end``, the end of each point's time bucket.

    Timelines with more probes get narrower buckets, and points on timelines without probes are
    dropped. If the probed timelines are too many to broadcast, only the hot ones are broadcast,
    and all others share a default bucket width.
    """
    timeline_keys = ["entity", "line"]
    at = F.col("at")
    timelines, count, join_type = (
        materialize(probes.groupBy(timeline_keys).count()),
        F.col("count"),
        "inner",
    )
    if not fits_broadcast(timelines):
        hot_threshold = math.ceil(request_count * _HOT_TIMELINE_FRACTION)
        timelines, count, join_type = (
            timelines.filter(count > hot_threshold),
            F.coalesce(count, F.lit(hot_threshold)),
            "left",
        )
    bucket_width = F.ceil(period_micros / count * _PROBES_PER_BUCKET)
    bucket_end = (at + F.pmod(-at, bucket_width)).alias("slot_end")
    return lambda df: df.join(F.broadcast(timelines), timeline_keys, join_type).select(
        *df.columns, bucket_end
    )


def _compact_deltas(deltas: DataFrame, probes: DataFrame, start: int) -> DataFrame:
    """Align each delta to the next probe in its bucket, or else the bucket end, and sum them.

    This leaves about one delta per probe without changing the total at any probe. If a bucket has
    more than ``_MAX_COLLECTED_PROBES`` probes, deltas among the uncollected probes keep their
    original timestamps.
    """
    at = F.col("at")
    bucket_keys = ["entity", "line", "slot_end"]
    earliest_probes = F.slice(
        F.sort_array(F.collect_set(at)), 1, _MAX_COLLECTED_PROBES
    ).alias("earliest")
    bucket_probes = materialize(
        probes.groupBy(bucket_keys).agg(earliest_probes, F.max(at).alias("last_read"))
    )
    probe_times = [F.get("earliest", index) for index in range(_MAX_COLLECTED_PROBES)]
    next_probe_at = F.coalesce(
        *[F.when(at <= probe_at, probe_at) for probe_at in probe_times], at
    )
    aligned_at = F.when(at <= F.col("last_read"), next_probe_at).otherwise(
        F.col("slot_end")
    )

    def align_to_probes(df: DataFrame, lookup: DataFrame) -> DataFrame:
        return (
            df.join(lookup, bucket_keys, "left")
            .withColumn("at", aligned_at)
            .select(df.columns)
        )

    if fits_broadcast(bucket_probes):
        deltas = align_to_probes(deltas, F.broadcast(bucket_probes))
    else:
        # Deltas from unprobed ranges already share a few timestamps, so they bypass the shuffle join.
        is_collapsed = at.isin(
            start, *[start - lookback for lookback in _LOOKBACK_MICROS]
        )
        # Buckets are unique and bounded in size, so a hash join is safe and avoids sorting the deltas.
        aligned = align_to_probes(
            deltas.filter(~is_collapsed), bucket_probes.hint("shuffle_hash")
        )
        deltas = aligned.union(deltas.filter(is_collapsed))
    return deltas.groupBy("entity", "line", "at").agg(
        *sum_columns(*deltas.drop(*bucket_keys, "at").columns)
    )


def _build_probes(requests: DataFrame) -> DataFrame:
    """Explode each request into the three timeline probes needed to compute its totals."""
    requested_at = F.col("asked")
    lookback = F.col("reach")
    zero_sign = F.lit(0)
    probes = F.array(
        _make_probe(_INGESTED, requested_at, zero_sign),
        _make_probe(_HAPPENED, requested_at - lookback, zero_sign),
        _make_probe(lookback, requested_at, zero_sign),
    )
    return requests.select("*", F.inline(probes)).drop("sign")


def _with_window_totals(
    request_keys: DataFrame, deltas: DataFrame, block: Column
) -> DataFrame:
    """Add window totals to each distinct request key by summing its three running totals."""
    measure_columns = deltas.columns[3:]
    running_totals = with_running_totals(
        deltas.unionByName(_build_probes(request_keys), allowMissingColumns=True),
        ["entity", "line"],
        ["at", F.asc_nulls_first("asked")],
        {name: F.col(name) for name in measure_columns},
        block,
    )
    return (
        running_totals.filter("asked IS NOT NULL")
        .groupBy(request_keys.columns)
        .agg(*sum_columns(*measure_columns))
        .fillna(0, measure_columns)
    )


def _make_probe(timeline: int | Column, at: Column, sign: Column) -> Column:
    return F.struct(
        F.lit(timeline).cast("long").alias("line"), at.alias("at"), sign.alias("sign")
    )
