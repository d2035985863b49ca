"""Simulate a consumer rate limit against a topic's recorded traffic.

With a fixed service time ``s`` and arrival times ``t``, a partition's i-th message completes at
``i * s`` plus the maximum of ``t(j) - (j - 1) * s`` over ``j <= i``. This running maximum avoids an
explicit queue. It only increases after the consumer was idle, so it also identifies busy periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.ordering import with_running_maxima, with_running_totals
from gaugehouse.sources.scratch import materialize

LOAD_PERCENTS = (50, 80, 100, 125)
_BLOCK_BITS = 16


def simulate_backpressure(
    messages: DataFrame, load_percents: Sequence[int] = LOAD_PERCENTS
) -> DataFrame:
    """Compute wait times, peak backlog and the longest busy period per topic partition and load.

    Load is the partition's mean arrival rate as a percentage of the rate limit. Partitions whose
    messages all share one broker timestamp have no defined arrival rate and are excluded.
    """
    arrivals = messages.select(
        "partition_id", "msg_offset", F.unix_micros("timestamp").alias("at")
    )
    span = (F.max("at") - F.min("at")).cast("decimal(20)")
    count = F.count("*")
    service_times = {
        f"service_{load}": F.call_function(
            "div", span * load + 100 * count - 1, 100 * count
        )
        for load in load_percents
    }
    partitions = (
        arrivals.groupBy("partition_id")
        .agg(
            span.alias("span"),
            *[micros.alias(name) for name, micros in service_times.items()],
        )
        .filter("span > 0")
    )
    order_by = ["at", "msg_offset"]
    ranked_arrivals = with_running_totals(
        arrivals, ["partition_id"], order_by, {"i": F.lit(1)}
    )
    with_base_times = with_running_maxima(
        lookup_join(
            materialize(ranked_arrivals),
            materialize(partitions),
            ["partition_id"],
            ["i"],
        ),
        ["partition_id"],
        ["i"],
        {
            f"base_{load}": F.expr(f"at - (i - 1) * service_{load}")
            for load in load_percents
        },
        block=F.shiftright("i", _BLOCK_BITS),
    )
    stack_args = ", ".join(
        f"{load:d}, service_{load}, base_{load}" for load in load_percents
    )
    stack_expr = (
        f"stack({len(load_percents)}, {stack_args}) AS (load_pct, service_us, base)"
    )
    wait_us = F.expr("base + i * service_us - at")
    total_wait_us = F.sum(wait_us.cast("double"))
    return (
        with_base_times.selectExpr("*", stack_expr)
        .groupBy("partition_id", "load_pct", "service_us", "base")
        .agg(
            count.alias("n"),
            total_wait_us.alias("waits"),
            F.max(wait_us).alias("worst"),
        )
        .groupBy("partition_id", "load_pct")
        .agg(
            F.sum("n").alias("message_count"),
            F.max("service_us").alias("service_us"),
            F.expr("sum(waits) / sum(n) / 1000").alias("avg_wait_ms"),
            F.expr("max(worst) / 1000").alias("max_wait_ms"),
            F.expr("max((worst + service_us - 1) DIV service_us)").alias(
                "peak_backlog"
            ),
            F.expr("max(n * service_us) / 1000000").alias("longest_busy_seconds"),
        )
    )
