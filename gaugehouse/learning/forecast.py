"""Day-ahead forecast of hourly token demand per provider."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.fields import zero_if_null
from gaugehouse.functions.utc import (
    DAY,
    EPOCH,
    hour_partition,
    period_index,
    period_start,
)
from gaugehouse.operators.metrics import suppress_small_groups
from gaugehouse.sources.scratch import materialize

# Call count at which a provider's own profile and the pooled profile are weighted equally.
CREDIBLE_CALLS = 20_000


def forecast_demand(
    events: DataFrame,
    day: date,
    training_days: int = 9,
    spike_limit: float | None = 4.0,
) -> DataFrame:
    """Forecast hourly token demand for ``day``, alongside actual and previous-day demand.

    The forecast is a daily level, extrapolated along its linear trend, times each hour's share of
    the day. Trend and shares are shrunk toward the pooled estimates of all providers, more strongly
    for providers with fewer calls. Events from ``day`` on are for evaluation only, never training.

    To limit the effect of outliers, each training hour's tokens per call are capped at
    ``spike_limit`` times the provider's median. Pass None to disable the cap.
    """
    epoch_day = (day - EPOCH.date()).days
    event_time = F.col("event_timestamp")
    hourly_demand = materialize(
        events.filter(
            F.isnotnull(fields.PROVIDER)
            & (event_time >= period_start(F.lit(epoch_day - training_days), DAY))
            & (event_time < period_start(F.lit(epoch_day + 1), DAY))
        )
        .groupBy(
            fields.PROVIDER,
            (epoch_day - period_index(event_time, DAY)).alias("days_before"),
            hour_partition(event_time)["hour"].alias("hour"),
        )
        .agg(
            F.count("*").alias("calls"), F.sum(fields.consumed_tokens()).alias("tokens")
        )
    )
    actuals = hourly_demand.groupBy("provider", "hour").agg(
        F.expr("sum(tokens) FILTER (WHERE days_before = 0)").alias("actual_tokens"),
        F.expr("sum(tokens) FILTER (WHERE days_before = 1)").alias(
            "previous_day_tokens"
        ),
    )
    forecasts = _compute_hourly_forecasts(
        hourly_demand.filter("days_before > 0"), training_days, spike_limit
    )
    return forecasts.join(actuals, ["provider", "hour"], "left").select(
        "provider",
        F.timestamp_seconds((F.col("hour").cast("long") + epoch_day * 24) * 3600).alias(
            "hour_start"
        ),
        zero_if_null("actual_tokens").alias("actual_tokens"),
        zero_if_null("previous_day_tokens").alias("previous_day_tokens"),
        "forecast_tokens",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and the previous-day baseline."""
    return forecasts.selectExpr(
        "sum(abs(forecast_tokens - actual_tokens)) AS forecast_error",
        "double(sum(abs(previous_day_tokens - actual_tokens))) AS previous_day_error",
    )


def _compute_hourly_forecasts(
    history: DataFrame, training_days: int, spike_limit: float | None
) -> DataFrame:
    """Forecast tokens per provider and hour of day. Hours missing from ``history`` count as 0."""
    median_tokens_per_call = F.median(F.col("tokens") / F.col("calls")).over(
        Window.partitionBy("provider")
    )
    token_cap = F.nullif(
        F.lit(spike_limit) * median_tokens_per_call * F.col("calls"), F.lit(0.0)
    )
    capped_history = history.withColumn("tokens", F.least("tokens", token_cap))

    tokens = F.col("tokens")
    profile = F.struct(
        F.sum("calls").alias("calls"),
        (F.sum(tokens) / training_days).alias("level"),
        zero_if_null(
            F.try_divide(F.sum(tokens * _trend_weight(training_days)), F.sum(tokens))
        ).alias("growth"),
        F.array(
            *[
                F.expr(
                    f"coalesce(try_divide(sum(if(hour = {hour}, tokens, 0)), sum(tokens)), 0)"
                )
                for hour in range(24)
            ]
        ).alias("shares"),
    )
    provider_profiles = capped_history.groupBy("provider").agg(profile.alias("own"))
    credibility = F.col("own.calls") / (F.col("own.calls") + CREDIBLE_CALLS)

    def blend(provider_estimate: Column, pooled_estimate: Column) -> Column:
        return credibility * provider_estimate + (1 - credibility) * pooled_estimate

    daily_level = F.col("own.level") * (
        1 + blend(F.col("own.growth"), F.col("pooled.growth"))
    )
    hourly_share = blend(F.col("own_share"), F.get("pooled.shares", "hour"))
    return (
        suppress_small_groups(provider_profiles, "own.calls")
        .withColumn("pooled", capped_history.agg(profile).scalar())
        .select("*", F.posexplode("own.shares").alias("hour", "own_share"))
        .select(
            "provider",
            "hour",
            F.greatest(daily_level * hourly_share, F.lit(0.0)).alias("forecast_tokens"),
        )
    )


def _trend_weight(training_days: int) -> Column:
    """Return a weight whose token-weighted mean is the OLS trend's next-day growth over the mean."""
    midpoint = (training_days + 1) / 2
    sum_of_squares = sum(
        (days_before - midpoint) ** 2 for days_before in range(1, training_days + 1)
    )
    return (midpoint - F.col("days_before")) * (
        training_days * midpoint / sum_of_squares if sum_of_squares else 0.0
    )
