"""Predefined queries for dashboard panels, table verification and the dashboard's hourly rollup."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse import reports
from gaugehouse.functions.utc import DAY, to_utc
from gaugehouse.maintenance.rollup import merge_period, get_or_create_rollup_table
from gaugehouse.operators import dashboard, metrics, usage
from gaugehouse.plans.common import AS_OF, scratch_path, create_scratch_warehouse
from gaugehouse.sources.datasets import load


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all dashboard panels and return the data for the five charts."""
    events, snapshots = _load_events_and_snapshots(spark, folder)
    return reports.refresh_dashboard(
        events, snapshots, scratch_path(spark, "dashboard")
    )["charts"]


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard's all-time KPIs."""
    return dashboard.headline(
        dashboard.additive_totals(load(spark, folder, "telemetry_events"))
    )


def dashboard_recent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most recent events."""
    return dashboard.recent_events(load(spark, folder, "telemetry_events"))


def verify_table(spark: SparkSession, folder: str) -> DataFrame:
    """List all snapshots and return the ten latest events with all columns."""
    events, snapshots = _load_events_and_snapshots(spark, folder)
    return reports.verify_table(events, snapshots, scratch_path(spark, "check"))[
        "latest_events"
    ]


def hourly_rollup_upsert(
    spark: SparkSession, folder: str, built_at: datetime = AS_OF - 2 * DAY
) -> DataFrame:
    """Build the hourly rollup from events ingested before ``built_at``, then upsert the rest."""
    events = load(spark, folder, "telemetry_events")
    rollup = get_or_create_rollup_table(create_scratch_warehouse(spark))
    merge_period(rollup, events, until=built_at)
    merge_period(rollup, events, since=built_at)
    return rollup.read().drop("event_date")


def model_metrics_from_rollup(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the hourly rollup and compute each window's model metrics using only the rollup."""
    rollup = get_or_create_rollup_table(create_scratch_warehouse(spark))
    merge_period(rollup, load(spark, folder, "telemetry_events"))
    start_date = min(
        metrics.get_window_starts(to_utc(as_of), metrics.ALL_WINDOWS).values()
    ).date()
    hourly_totals = rollup.read(F.col("event_date") >= F.lit(start_date))
    return usage.model_totals(hourly_totals, as_of, metrics.ALL_WINDOWS)


def _load_events_and_snapshots(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "telemetry_events"), load(
        spark, folder, "table_snapshots"
    )
