"""Entry points for the data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse import reports, schemas
from gaugehouse.operators import dead_letters, quality
from gaugehouse.sources.datasets import load, load_if_present
from gaugehouse.sources.tables import create_empty_df


def dead_letter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count dead letters by day, producer and reason, and log the total.

    A missing table is treated as empty.
    """
    dead_letters_df = load_if_present(spark, folder, "dead_letters")
    reports.count_dead_letters(dead_letters_df)
    return dead_letters.audit(
        create_empty_df(spark, schemas.DEAD_LETTERS)
        if dead_letters_df is None
        else dead_letters_df
    )


def mine_dead_letter_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Group malformed payloads by pattern, and report how many the standard repair recovers."""
    return dead_letters.mine_payload_patterns(load(spark, folder, "dead_letters"))


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate event ids and classify them as retries or collisions."""
    return quality.find_duplicate_ids(load(spark, folder, "telemetry_events"))


def event_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues in stored events per application."""
    return quality.quality_profile(load(spark, folder, "telemetry_events"))
