"""Readers for a folder of exported tables, each named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse import schemas
from gaugehouse.sources.storage import Location
from gaugehouse.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "telemetry_messages": schemas.MESSAGES,
    "service_messages": schemas.MESSAGES,
    "telemetry_events": schemas.EVENTS,
    "evolved_events": schemas.UPGRADED_EVENTS,
    "dead_letters": schemas.DEAD_LETTERS,
    "consumer_progress": schemas.CONSUMER_PROGRESS,
    "table_snapshots": schemas.SNAPSHOTS,
    "data_files": schemas.DATA_FILES,
    "storage_objects": schemas.STORAGE_OBJECTS,
    "metric_requests": schemas.METRIC_REQUESTS,
    "access_grants": schemas.ACCESS_GRANTS,
    "audit_lines": schemas.AUDIT_LINES,
    "traced_events": schemas.POSITION,
    "traced_dead_letters": schemas.POSITION,
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema, so no file is opened for inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_table_path(folder, name))


def load_if_present(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Like :func:`load`, but return None if the table does not exist."""
    return (
        load(spark, folder, name)
        if Location(spark, _table_path(folder, name)).exists()
        else None
    )


def open_topic(spark: SparkSession, folder: str, name: str) -> FolderTopic:
    """Open an exported topic for reading in place."""
    return FolderTopic(spark, _table_path(folder, name))


def _table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"
