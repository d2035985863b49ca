"""Read-only inspection of the consumers' output tables, based on file footers."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.maintenance.evolution import describe
from gaugehouse.operators import snapshots
from gaugehouse.reports import Report
from gaugehouse.session import run_concurrently
from gaugehouse.sources.scratch import materialize, save
from gaugehouse.sources.tables import Table, create_small_df
from gaugehouse.sources.warehouse import (
    DEAD_LETTER_TABLE,
    EVENT_TABLE,
    FLAT_DEAD_LETTER_TABLE,
    FLAT_EVENT_TABLE,
    Warehouse,
)

OUTPUT_TABLES = (
    EVENT_TABLE,
    DEAD_LETTER_TABLE,
    FLAT_EVENT_TABLE,
    FLAT_DEAD_LETTER_TABLE,
)

_FILE_STAT_COLUMNS = (
    "record_count",
    "partition_count",
    "data_file_count",
    "size_bytes",
)
_SUMMARY_SCHEMA = reduce(
    lambda schema, name: schema.add(name, "long"),
    (*_FILE_STAT_COLUMNS, "history_length", "total_dlq_records"),
    StructType().add("output_name", "string").add("present", "boolean"),
)


def inspect_outputs(warehouse: Warehouse, report_dir: str) -> Report:
    """Report a summary row per table in ``outputs``, plus columns, files and snapshots if present.

    ``history_length`` is null for a table that does not exist or keeps no history.
    ``total_dlq_records`` counts dead letters across both feeds.
    """
    summaries, sections = {}, {}
    for name in OUTPUT_TABLES:
        tables = warehouse.stores(name)
        summary = summaries[name] = dict.fromkeys(_FILE_STAT_COLUMNS, 0) | {
            "present": bool(tables)
        }
        for table in tables:
            files = materialize(_files(table))
            commits = table.snapshots()
            for stat_name, value in zip(
                _FILE_STAT_COLUMNS, _compute_file_stats(files), strict=True
            ):
                summary[stat_name] += value or 0
            sections |= {
                f"{table.name}.columns": describe(table),
                f"{table.name}.files": files,
            }
            if commits is not None:
                summary["history_length"] = commits.count()
                sections[f"{table.name}.snapshots"] = snapshots.history(commits, 5)

    dlq_count = sum(
        summaries[name]["record_count"]
        for name in (DEAD_LETTER_TABLE, FLAT_DEAD_LETTER_TABLE)
    )
    records = [
        {"output_name": name, "total_dlq_records": dlq_count, **summaries[name]}
        for name in OUTPUT_TABLES
    ]
    sections = {
        "outputs": create_small_df(warehouse.spark, records, _SUMMARY_SCHEMA)
    } | sections
    save_jobs = [
        partial(save, df, f"{report_dir}/{name}") for name, df in sections.items()
    ]
    return dict(
        zip(sections, run_concurrently(warehouse.spark, *save_jobs), strict=True)
    )


def _files(table: Table) -> DataFrame:
    partition = F.nullif(
        F.to_json("file_partition", {"ignoreNullFields": "false"}), F.lit("{}")
    )
    file_columns = "file_path", "file_format", "record_count", "file_size_in_bytes"
    return table.files().select(*file_columns, partition.alias("partition"))


def _compute_file_stats(files: DataFrame) -> tuple:
    total_records = F.sum("record_count")
    total_bytes = F.sum("file_size_in_bytes")
    return files.agg(
        total_records, F.count_distinct("partition"), F.count("*"), total_bytes
    ).first()
