"""Multi-section reports, with each section saved as a display-ready Parquet dataset."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators import dashboard, files, snapshots
from gaugehouse.operators.ordering import top_n_per_group
from gaugehouse.session import run_concurrently
from gaugehouse.sources.scratch import materialize, save

logger = logging.getLogger(__name__)

Report = dict[str, DataFrame]


def refresh_dashboard(events: DataFrame, commits: DataFrame, output_dir: str) -> Report:
    """Write the dashboard's ``charts``, ``headline``, ``recent_events`` and ``snapshots``.

    The headline and all five charts share one scan of the events; recent events need a second scan.
    """
    totals = materialize(dashboard.additive_totals(events, *dashboard.CHART_DIMENSIONS))
    sections = {
        "charts": lambda: dashboard.charts(totals),
        "headline": lambda: dashboard.headline(totals),
        "recent_events": lambda: dashboard.recent_events(events),
        "snapshots": lambda: snapshots.history(commits),
    }
    return _write_report(events.sparkSession, sections, output_dir)


def verify_table(events: DataFrame, commits: DataFrame, output_dir: str) -> Report:
    """Write a post-load check of a table: full ``latest_events`` rows and all ``snapshots``."""
    sections = {
        "latest_events": lambda: dashboard.latest_events(events),
        "snapshots": lambda: commits.select("snapshot_id", "committed_at", "operation"),
    }
    return _write_report(events.sparkSession, sections, output_dir)


def build_table_state_report(
    commits: DataFrame,
    data_files: DataFrame,
    dead_letters: DataFrame | None,
    output_dir: str,
) -> Report:
    """Write a summary of all ``tables``, with five ``snapshots`` and up to ten live ``files`` each.

    ``dead_letters`` is None if there is no dead-letter table. The report then shows 0 dead letters
    and sets ``has_dead_letter_table`` to false.
    """
    dead_letter_columns = {
        "total_dlq_records": F.lit(count_dead_letters(dead_letters)).cast("long"),
        "has_dead_letter_table": F.lit(dead_letters is not None),
    }
    sections = {
        "tables": lambda: files.summarize_tables(commits, data_files).withColumns(
            dead_letter_columns
        ),
        "snapshots": lambda: snapshots.history(commits, 5),
        "files": lambda: top_n_per_group(
            files.describe_live_files(data_files), ["table_name"], ["file_path"], 10
        ),
    }
    return _write_report(commits.sparkSession, sections, output_dir)


def count_dead_letters(dead_letters: DataFrame | None) -> int:
    """Log and return the dead-letter count, or 0 if the table does not exist."""
    if dead_letters is None:
        logger.warning("there is no dead-letter table yet")
        return 0
    total = dead_letters.count()
    logger.info("%d dead letters in all", total)
    return total


def _write_report(
    spark: SparkSession,
    sections: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> Report:
    write_actions = [
        lambda name=name: save(sections[name](), f"{output_dir}/{name}")
        for name in sections
    ]
    return dict(zip(sections, run_concurrently(spark, *write_actions), strict=True))
