"""Verify that every message in a topic was written exactly once, to the correct output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.consumer_health import get_resume_offsets
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.messages import decode, select_payload_schema
from gaugehouse.schemas import POSITION_COLUMNS


def reconcile(
    messages: DataFrame, events: DataFrame, dead_letters: DataFrame, progress: DataFrame
) -> DataFrame:
    """Return offsets that fail reconciliation, with ``expected_route`` and row counts per output.

    ``problem`` is the first match of: ``not_in_topic`` (output rows with no source message),
    ``duplicated``, ``misrouted`` (one row in the wrong output) and ``lost`` (no output row for a
    message below its partition's committed offset). Output rows without a position are ignored.
    """
    position_columns = list(POSITION_COLUMNS)
    is_valid = F.col("is_valid")
    expected = lookup_join(
        decode(messages, select_payload_schema()).select(
            *position_columns,
            F.when(is_valid, "stored").otherwise("dead").alias("expected_route"),
            F.when(is_valid, F.col("event_id")).alias("event_id"),
        ),
        get_resume_offsets(progress),
        ["partition_id"],
        ["msg_offset"],
        "left",
    )
    output_counts = (
        events.select(*position_columns, F.lit(True).alias("is_event"))
        .union(dead_letters.select(*position_columns, F.lit(False)))
        .dropna()
        .groupBy(position_columns)
        .agg(
            F.count_if("is_event").alias("stored_copies"),
            F.count_if(~F.col("is_event")).alias("dead_copies"),
        )
    )
    total_copies = F.col("stored_copies") + F.col("dead_copies")
    actual_route = F.when(F.col("stored_copies") > 0, "stored").otherwise("dead")
    problem = (
        F.when(F.isnull("expected_route"), "not_in_topic")
        .when(total_copies > 1, "duplicated")
        .when(
            (total_copies == 1) & (actual_route != F.col("expected_route")), "misrouted"
        )
        .when((total_copies == 0) & (F.col("msg_offset") < F.col("resume_at")), "lost")
    )
    count_columns = output_counts.columns[2:]
    return (
        expected.join(output_counts, position_columns, "full")
        .fillna(0, count_columns)
        .select(
            *position_columns,
            problem.alias("problem"),
            "expected_route",
            "event_id",
            *count_columns,
        )
        .filter("problem IS NOT NULL")
    )
