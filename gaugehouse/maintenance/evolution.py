"""Describe and evolve a table's schema without rewriting any data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.sources.tables import Layout, Table, create_small_df

logger = logging.getLogger(__name__)

_DESCRIPTION_SCHEMA = (
    StructType()
    .add("col_name", "string")
    .add("col_no", "integer")
    .add("data_type", "string")
    .add("field_names", "string")
    .add("partition_no", "integer")
    .add("comment", "string")
)


def describe(table: Table) -> DataFrame:
    """Return each column's position, type, struct fields, partition key position and comment."""
    return create_small_df(
        table.spark, _describe_columns(table.layout), _DESCRIPTION_SCHEMA
    )


def describe_with_non_null_counts(table: Table) -> DataFrame:
    """Return the output of :func:`describe` with each column's non-null row count."""
    counts = table.read().agg(F.array(*map(F.count, table.layout.schema.names)))
    return describe(table).withColumn(
        "filled_rows", F.get(counts.scalar(), F.col("col_no") - 1)
    )


def add_columns(table: Table, columns: StructType) -> None:
    """Add columns that are null in existing rows, logging the schema before and after."""
    logger.info("before adding %s: %s", columns.names, _describe_columns(table.layout))
    table.add_columns(columns)
    logger.info("after adding %s: %s", columns.names, _describe_columns(table.layout))


def append_merging_schema(table: Table, df: DataFrame) -> None:
    """Append ``df``, first adding any of its columns that are missing from the table.

    Writers with fewer columns remain compatible. A type mismatch on an existing column is rejected.
    """
    if new_columns := table.layout.lacking(df.schema):
        add_columns(table, new_columns)
    table.append(df)


def _describe_columns(layout: Layout) -> list[dict[str, object]]:
    partition_positions = {
        name: position for position, name in enumerate(layout.partition_by, start=1)
    }
    return [
        {
            "col_name": column.name,
            "col_no": position,
            "data_type": column.dataType.simpleString().partition("<")[0],
            "field_names": ",".join(getattr(column.dataType, "names", [])) or None,
            "partition_no": partition_positions.get(column.name),
            "comment": column.metadata.get("comment"),
        }
        for position, column in enumerate(layout.schema, start=1)
    ]
