"""Small test corpora and helpers for building them. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import get_dataset_path

Document = tuple[int | None, str | None]

# Null, empty and whitespace-only texts, a null ID, a duplicate row, and one ID with two texts.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t "),
    (None, "a text without an id"),
    (-4, "the same row \U0001f600 twice"),
    (-4, "the same row \U0001f600 twice"),
    (-5, "one text of this id"),
    (-5, "quite another story"),
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc_key",
    "input_row",
    "spans",
    "cuts",
    "score",
    "fingerprint",
    "start",
    "words",
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with a null ``source`` column and ``CONFLICTING_COLUMNS``."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS} | {
        "source": F.lit(None).cast("string")
    }
    return table(spark, rows, "doc_id long, text string").withColumns(extra_columns)


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of ``count`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def read_exported_rows(
    table_name: str, *columns: str, size: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of an exported Parquet table as row tuples."""
    arrow_table = pq.read_table(
        f"{get_dataset_path(size)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` for a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
