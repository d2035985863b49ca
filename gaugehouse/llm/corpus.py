"""Shared helpers for document text, document keys and joining results back to input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_COLUMN = "doc_key"
INPUT_ROW_COLUMN = "input_row"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_with_doc_key(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select each document's ``DOC_KEY_COLUMN``, non-null ``text`` and any extra ``columns``.

    The key is used to join results back to their document. It is never null, and distinguishes
    different texts that share an id.
    """
    doc_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("text_hash"),
    )
    return documents.select(
        doc_key.alias(DOC_KEY_COLUMN), text_or_empty().alias("text"), *columns
    )


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Apply :func:`select_with_doc_key`, nesting all input columns in ``INPUT_ROW_COLUMN``."""
    return select_with_doc_key(documents, F.struct("*").alias(INPUT_ROW_COLUMN))


def unwrap_rows(wrapped_rows: DataFrame) -> DataFrame:
    """Restore the input columns nested by :func:`wrap_rows`."""
    return wrapped_rows.select(f"{INPUT_ROW_COLUMN}.*")


def unwrap_with_text(wrapped_rows: DataFrame, new_text: Column) -> DataFrame:
    """Undo :func:`wrap_rows`, replacing ``text`` wherever ``new_text`` is not null.

    The ``n_chars`` column, if present, is updated to match.
    """
    input_schema = wrapped_rows.schema[INPUT_ROW_COLUMN].dataType
    updated_row = F.col(INPUT_ROW_COLUMN).withField("text", F.col("text"))
    if "n_chars" in input_schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(input_schema["n_chars"].dataType)
        )
    row = F.when(F.isnull("text"), F.col(INPUT_ROW_COLUMN)).otherwise(updated_row)
    return unwrap_rows(
        wrapped_rows.select(INPUT_ROW_COLUMN, new_text.alias("text")).select(
            row.alias(INPUT_ROW_COLUMN)
        )
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside an array loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def empty_if_null(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())
