"""Test table creation, schema evolution and writes."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from gaugehouse import schemas
from gaugehouse.maintenance import evolution, inspection
from gaugehouse.operators import snapshots
from gaugehouse.operators.messages import decode, to_dead_letters
from gaugehouse.sources.streams import BatchId
from gaugehouse.sources.tables import IncompatibleTableError, Layout
from gaugehouse.sources.warehouse import (
    DEAD_LETTER_LAYOUT,
    EVENT_LAYOUT,
    FLAT_EVENT_LAYOUT,
)
from tests.builders import (
    NOW,
    make_event,
    events,
    frame,
    local_path,
    message,
    messages,
    collect_sorted_rows,
    get_parquet_mtimes,
    collect_sorted_values,
)


@pytest.fixture(params=[False, True], ids=["plain", "with history"])
def any_warehouse(request, warehouse):
    return replace(warehouse, keep_history=request.param)


@pytest.fixture
def table(warehouse):
    return warehouse.table("events", EVENT_LAYOUT)


def test_table_creation_is_idempotent_and_rejects_incompatible_layouts(any_warehouse):
    any_warehouse.table("events", EVENT_LAYOUT).append(
        events(make_event("a"), make_event("b", None))
    )

    assert collect_sorted_values(
        any_warehouse.table("events", EVENT_LAYOUT).read(), "event_id"
    ) == ["a", "b"]
    assert (
        any_warehouse.existing_table("events").layout.partition_by
        == schemas.HOUR_COLUMNS
    )
    for incompatible_layout in (
        FLAT_EVENT_LAYOUT,
        EVENT_LAYOUT.widened(schemas.UPGRADE_FIELDS),
        replace(EVENT_LAYOUT, schema=StructType().add("event_id", "long")),
    ):
        with pytest.raises(IncompatibleTableError):
            any_warehouse.existing_table("events").layout.require(incompatible_layout)
    with pytest.raises(IncompatibleTableError):
        any_warehouse.table("events", FLAT_EVENT_LAYOUT)


def test_schema_merge_accepts_old_and_new_schemas_without_rewriting_files(
    any_warehouse,
):
    table = any_warehouse.table("events", EVENT_LAYOUT)
    table.append(events(make_event("a")))
    original_mtimes = get_parquet_mtimes(any_warehouse.location)
    upgraded_df = frame([make_event("b", model_version="2")], schemas.UPGRADED_EVENTS)

    with pytest.raises(IncompatibleTableError):
        table.append(upgraded_df)
    evolution.append_merging_schema(table, upgraded_df)
    evolution.append_merging_schema(table, events(make_event("c")))

    reopened_table = any_warehouse.existing_table("events")
    assert collect_sorted_rows(reopened_table.read(), "event_id", "model_version") == [
        ("a", None),
        ("b", "2"),
        ("c", None),
    ]
    assert original_mtimes.items() < get_parquet_mtimes(any_warehouse.location).items()
    commented_columns_df = evolution.describe(reopened_table).filter(
        "comment IS NOT NULL"
    )
    assert collect_sorted_values(commented_columns_df, "col_name") == sorted(
        schemas.UPGRADE_FIELDS.names
    )


def test_folder_rejects_mixed_batch_and_stream_writes_that_would_hide_rows(
    warehouse, topic, schedule
):
    batch_table, streaming_table = (
        warehouse.folder(name, Layout(schemas.MESSAGES)) for name in "ab"
    )
    topic.append(messages(message("x")))
    batch_table.append(topic.read())
    streaming_table.append_stream(topic.stream(), schedule).awaitTermination()

    with pytest.raises(IncompatibleTableError, match="both batches and a stream"):
        batch_table.append_stream(topic.stream(), schedule)
    with pytest.raises(IncompatibleTableError, match="both batches and a stream"):
        streaming_table.append(topic.read())
    assert batch_table.read().count() == streaming_table.read().count() == 1


def test_table_dropped_from_catalog_is_reregistered_with_existing_rows(
    spark, warehouse, table
):
    table.append(events(make_event("a"), make_event("b", None)))
    table.add_columns(schemas.UPGRADE_FIELDS)
    spark.sql(f"DROP TABLE {table.name}")

    recovered_table = warehouse.table("events", EVENT_LAYOUT)
    assert collect_sorted_rows(recovered_table.read(), "event_id", "model_version") == [
        ("a", None),
        ("b", None),
    ]


def test_inspection_reports_data_files_without_creating_tables(any_warehouse, tmp_path):
    table = any_warehouse.table("events", EVENT_LAYOUT)
    table.append(events(make_event(), make_event(), make_event(at=None)))
    dead_letters_df = to_dead_letters(decode(messages(message("not json"))))
    any_warehouse.table("flat_dead_letters", DEAD_LETTER_LAYOUT).append(dead_letters_df)
    report = inspection.inspect_outputs(any_warehouse, str(tmp_path / "state"))

    data_files = set(local_path(table.location.path).glob("year=*/**/*.parquet"))
    expected_bytes = sum(f.stat().st_size for f in data_files)
    expected_commits = any_warehouse.keep_history or None
    assert collect_sorted_rows(report["outputs"])[:2] == [
        ("dead_letters", False, 0, 0, 0, 0, None, 1),
        ("events", True, 3, 2, 2, expected_bytes, expected_commits, 1),
    ]
    assert (
        set(
            map(
                local_path,
                collect_sorted_values(report[f"{table.name}.files"], "file_path"),
            )
        )
        == data_files
    )
    assert any_warehouse.find_table("flat_events") is None


def test_iceberg_table_uses_native_metadata_tables(table, monkeypatch):
    base_files_schema = (
        "file_path string, partition struct<day: int>, record_count long"
    )
    metadata_tables = {
        "snapshots": frame([(7, None, None, NOW, "append", {})], schemas.SNAPSHOTS),
        "files": frame(
            [("a.parquet", {"day": 5}, 3, 900)],
            f"{base_files_schema}, file_size_in_bytes long",
        ),
    }
    monkeypatch.setattr(table, "provider", "iceberg")
    monkeypatch.setattr(table, "_metadata_table", metadata_tables.get)

    assert collect_sorted_rows(table.snapshots(), "snapshot_id", "table_name") == [
        (7, table.name)
    ]
    assert collect_sorted_rows(table.files(), "file_format", "file_partition.day") == [
        ("PARQUET", 5)
    ]


def test_retry_completes_partially_written_batch(any_warehouse):
    table = any_warehouse.table("events", EVENT_LAYOUT)
    table.append_batch(events(make_event("a"), make_event("b", None)), BatchId(0))
    retry_df = events(
        make_event("a", ingested_at=None), make_event("b", None), make_event("c")
    )
    table.append_batch(retry_df, BatchId(0, is_retry=True))

    assert collect_sorted_values(table.read(), "event_id") == ["a", "b", "c"]
    if any_warehouse.keep_history:
        history_df = snapshots.history(table.snapshots())
        assert collect_sorted_rows(history_df, "recency", "total_records") == [
            (1, 3),
            (2, 2),
        ]
