"""Tests for table compaction, snapshot expiration, retention, loads and rewrites."""

import os
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from gaugehouse import schemas
from gaugehouse.functions import fields
from gaugehouse.functions.utc import DAY, HOUR, MICROSECOND
from gaugehouse.maintenance import (
    compaction,
    housekeeping,
    loads,
    retention,
    rewrites,
    rollup,
)
from gaugehouse.maintenance.takeover import ingest_backlog
from gaugehouse.operators import quality
from gaugehouse.operators.files import CompactionPolicy
from gaugehouse.operators.snapshots import ExpiryPolicy
from gaugehouse.sources import swaps
from gaugehouse.sources.history import open_table
from gaugehouse.sources.storage import Location, get_source_files
from gaugehouse.sources.tables import Layout
from gaugehouse.sources.warehouse import (
    DEAD_LETTER_LAYOUT,
    EVENT_LAYOUT,
    INGESTED_EVENT_LAYOUT,
)
from tests.builders import (
    NOW,
    make_event,
    events,
    frame,
    local_path,
    message,
    messages,
    make_payload,
    collect_sorted_rows,
    collect_sorted_values,
)

ALL_EVENT_FIELDS = fields.get_leaf_paths(schemas.EVENTS)
AGGRESSIVE_POLICY = housekeeping.MaintenancePolicy(
    CompactionPolicy(min_input_files=2), ExpiryPolicy(retain_last=1)
)


@pytest.fixture
def table(warehouse):
    return warehouse.table("events", INGESTED_EVENT_LAYOUT)


@pytest.fixture
def recorded(warehouse):
    return replace(warehouse, keep_history=True).table("recorded", EVENT_LAYOUT)


@pytest.fixture
def quarantine(warehouse):
    return warehouse.table("dead_letters", DEAD_LETTER_LAYOUT)


def live_files(table, condition="true"):
    return set(
        map(
            local_path,
            collect_sorted_values(table.files().filter(condition), "file_path"),
        )
    )


@pytest.fixture
def erase():
    def delete_files(paths):
        for path in paths:
            os.unlink(path.removeprefix("file:"))

    return delete_files


def list_replaced_files(table):
    return list(local_path(table.location.path).glob("_replaced/*/[!.]*"))


def corrupt_files(files):
    """Zero-fill each file, preserving its size, so that any read of it fails."""
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def fail(*_, **__):
    raise OSError("made-up failure")


def test_compaction_merges_only_fragmented_partitions_and_preserves_rows(table):
    duplicate_event = make_event("repeated")
    for event_count in range(5):
        table.append(
            events(
                duplicate_event,
                make_event(at=None),
                *[make_event(at=NOW + HOUR)] * event_count,
            )
        )
    expected_rows = collect_sorted_rows(table.read(), *ALL_EVENT_FIELDS)
    untouched_files = live_files(table, "file_partition.hour = 1")

    assert compaction.compact(table) == (10, 2)
    assert collect_sorted_rows(table.read(), *ALL_EVENT_FIELDS) == expected_rows
    assert live_files(table, "file_partition.hour = 1") == untouched_files
    assert compaction.compact(table) == (0, 0)


@pytest.mark.parametrize("partitioning", ["", "PARTITIONED BY (name)"])
def test_maintains_any_catalog_table_by_name(spark, warehouse, table, partitioning):
    table_name = warehouse.full_name("foreign")
    names = ["a b+c", "a%20b", "a/b=c:d", "{a,b}*", None]
    spark.sql(
        f"CREATE TABLE {table_name} (id int, name string) USING parquet {partitioning}"
    )
    df = frame(enumerate(names), "id int, name string").coalesce(1)
    for _ in range(2):
        df.write.insertInto(table_name)

    results = housekeeping.maintain(
        open_table(spark, table_name), NOW, AGGRESSIVE_POLICY
    )
    assert [result.status for result in results] == [
        "ok",
        "not_applicable",
        "ok",
    ], results
    assert collect_sorted_rows(spark.table(table_name)) == collect_sorted_rows(
        df.union(df)
    )
    assert len(spark.table(table_name).inputFiles()) == (
        len(names) if partitioning else 1
    )


def test_compaction_requires_five_small_files_and_ignores_large_files(table):
    table.append(events(make_event(os.urandom(600_000).hex())))
    large_files = live_files(table)
    policy = CompactionPolicy(target_bytes=150_000)
    for _ in range(4):
        table.append(events(make_event()))
    assert compaction.compact(table, policy) == (0, 0)

    table.append(events(make_event()))
    assert compaction.compact(table, policy) == (5, 1)
    assert large_files < live_files(table)


def test_next_step_completes_compaction_interrupted_during_file_moves(
    table, monkeypatch
):
    for event_id in "ab":
        table.append(events(make_event(event_id)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "add_partitions", fail)
        compaction.compact(table, AGGRESSIVE_POLICY.compaction)
    assert set(collect_sorted_values(table.read(), "event_id")) == {"a", "b"}

    housekeeping.remove_orphans(table, NOW)
    assert (
        collect_sorted_values(table.read(), "event_id") == ["a", "b"]
        and len(live_files(table)) == 1
    )


def test_executors_move_data_and_checksum_files_on_mounted_storage(table, monkeypatch):
    for event_id in "ab":
        table.append(events(make_event(event_id)))
    moved_on_driver = []
    original_move_to = Location.move_to

    def spy_move_to(source, target):
        moved_on_driver.append(source.name)
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", spy_move_to)
    assert compaction.compact(table, AGGRESSIVE_POLICY.compaction) == (2, 1)
    assert [name for name in moved_on_driver if name.endswith(".parquet")] == []
    assert collect_sorted_values(table.read(), "event_id") == ["a", "b"]
    moved_files = [*live_files(table), *list_replaced_files(table)]
    assert [path.with_name(f".{path.name}.crc").exists() for path in moved_files] == [
        True
    ] * 3


@pytest.mark.parametrize("mounted", [True, False])
def test_file_moves_are_idempotent_and_never_overwrite(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(swaps, "_MOVES_AT_ONCE", 2)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.moves.link./t", tmp_path.as_uri()
    )
    location = Location(spark, str(tmp_path) if mounted else "viewfs://moves/t")
    moves = [(name, f"day=a b%3A/{name}") for name in "vwxyz"]
    for source, _ in moves:
        (tmp_path / source).write_text(source)

    def move_files(path_pairs):
        swaps._move_files(
            location, spark.createDataFrame(path_pairs, "source string, target string")
        )

    move_files(moves[:2])
    move_files(moves)
    assert [path.name for path in tmp_path.iterdir()] == ["day=a b%3A"]
    for invalid_move in ((moves[0][1], moves[1][1]), ("absent", "anywhere")):
        with pytest.raises(Exception, match="cannot move|absent"):
            move_files([invalid_move])
    assert [(tmp_path / target).read_text() for _, target in moves] == list("vwxyz")


def test_compaction_splits_large_partition_into_files_near_target_size(table):
    for _ in range(6):
        table.append(events(*[make_event(os.urandom(100).hex()) for _ in range(300)]))
    target_bytes = int(
        sum(collect_sorted_values(table.files(), "file_size_in_bytes")) / 2.9
    )
    policy = CompactionPolicy(target_bytes, min_input_files=2)

    assert compaction.compact(table, policy) == (6, 3)
    sizes = collect_sorted_values(table.files(), "file_size_in_bytes")
    assert sizes == pytest.approx([target_bytes] * 3, rel=0.25)
    assert compaction.compact(table, policy) == (0, 0)


def test_compaction_does_not_commit_on_row_count_mismatch(table, monkeypatch):
    for event_id in "ab":
        table.append(events(make_event(event_id)))
    monkeypatch.setattr(
        compaction, "_dealt", lambda df, *_: df.filter("event_id = 'a'")
    )

    with pytest.raises(swaps.RowCountError):
        compaction.compact(table, AGGRESSIVE_POLICY.compaction)
    assert collect_sorted_values(table.read(), "event_id") == ["a", "b"]


def test_compaction_does_not_open_large_files_or_reread_inputs_after_rewrite(
    table, monkeypatch
):
    table.append(events(make_event(os.urandom(600_000).hex())))
    (large_file,) = live_files(table)
    for event_id in "ab":
        table.append(events(make_event(event_id)))
    small_files = live_files(table) - {large_file}
    original_read_files = swaps.read_files
    corrupt_files([large_file])

    def corrupt_inputs_then_read(*args):
        corrupt_files(small_files)
        return original_read_files(*args)

    monkeypatch.setattr(swaps, "read_files", corrupt_inputs_then_read)
    assert compaction.compact(table, CompactionPolicy(150_000, min_input_files=2)) == (
        2,
        1,
    )
    assert collect_sorted_values(
        table.read().filter("_metadata.file_size < 150000"), "event_id"
    ) == ["a", "b"]


def test_table_with_history_lists_files_without_opening_them(recorded):
    recorded.append(events())
    assert recorded.files().isEmpty()

    duplicate_event = make_event("repeated")
    recorded.append(
        events(
            duplicate_event,
            duplicate_event,
            make_event(at=None),
            make_event(at=NOW + HOUR),
        )
    )
    (missing_file,) = live_files(recorded, "file_partition.hour = 1")
    corrupt_files(live_files(recorded))
    missing_file.rename(missing_file.with_name("stray.parquet"))
    assert collect_sorted_rows(
        recorded.files(), "file_partition.hour", "record_count"
    ) == [(None, 1), (0, 2)]


@pytest.mark.parametrize("partition_by", [(), ("name", "at", "day")])
def test_tracked_files_match_table_scan(warehouse, monkeypatch, partition_by):
    schema = StructType.fromDDL("id int, name string, at timestamp, day date")
    names = ["a b+c", "a%20b", "a/b=c:d", "{a,b}*", "01", "", None]
    df = frame(
        [(1, name, NOW, NOW.date()) for name in names] + [(None,) * 4] * 2, schema
    )
    table = replace(warehouse, keep_history=True).table(
        "odd", Layout(schema, partition_by)
    )

    def assert_listing_matches_scan():
        scanned_df = get_source_files(table.read(), partition_by)
        assert sorted(table.files().select(scanned_df.columns).collect()) == sorted(
            scanned_df.collect()
        )

    table.append(df)
    assert_listing_matches_scan()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "change_lists", fail)
        table.append(df)
    assert_listing_matches_scan()
    assert compaction.compact(table, AGGRESSIVE_POLICY.compaction)[1] == (
        7 if partition_by else 1
    )
    assert_listing_matches_scan()
    assert table.read().count() == 2 * df.count()


def test_orphan_files_in_live_partition_are_ignored_and_deleted_when_old(
    recorded, erase
):
    for event_id in "ab":
        recorded.append(events(make_event(event_id)))
    as_of = datetime.now(UTC) + 8 * DAY
    data_file = min(live_files(recorded))
    old_orphan = data_file.with_name("old.parquet")
    recent_orphan = data_file.with_name("young.parquet")
    temp_file = (
        local_path(recorded.location.path) / "_temporary/0/_temporary/try/part.parquet"
    )
    for orphan in (old_orphan, recent_orphan, temp_file):
        orphan.parent.mkdir(parents=True, exist_ok=True)
        orphan.write_bytes(data_file.read_bytes())
    os.utime(recent_orphan, (as_of.timestamp(), as_of.timestamp()))

    results = housekeeping.maintain(recorded, as_of, AGGRESSIVE_POLICY, delete=erase)

    assert [result.status for result in results] == ["ok"] * 3, results
    assert collect_sorted_values(recorded.snapshots(), "operation") == ["replace"]
    assert set(recent_orphan.parent.glob("*.parquet")) == live_files(recorded) | {
        recent_orphan
    }
    assert not temp_file.exists() and not list_replaced_files(recorded)
    recorded.append(events(make_event("c")))
    assert collect_sorted_values(recorded.read(), "event_id") == ["a", "b", "c"]


def test_expiration_and_orphan_removal_preserve_retained_snapshot_files(
    spark, recorded, erase
):
    for event_id, age_days in (("expired", 9), ("at the limit", 7), ("current", 0)):
        events_df = events(make_event(event_id))
        swaps.replace_files(
            recorded, recorded.read(), events_df, "overwrite", at=NOW - age_days * DAY
        )

    housekeeping.expire(recorded, NOW, AGGRESSIVE_POLICY.expiry, erase)
    housekeeping.remove_orphans(recorded, NOW + 36500 * DAY, delete=erase)

    retained_df = spark.read.parquet(*map(str, list_replaced_files(recorded)))
    assert collect_sorted_values(retained_df, "event_id") == ["at the limit"]
    assert collect_sorted_values(recorded.read(), "event_id") == ["current"]


def test_garbage_files_are_only_listed_without_delete_callback(spark, table):
    for event_id in "ab":
        table.append(events(make_event(event_id)))
    housekeeping.maintain(table, NOW + 36500 * DAY, AGGRESSIVE_POLICY)

    garbage_paths = collect_sorted_values(
        spark.read.parquet(f"{table.location.path}/_garbage/*"), "path"
    )
    assert (
        list(map(local_path, garbage_paths)) == sorted(list_replaced_files(table)) != []
    )


def test_maintenance_reports_failed_step_and_continues(recorded, monkeypatch):
    monkeypatch.setattr(housekeeping, "compact", fail)
    results = housekeeping.maintain(recorded, NOW)

    assert [result.status for result in results] == ["failed", "ok", "ok"], results
    assert "made-up failure" in results[0].detail


def test_retention_uses_event_time_and_skips_unaffected_partitions(table):
    cutoff = NOW - 7 * DAY
    retained_events = [
        make_event("a", cutoff),
        make_event("b"),
        make_event("c", None),
        make_event("d", NOW + HOUR, year=1999),
    ]
    expired_events = [
        make_event(at=cutoff - MICROSECOND),
        make_event(at=None, ingested_at=cutoff - DAY),
        make_event(at=cutoff, event_timestamp=cutoff - DAY),
    ]
    table.append(events(*retained_events, *expired_events))
    untouched_files = live_files(table, "file_partition.day = 5")

    assert retention.apply_retention(table, NOW) == 3
    assert collect_sorted_rows(table.read(), *ALL_EVENT_FIELDS) == collect_sorted_rows(
        events(*retained_events), *ALL_EVENT_FIELDS
    )
    assert untouched_files < live_files(table) and len(live_files(table)) == 4
    assert table.spark.sql(f"SHOW PARTITIONS {table.name}").count() == 4
    assert retention.apply_retention(table, NOW) == 0


def test_backfill_overwrites_one_full_day_and_is_idempotent(table):
    stale_event = make_event("stale", NOW + 3 * HOUR)
    table.append(
        events(stale_event, make_event("eve", NOW - HOUR), make_event("none", None))
    )
    table.add_columns(schemas.UPGRADE_FIELDS)
    untouched_files = live_files(table, "NOT file_partition.day <=> 5")
    new_payload = make_payload("fresh", model_version="2")
    payloads = [
        new_payload,
        new_payload,
        make_payload(at=NOW + DAY),
        make_payload(at=None),
        "{",
    ]

    for _ in range(2):
        loads.backfill_day(messages(*map(message, payloads)), table, NOW.date())
        assert collect_sorted_values(table.read(), "event_id") == [
            "eve",
            "fresh",
            "fresh",
            "none",
        ]
    assert collect_sorted_values(table.read(), "model_version") == [
        None,
        None,
        "2",
        "2",
    ]
    assert untouched_files < live_files(table)


def test_merge_inserts_first_message_per_new_event_id_once(table, quarantine):
    table.append(events(make_event("old"), make_event("old")))
    backlog_df = messages(
        message(make_payload("", app_id="second"), NOW + HOUR, msg_offset=1),
        message(make_payload("", app_id="first"), msg_offset=2),
        message(make_payload("old"), msg_offset=3),
        message("not json", msg_offset=4),
    )

    def merge_and_get_outcomes():
        merged_df = loads.merge_new_events(backlog_df, table, quarantine)
        return [
            outcome
            for _, outcome in collect_sorted_rows(merged_df, "msg_offset", "outcome")
        ]

    assert merge_and_get_outcomes() == ["duplicate", "inserted", "already_stored"]
    assert merge_and_get_outcomes() == ["already_stored"] * 3
    assert collect_sorted_rows(table.read(), "event_id", "app_id") == [
        ("", "first"),
        *[("old", "shop")] * 2,
    ]
    assert collect_sorted_values(quarantine.read(), "failed_payload") == ["not json"]


def test_replay_recovers_each_event_id_once_within_attempt_limit(table, tmp_path):
    # Each case is (intentionally malformed payload, attempt count, expected status).
    cases = [
        ('{"eventId": "a"} gave up', 3, "exhausted"),
        ('log: {"EVENT_ID": "a", "app_id": "saved"}', 2, "replayed"),
        ('[{"event_id": "a"}]', 1, "duplicate"),
        ('[{"event_id": "old"}]', 1, "already_stored"),
        ('{"event_id": "cut', 1, "invalid"),
        (None, 1, "invalid"),
    ]
    rows = [
        (None, payload, NOW + n * HOUR, NOW) for n, (payload, *_) in enumerate(cases)
    ]
    dead_letters_df = frame(
        [
            row
            for row, (_, attempts, _) in zip(rows, cases, strict=True)
            for _ in range(attempts)
        ],
        schemas.DEAD_LETTERS,
    )
    table.append(events(make_event("old")))

    first_replay_df = loads.replay_dead_letters(
        dead_letters_df, table, str(tmp_path / "first")
    )
    loads.replay_dead_letters(dead_letters_df, table, str(tmp_path / "second"))

    assert set(
        collect_sorted_rows(first_replay_df, "failed_payload", "attempts", "status")
    ) == set(cases)
    assert collect_sorted_rows(table.read(), "event_id", "app_id") == [
        ("a", "saved"),
        ("old", "shop"),
    ]


def test_backlog_ingestion_resumes_failed_batch_without_duplicates(
    warehouse, table, quarantine, monkeypatch
):
    offset_log = warehouse.table("offsets", Layout(schemas.CONSUMER_PROGRESS))
    prior_progress_df = frame(
        [(1, 0, 0, 5, NOW, NOW), (2, 0, 5, 9, NOW, None)], schemas.CONSUMER_PROGRESS
    )
    input_messages = [
        message(make_payload("done"), msg_offset=4),
        message(make_payload("a"), msg_offset=5),
        message("not json", msg_offset=7),
        message(make_payload("b"), partition_id=1, msg_offset=0),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(quarantine, "append", fail)
        ingest_backlog(
            messages(*input_messages), prior_progress_df, offset_log, table, quarantine
        )

    extended_backlog_df = messages(
        *input_messages, message(make_payload("c"), msg_offset=20)
    )
    results = [
        ingest_backlog(
            extended_backlog_df, prior_progress_df, offset_log, table, quarantine
        )
        for _ in range(3)
    ]
    assert results == [True, True, False]
    assert collect_sorted_values(table.read(), "event_id") == ["a", "b", "c"]
    assert collect_sorted_values(quarantine.read(), "msg_offset") == [7]


def test_rollup_merges_missed_period_once_and_rewrites_only_affected_partitions(
    warehouse,
):
    rollup_table = rollup.get_or_create_rollup_table(warehouse)
    late_events = [
        make_event(at=event_time, app_id=None, ingested_at=ingested_at)
        for event_time in (NOW - DAY, None)
        for ingested_at in (NOW - MICROSECOND, NOW)
    ]
    events_df = events(make_event(), *late_events)
    rollup.merge_period(rollup_table, events_df, NOW, NOW + HOUR)
    untouched_files = live_files(
        rollup_table, "file_partition.event_date = DATE '2026-01-05'"
    )
    for _ in range(2):
        rollup.merge_period(rollup_table, events_df, NOW - HOUR, NOW)
    with pytest.raises(ValueError, match="overlaps"):
        rollup.merge_period(rollup_table, events_df, NOW - 2 * HOUR, NOW)

    assert collect_sorted_rows(rollup_table.read(), "hour_start", "events") == [
        (None, 2),
        (NOW - DAY, 2),
        (NOW, 1),
    ]
    assert untouched_files and untouched_files < live_files(rollup_table)


def test_unify_feeds_includes_flat_events_only_if_missing_from_nested_feed(warehouse):
    latencies = {"both": 1, "a": 2.5, "b": -2.5, "c": 2.0**63, "d": "slow"}
    flat_messages = [
        message({"event_id": event_id, "latency_ms": latency})
        for event_id, latency in latencies.items()
    ]
    flat_messages.append(message('{"event_id": "e", "latency_ms": 1e999}'))
    unified_table = warehouse.folder("unified", loads.UNIFIED_LAYOUT)
    loads.unify_feeds(
        messages(message(make_payload("both"))), messages(*flat_messages), unified_table
    )

    actual = dict(collect_sorted_rows(unified_table.read(), "event_id", fields.LATENCY))
    assert actual == {"both": 100, "a": 3, "b": -3, "c": None, "d": None, "e": None}
    assert unified_table.read().count() == len(actual)


def test_repartitioning_separates_providers_and_requires_new_path(tmp_path):
    providers = [None, "", "acme", "ACME", "acme ", "a/b", "é", "x" * 300, "1", "01"]
    events_df = events(
        *[make_event(provider=provider) for provider in providers], make_event(at=None)
    )
    table = rewrites.partition_by_date_and_provider(events_df, str(tmp_path / "new"))

    assert collect_sorted_rows(table.read(), *ALL_EVENT_FIELDS) == collect_sorted_rows(
        events_df, *ALL_EVENT_FIELDS
    )
    assert table.files().count() == len(providers) + 1
    with pytest.raises(FileExistsError):
        rewrites.partition_by_date_and_provider(events_df, table.path)


def test_partition_repair_and_deduplication_leave_no_misplaced_or_duplicate_rows(
    tmp_path,
):
    expected_events = [make_event("a"), make_event("b", None)]
    events_df = events(
        make_event("a", hour=9), make_event("b", None, year=2026), make_event("a", None)
    )
    repaired_df = rewrites.repair_partitions(
        events_df, str(tmp_path / "repaired")
    ).read()
    deduplicated_df = rewrites.deduplicate(repaired_df, str(tmp_path / "once")).read()

    assert quality.count_misplaced_rows(repaired_df).isEmpty()
    assert collect_sorted_rows(
        deduplicated_df, *ALL_EVENT_FIELDS
    ) == collect_sorted_rows(events(*expected_events), *ALL_EVENT_FIELDS)
    assert collect_sorted_values(deduplicated_df, "copies") == [1, 2]
    assert collect_sorted_values(
        quality.deduplicate_by_event_id(deduplicated_df), "copies"
    ) == [1, 1]
