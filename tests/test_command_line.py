"""End-to-end tests for the CLI commands."""

import pytest

from gaugehouse.cli.main import build_parser, main
from gaugehouse.functions.utc import DAY, SECOND
from gaugehouse.plans.catalog import discover_queries
from gaugehouse.sources.topics import FolderTopic
from gaugehouse.sources.warehouse import DEAD_LETTER_LAYOUT
from tests.builders import (
    NOW,
    local_path,
    message,
    messages,
    make_payload,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.comparison import get_dataset_path

AS_OF_ARGS = f"--as-of {NOW.isoformat()}"
ALL_TIME_ARGS = "--since 2000-01-01 --until 2200-01-01"


@pytest.fixture
def command(warehouse, capsys):
    """Provide a function that runs a CLI command on the test warehouse and returns its stdout."""

    def run(command_line, status=0):
        warehouse_args = [
            "--warehouse",
            warehouse.location,
            "--database",
            warehouse.database,
        ]
        assert main([*command_line.split(), *warehouse_args]) == status
        return capsys.readouterr().out

    return run


@pytest.fixture
def backlog(topic, tmp_path):
    return f"--topic {topic.path} --checkpoints {tmp_path}/progress --start earliest --once"


def test_ingest_and_report(spark, command, topic, warehouse, backlog, tmp_path):
    topic.append(
        messages(*[message(make_payload()) for _ in range(10)], message("not json"))
    )
    command(f"consume {backlog} --health-every 60 --history")

    command(
        f"metric model-usage --name small --window 6h {AS_OF_ARGS} --output {tmp_path}/usage"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/usage")) == [
        ("6h", "small", 10, 100, 50, 150)
    ]
    assert "events_by_provider" in command("dashboard")
    assert "append" in command("verify")
    assert "partition_no" in command(f"state --output {tmp_path}/state")
    assert (
        collect_sorted_values(
            spark.read.parquet(f"{tmp_path}/state/outputs"), "total_dlq_records"
        )[0]
        == 1
    )
    health_df = spark.read.parquet(warehouse.path("consumer_health"))
    assert collect_sorted_rows(health_df, "output", "message_count") == [
        ("dead_letters", 11),
        ("events", 11),
    ]

    for _ in range(2):
        command(f"roll-up {ALL_TIME_ARGS}")
    assert collect_sorted_values(
        warehouse.existing_table("hourly_rollup").read(), "events"
    ) == [10]
    command(f"publish --topic {tmp_path}/copy {ALL_TIME_ARGS}")
    assert FolderTopic(spark, f"{tmp_path}/copy").read().count() == 10


def test_repair_and_maintain(command, topic, warehouse, backlog, tmp_path):
    misnamed_payload = (
        f'{{"eventId": "saved", "timestamp": "{(NOW - DAY).isoformat()}"}}'
    )
    topic.append(
        messages(
            message(make_payload("ancient", NOW - 9 * DAY)), message(misnamed_payload)
        )
    )
    assert "events, dead_letters" in command(f"stream dedupe {backlog}")

    command("upgrade")
    topic.append(
        messages(message(make_payload("merged", NOW - DAY, model_version="2")))
    )
    assert "inserted" in command(f"merge --topic {topic.path}")
    assert "replayed" in command(f"replay --output {tmp_path}/statuses")
    topic.append(messages(message(make_payload("backfilled"))))
    command(f"backfill {NOW.date()} --topic {topic.path}")
    assert "removed 1 events" in command(f"retain {AS_OF_ARGS}")
    assert "merged 2 files into 1" in command("maintain --min-files 2")

    assert collect_sorted_rows(
        warehouse.existing_table("events").read(), "event_id", "model_version"
    ) == [
        ("backfilled", None),
        ("merged", "2"),
        ("saved", None),
    ]


def test_failed_maintenance_sets_the_exit_status(command, warehouse):
    table = warehouse.table("letters", DEAD_LETTER_LAYOUT)
    (local_path(table.location.path) / "part.parquet").write_text(
        "destroyed for the test"
    )
    assert "1. compact: failed" in command("maintain --table letters", status=1)


def test_catalog_queries_are_listed_and_run_by_name(capsys):
    main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(discover_queries())

    main(
        [
            "run",
            "platform_summary",
            get_dataset_path("sf0.001"),
            "--as-of",
            "2026-01-09",
        ]
    )
    output = capsys.readouterr().out
    assert "7d" in output and "24h" not in output


def test_consume_defaults_to_latest_offset_with_five_and_ten_second_triggers():
    options = build_parser().parse_args(
        "consume --topic t --warehouse w --checkpoints c".split()
    )
    assert (options.trigger, options.dead_letter_trigger) == (5 * SECOND, 10 * SECOND)
    assert options.start == "latest"
