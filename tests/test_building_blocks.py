"""Test skew-resistant joins and ordering against plain Python, and test the session helpers."""

import itertools
import math
from collections import Counter
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gaugehouse.operators import joins, ordering
from gaugehouse.session import preferring
from gaugehouse.sources.scratch import Scratch, get_shared_folder
from tests.builders import frame, local_path, collect_sorted_rows


@pytest.fixture(scope="module")
def records():
    """Return skewed (id, key, value) rows with one hot key and one key with only null values."""
    rng = Random(1)
    values = [None, 0, -5, 2**40, *range(10**6, 10**6 + 40)]
    keys = ["hot"] * 5 + ["a", "", None]
    random_rows = [
        (row_id, rng.choice(keys), rng.choice(values)) for row_id in range(500)
    ]
    return [*random_rows, (500, "no values", None)]


@pytest.fixture
def rows(records):
    return frame(records, "id long, key string, value long").repartition(3)


@pytest.mark.parametrize(
    "limit, strategy", [(joins.BROADCAST_BYTES, "broadcast"), (0, "_salt")]
)
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    rows, records, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    labels = {"hot": "H", None: "N", "unused": "U"}
    lookup_df = frame(labels.items(), "key string, label string")
    joined_df = joins.lookup_join(rows, lookup_df, ["key"], ["id"], "left")

    assert collect_sorted_rows(joined_df, "id", "label") == [
        (n, labels.get(key)) for n, key, _ in records
    ]
    joined_df.explain(extended=True)
    assert strategy in capsys.readouterr().out


def test_group_aggregates_are_added_to_every_row(rows, records):
    result_df = joins.with_group_aggregates(
        rows, ["key"], [F.count("*").alias("size")], ["id"]
    )

    group_sizes = Counter(key for _, key, _ in records)
    assert collect_sorted_rows(result_df, "id", "size") == [
        (n, group_sizes[key]) for n, key, _ in records
    ]


@pytest.mark.parametrize("block_rows", [None, 1, 37, 1000])
@pytest.mark.parametrize(
    "operator, fold",
    [(ordering.with_running_totals, sum), (ordering.with_running_maxima, max)],
)
def test_running_aggregates_are_independent_of_block_size(
    rows, records, block_rows, operator, fold
):
    block_id = block_rows and F.floor(F.col("id") / block_rows)
    result_df = operator(rows, ["key"], ["id"], {"so_far": F.col("value")}, block_id)

    def compute_expected(row_id, key):
        values = [
            value for _, row_key, value in records[: row_id + 1] if row_key == key
        ]
        non_null_values = [value for value in values if value is not None]
        return fold(non_null_values) if non_null_values else None

    assert collect_sorted_rows(result_df, "id", "so_far") == [
        (n, compute_expected(n, key)) for n, key, _ in records
    ]


def test_exact_percentiles_use_nearest_rank(rows, records):
    percentiles = {f"p{percent}": percent for percent in (1, 50, 95, 100)}
    results = ordering.exact_percentiles(rows, ["key"], "value", percentiles).collect()

    assert {group.key for group in results} == {key for _, key, _ in records}
    for group in results:
        values = sorted(
            v for _, key, v in records if key == group.key and v is not None
        )
        assert group.value_count == len(values)
        for name, percent in percentiles.items():
            rank = math.ceil(percent * len(values) / 100)
            assert group[name] == (values[rank - 1] if values else None)


def test_top_n_per_group_applies_limit_before_shuffle(rows, records, capsys):
    top_n_df = ordering.top_n_per_group(rows, ["key"], ["id"], 2)

    by_key = itertools.groupby(
        sorted(records, key=lambda r: repr(r[1])), key=lambda r: r[1]
    )
    expected = [(r[0],) for _, group in by_key for r in itertools.islice(group, 2)]
    assert collect_sorted_rows(top_n_df, "id") == sorted(expected)
    top_n_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_preferred_settings_respect_user_config_and_persist_until_last_context_exits(
    spark,
):
    unset_key = "spark.sql.files.openCostInBytes"
    user_set_key = "spark.sql.shuffle.partitions"
    first_context, second_context = (
        preferring(spark, {unset_key: "7", user_set_key: "7"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(unset_key) == "7"
        assert spark.conf.get(user_set_key) != "7"
    assert spark.conf.get(unset_key, None) is None


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )

    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_scratch_directory_is_deleted_on_exit_and_checkpoint_dir_is_unchanged(
    spark, rows
):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with Scratch(spark) as scratch:
        assert scratch.store(rows).count() == rows.count()
    assert not local_path(scratch.path("")).exists()
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir
