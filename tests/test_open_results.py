"""Tests for results with no exact SQL equivalent: sketches, samples, bin packing, mined patterns."""

import bisect
import json
import math
from collections import Counter, defaultdict
from random import Random

import pytest

from gaugehouse import schemas
from gaugehouse.functions.utc import HOUR, MINUTE, SECOND
from gaugehouse.operators import dead_letters, files, sketches, usage
from gaugehouse.operators.lineage import SnapshotLineage
from gaugehouse.operators.sampling import sample_per_group
from gaugehouse.plans.quality.queries import mine_dead_letter_patterns
from gaugehouse.sources.datasets import load
from tests.builders import (
    NOW,
    make_event,
    events,
    frame,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.comparison import get_dataset_path


def test_distinct_estimates_count_each_value_once_across_hours():
    input_events = [
        make_event(
            str(n % 20_011), NOW - n % 6 * HOUR, app_id=["", "a", "A", None][n % 4]
        )
        for n in range(50_000)
    ]
    hourly_sketches_df = sketches.build_hourly_distinct_sketches(
        events(*input_events, make_event(at=None))
    )
    estimates = sketches.estimate_distinct_counts(hourly_sketches_df, NOW, "6h").first()

    assert (estimates.total_events, estimates.active_apps) == (50_000, 3)
    assert estimates.distinct_ids == pytest.approx(20_011, rel=0.05)
    with pytest.raises(ValueError, match="full hour"):
        sketches.estimate_distinct_counts(hourly_sketches_df, NOW + MINUTE)


def test_merged_latency_sketches_have_rank_error_within_half_a_percent():
    rng = Random(2)
    event_times = [NOW, NOW - HOUR, None]
    latencies = sorted([-1, *(int(rng.lognormvariate(12, 2)) for _ in range(50_000))])
    input_events = [
        make_event(
            at=rng.choice(event_times),
            model_name=[None, "m"][n % 2],
            latency_ms=latency,
        )
        for n, latency in enumerate(latencies)
    ]
    estimates = sketches.estimate_latency_percentiles(
        sketches.build_daily_latency_sketches(events(*input_events))
    ).first()

    assert estimates[1:4] == (len(latencies), -1, latencies[-1])
    for percentile in (50, 95, 99):
        rank = bisect.bisect_right(latencies, estimates[f"p{percentile}_latency_ms"])
        assert rank / len(latencies) == pytest.approx(percentile / 100, abs=0.005)


@pytest.mark.parametrize("counters", [2, 16_384])
def test_heavy_consumers_are_exact_despite_counter_collisions(counters):
    tokens_by_app = {"large": 1000, "at the limit": 10, None: 5000} | {
        f"small {n}": 9 for n in range(110)
    }
    input_events = [
        make_event(app_id=app, prompt_tokens=n, completion_tokens=-1)
        for app, n in tokens_by_app.items()
    ]
    heavy_consumers_df = usage.find_heavy_consumers(
        events(*input_events), counters=counters
    )

    assert collect_sorted_rows(heavy_consumers_df.drop("model")) == [
        ("at the limit", 10, 2000),
        ("large", 1000, 2000),
    ]


def test_sample_depends_on_seed_but_not_row_order():
    population = [
        *[("large", n // 2) for n in range(200)],
        ("small", None),
        *[(None, 1)] * 3,
    ]

    def sample_rows(records, seed):
        return collect_sorted_rows(
            sample_per_group(frame(records, "key string, value int"), ["key"], 20, seed)
        )

    sample = sample_rows(population, 1)
    assert sample == sample_rows(population[::-1], 1) != sample_rows(population, 2)
    assert Counter((key, value) for key, *_, value in sample) <= Counter(population)
    sample_sizes = Counter(
        (key, group_rows, weight) for key, _, group_rows, weight, _ in sample
    )
    assert sample_sizes == {("large", 200, 10): 20, ("small", 1, 1): 1, (None, 3, 1): 3}


def test_duplicate_rows_are_sampled_like_distinct_rows():
    population = [(group, max(n, 9)) for group in range(1500) for n in range(30)]
    sample_df = sample_per_group(frame(population, "key int, value int"), ["key"], 3)
    duplicates_per_group = Counter(
        collect_sorted_values(sample_df.filter("value = 9"), "key")
    )

    groups_by_duplicate_count = Counter(
        duplicates_per_group[group] for group in range(1500)
    )
    for duplicate_count in range(4):
        probability = (
            math.comb(10, duplicate_count)
            * math.comb(20, 3 - duplicate_count)
            / math.comb(30, 3)
        )
        assert groups_by_duplicate_count[duplicate_count] / 1500 == pytest.approx(
            probability, abs=0.04
        )


def test_compaction_bin_packing_respects_target_size_and_bounds_bin_count():
    rng = Random(3)
    policy = files.CompactionPolicy(target_bytes=100)
    sizes_by_table = {
        "mixed": [-5, 0, 1, 50, 99],
        "halves": [50],
        "large": [51, 99],
        "empty": [0, -1],
    }
    data_files = [
        (
            f"{table}/{n}",
            table,
            "PARQUET",
            [None, {}][n % 2],
            1,
            rng.choice(sizes),
            1,
            None,
        )
        for table, sizes in sizes_by_table.items()
        for n in range(150)
    ]

    def assign_bins(records):
        assignments_df = files.assign_compaction_bins(
            frame(records, schemas.DATA_FILES), policy
        )
        return collect_sorted_rows(
            assignments_df, "file_path", "table_name", "bin_no", "file_size_in_bytes"
        )

    assignments = assign_bins(data_files)
    bin_sizes_by_table = defaultdict(Counter)
    assert assignments == assign_bins(data_files[::-1]) and len(assignments) == len(
        data_files
    )
    for _, table, bin_no, size in assignments:
        bin_sizes_by_table[table][bin_no] += max(size, 0)
    for bin_sizes in bin_sizes_by_table.values():
        assert sorted(bin_sizes) == list(range(1, len(bin_sizes) + 1))
        assert max(bin_sizes.values()) <= 100
        assert len(bin_sizes) <= max(1, 2 * math.ceil(bin_sizes.total() / 100) - 1)


def test_lineage_follows_long_chains_with_side_branches():
    rng = Random(4)
    parents = {n: n - rng.choice([1] * 9 + [3]) for n in range(700)}
    snapshots = [
        (n, parent, "t", NOW + n * SECOND, "append", None)
        for n, parent in parents.items()
    ]

    def get_ancestry(snapshot_id):
        chain = [snapshot_id]
        while parents[chain[-1]] in parents:
            chain.append(parents[chain[-1]])
        return chain

    current_ancestry = set(get_ancestry(699))
    assert collect_sorted_rows(
        SnapshotLineage(frame(snapshots, schemas.SNAPSHOTS))
        .lineage()
        .drop("table_name")
    ) == [
        (n, get_ancestry(n)[-1], len(get_ancestry(n)) - 1, n in current_ancestry)
        for n in parents
    ]


def test_mining_finds_injected_corruption_patterns():
    # Synthetic malformed payload templates, mapped to whether the standard correction fixes them.
    correctable_by_template = {
        '[{{"event_id": "e{0}", "model_metadata": {{"latency_ms": {0}}}}}]': True,
        '{{"eventId": "e{0}", "app_id": "app {0}"}}': True,
        'WARN pid={0} {{"event_id": "e{0}"}}': True,
        '{{"event_id": "e{0}", "app_id": "cut {0}': False,
        "timeout: host{0}": False,
    }
    dead_letter_rows = [
        (f"sender {n % 2}", template.format(n), NOW, NOW)
        for size, template in enumerate(correctable_by_template, start=3)
        for n in range(size)
    ]
    dead_letter_rows += [(None, None, NOW, NOW), *[(None, "", NOW, NOW)] * 2]
    patterns_df = dead_letters.mine_payload_patterns(
        frame(dead_letter_rows, schemas.DEAD_LETTERS)
    )

    expected_counts = [
        (size, size * is_correctable, 2)
        for size, is_correctable in enumerate(correctable_by_template.values(), start=3)
    ]
    counts = collect_sorted_rows(
        patterns_df, "letter_count", "correctable_count", "sender_count"
    )
    assert counts == [(1, 0, 0), (2, 0, 0), *expected_counts]
    assert {"[{…}]", "WARN pid=<*> {…}", "timeout: <*>"} < set(
        collect_sorted_values(patterns_df, "pattern")
    )


def test_edge_case_values_map_to_same_pattern():
    app_ids = ["plain", 'with "quotes"', "back\\slash", "{braces}, too", "é", ""]
    payloads_without_id = [
        json.dumps({"app_id": app_id, "environment": "test"}) for app_id in app_ids
    ]
    dead_letter_rows = [
        (None, payload, NOW, NOW)
        for payload in (*payloads_without_id, *map(json.dumps, payloads_without_id))
    ]
    patterns_df = dead_letters.mine_payload_patterns(
        frame(dead_letter_rows, schemas.DEAD_LETTERS)
    )

    assert collect_sorted_rows(patterns_df, "pattern", "letter_count") == [
        ('"{…}"', len(app_ids)),
        ("{…}", len(app_ids)),
    ]


def test_few_patterns_cover_all_exported_dead_letters(spark):
    counts = collect_sorted_values(
        mine_dead_letter_patterns(spark, get_dataset_path("sf0.01")), "letter_count"
    )
    assert (
        sum(counts)
        == load(spark, get_dataset_path("sf0.01"), "dead_letters").count()
        > 20 * len(counts)
    )
