"""Tests that skew-aware operators match simple, single-task reference implementations."""

import random
from collections import Counter

import pytest

from riskloom.operators import joins, ordering
from riskloom.runtime import session_settings
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

HOT_KEY = 7


@pytest.fixture(scope="module")
def events():
    """Return unordered (key, position, amount) tuples: a third with the hot key, a sixth with a null key."""
    rng = random.Random(3)
    keys = [HOT_KEY] * 400 + [None] * 200 + [rng.randrange(10, 400) for _ in range(600)]
    return [
        (key, position, rng.randrange(5))
        for key, position in zip(keys, rng.sample(range(10**6), len(keys)))
    ]


@pytest.fixture(scope="module")
def event_table(spark, events):
    return table(spark, "key long, at long, amount long", events)


def compute_max_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_last_per_key_returns_full_row_and_sorts_nulls_first(spark):
    rows = [(1, 5, None), (1, 2, "z"), (1, None, "y"), (2, None, "x")]
    df = table(spark, "key int, at int, note string", rows)
    assert collect_sorted_rows(ordering.last_per_key(df, ["key"], ["at"])) == [
        (1, 5, None),
        (2, None, "x"),
    ]


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_totals_match_sequential_computation(
    events, event_table, many_tasks, groups
):
    group_totals, running_totals = Counter(), []
    for key, position, amount in sorted(events, key=lambda event: event[1]):
        group = key if groups else "all"
        group_totals[group] += amount
        running_totals.append((group, position, group_totals[group]))
    result = ordering.with_running_totals(event_table, ["amount"], ["at"], groups)
    expected = [
        (position, total, group_totals[group])
        for group, position, total in running_totals
    ]
    assert (
        collect_sorted_rows(result, "at", "amount_so_far", "amount_total") == expected
    )
    assert compute_max_task_share(result) < 0.6


@pytest.mark.parametrize("slices", [1, 2, 40])
def test_with_previous_value_matches_lag_across_slices(
    events, event_table, many_tasks, slices
):
    previous_by_key, expected = {}, []
    for key, position, amount in sorted(events, key=lambda event: event[1]):
        expected.append((position, previous_by_key.get(key)))
        previous_by_key[key] = amount
    boundaries = ordering.compute_slice_boundaries(event_table, "at", slices)
    result = ordering.with_previous_value(
        event_table, "key", "at", "amount", boundaries
    )
    assert collect_sorted_rows(result, "at", "previous_amount") == expected


@pytest.mark.parametrize(
    "limits, shuffles_some",
    [
        ({}, False),
        ({"row_count": 1200}, False),
        ({"max_broadcast_rows": 20, "min_hot_rows": 50}, True),
        ({"max_broadcast_rows": 20}, True),
    ],
    ids=["few keys", "small batch", "hot keys", "no hot key"],
)
def test_all_join_lookup_strategies_match_left_join(
    spark, events, event_table, many_tasks, limits, shuffles_some
):
    names = {key: f"name {key}" for key in [HOT_KEY, *range(0, 400, 2)]}
    joined = joins.join_lookup(
        event_table,
        table(spark, "key long, name string", names.items()),
        "key",
        **limits,
    )
    assert_same_rows(
        joined.collect(), [(*event, names.get(event[0])) for event in events]
    )
    assert ("SortMergeJoin" in get_physical_plan(joined)) == shuffles_some


def test_join_lookup_avoids_skew_on_hot_and_null_keys(spark, event_table, many_tasks):
    lookup_df = table(spark, "key long, name string", [(HOT_KEY, "pooled")])
    joined = joins.join_lookup(
        event_table, lookup_df, "key", max_broadcast_rows=20, min_hot_rows=50
    )
    assert compute_max_task_share(joined) < 1 / 6


@pytest.mark.parametrize(
    "row_count", [3, joins.MAX_PUSHDOWN_KEYS + 1, joins.MAX_BROADCAST_KEYS + 1]
)
def test_filter_by_keys_matches_semi_join_for_all_batch_sizes(spark, row_count):
    stored = table(spark, "key long", [(1,), (2,), (None,)])
    batch = table(spark, "key long", [(2,), (2,), (None,)])
    assert collect_sorted_rows(
        joins.filter_by_keys(stored, batch, "key", row_count)
    ) == [(2,)]


def test_aqe_splits_skewed_partition_in_join_totals(spark, many_tasks):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, thresholds):
        joined = joins.join_totals(df, df.groupBy("key").count(), "key")
        assert Counter(count for *_, count in joined.collect()) == {
            10_000: 10_000,
            1: 20_000,
        }
        assert "skew=true" in get_physical_plan(joined)
