"""Tests that operator code paths for hot keys and large inputs match naive implementations."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from blocktime.operators import range_counts
from blocktime.operators.band_join import band_join
from blocktime.operators.components import connected_components
from blocktime.operators.prefix_sums import with_running_level, with_running_total
from blocktime.operators.range_counts import count_followers
from blocktime.operators.sequences import find_chain_roots, consecutive_pairs
from blocktime.operators.skew import (
    hot_key_condition,
    join_lookup,
    two_sided_salted_join,
    salted_join,
)
from blocktime.tuning import session_settings
from tests.comparing import assert_same_rows, collect_sorted_rows

EVENT_SCHEMA = "key string, minute bigint, id bigint"
HOT_KEY_ROWS = 50


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Skewed events with dense, sparse and negative IDs. One key has a third of the rows and few distinct minutes."""
    rng = random.Random(3)
    ids = [
        *range(300),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
        *range(2**20, 2**30, 2**22),
    ]
    return [
        (
            ("hot", rng.choice([5, 6, 900]), n)
            if rng.random() < 1 / 3
            else (f"k{rng.randrange(40)}", rng.randrange(99), n)
        )
        for n in ids
    ]


def test_detects_hot_keys(spark, events):
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    assert collect_sorted_rows(
        df.filter(hot_key_condition(df, ["key"], HOT_KEY_ROWS)).select("key").distinct()
    ) == [("hot",)]
    assert hot_key_condition(df, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins(spark, events, how):
    facts = spark.createDataFrame([*events, (None, 0, 0)], EVENT_SCHEMA).repartition(5)
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)],
        "key string, v int",
    )
    expected = collect_sorted_rows(facts.join(lookup, "key", how))
    assert (
        collect_sorted_rows(salted_join(facts, lookup, ["key"], how, HOT_KEY_ROWS))
        == expected
    )
    for broadcast_threshold in (0, 2**20):
        assert (
            collect_sorted_rows(
                join_lookup(facts, lookup, ["key"], how, broadcast_threshold)
            )
            == expected
        )


@pytest.mark.parametrize("partitions", [1, 32])
def test_two_sided_salted_join_spreads_hot_key_across_partitions(spark, partitions):
    constant_key_expr = "id DIV 10000 AS key"
    large_df, small_df = (
        spark.range(0, n, 1, partitions).selectExpr(constant_key_expr, f"id AS id_{n}")
        for n in (3200, 2)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for sides in ((large_df, small_df), (small_df, large_df)):
            joined = two_sided_salted_join(*sides, ["key"], HOT_KEY_ROWS)
            partition_sizes = [
                n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
            ]
            assert sum(partition_sizes) == 6400 and max(partition_sizes) <= 3200


@pytest.mark.parametrize("hot_rows", [HOT_KEY_ROWS, 10**6])
def test_consecutive_pairs(spark, events, hot_rows):
    pairs = consecutive_pairs(
        spark.createDataFrame(events, EVENT_SCHEMA), ["key"], "minute", "id", hot_rows
    )
    expected = [(a[0], a[2], b[2]) for a, b in pairwise(sorted(events)) if a[0] == b[0]]
    assert_same_rows(pairs.select("key", "earlier.id", "later.id"), expected)


@pytest.mark.parametrize("hot_rows", [HOT_KEY_ROWS, None])
def test_consecutive_pairs_keeps_first_and_last_rows(spark, events, hot_rows):
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    expected = []
    pairs = consecutive_pairs(
        df, ["key"], "minute", "id", hot_rows, keep_first=True, keep_last=True
    )
    for key, group in groupby(sorted(events), lambda row: row[0]):
        expected += [
            (key, *pair) for pair in pairwise([None, *(row[2] for row in group), None])
        ]
    assert_same_rows(pairs.select("key", "earlier.id", "later.id"), expected)


@pytest.mark.parametrize("hot_rows", [HOT_KEY_ROWS, 10**6])
def test_band_join(spark, events, hot_rows):
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    pairs = band_join(
        df,
        df.toDF("key", "later", "later_id"),
        ["key"],
        "minute",
        "later",
        (1, 20),
        hot_rows,
    )
    expected = [
        (a[2], b[2])
        for a in events
        for b in events
        if a[0] == b[0] and 1 <= b[1] - a[1] <= 20
    ]
    assert_same_rows(pairs.select("id", "later_id"), expected)


def test_running_total_across_range_partitions(spark, events):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = with_running_total(
            spark.createDataFrame(events, EVENT_SCHEMA),
            ["key", "minute", "id"],
            F.col("minute"),
            "t",
        )
    ordered = sorted(events)
    assert_same_rows(
        totals,
        [
            (*row, total)
            for row, total in zip(ordered, accumulate(row[1] for row in ordered))
        ],
    )


@pytest.mark.parametrize("hot_rows", [HOT_KEY_ROWS, 10**6])
def test_running_level(spark, events, hot_rows):
    levels = with_running_level(
        spark.createDataFrame(events, EVENT_SCHEMA),
        ["key"],
        ["id"],
        F.col("minute"),
        "at",
        hot_rows,
    )
    for _, rows in groupby(
        sorted(levels.collect(), key=lambda row: (row.key, row.id)), lambda row: row.key
    ):
        assert all(b.at - a.at == b.minute for a, b in pairwise(rows))


def test_find_chain_roots(spark):
    edges = [(n, n - 1) for n in range(1, 12)] + [(101, 100)]
    actual = find_chain_roots(
        spark.createDataFrame(edges, "node bigint, parent bigint")
    )
    assert_same_rows(actual, [(n, 0, n) for n in range(1, 12)] + [(101, 100, 1)])


@pytest.mark.parametrize("within", [None, ["key"]])
def test_find_chain_roots_preserves_extra_columns_and_parentless_nodes(spark, within):
    edges = [("a", n, n + 1) for n in range(9)] + [
        ("b", 100, None),
        ("b", 101, 100),
        ("c", -1, None),
    ]
    df = spark.createDataFrame(
        edges, "key string, node bigint, parent bigint"
    ).repartition(2, "key")
    expected = [("a", n, 9, 9 - n) for n in range(9)] + [
        ("b", 100, 100, 0),
        ("b", 101, 100, 1),
        ("c", -1, -1, 0),
    ]
    assert_same_rows(find_chain_roots(df, within), expected)


@pytest.mark.parametrize("links_in_task", [10, 30, 10**6])
def test_connected_components(spark, links_in_task):
    rng = random.Random(2)
    chain_nodes = rng.sample([f"c{n}" for n in range(30)], 30)
    dense_nodes = [f"t{n}" for n in range(12)]
    edges = [
        (1, *pair)
        for pair in (*pairwise(chain_nodes), ("c7", "c7"), ("alone", "alone"))
    ]
    edges += [
        (2, *pair)
        for pair in (
            *pairwise(dense_nodes),
            *(rng.sample(dense_nodes, 2) for _ in range(20)),
        )
    ]
    edges += [(2, "hub", spoke) for spoke in ("", "c3", "c3", "É")] + [(None, "x", "y")]
    components = [
        (None, ["x", "y"]),
        (1, chain_nodes),
        (1, ["alone"]),
        (2, dense_nodes),
        (2, ["hub", "", "c3", "É"]),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "net int, a string, b string"),
        ["net"],
        links_in_task,
    )
    assert_same_rows(
        actual,
        [
            (graph_id, node, min(nodes), len(nodes))
            for graph_id, nodes in components
            for node in nodes
        ],
    )


@pytest.mark.parametrize("chunk_rows", [1, 10**6])
def test_count_followers(spark, chunk_rows):
    rng = random.Random(5)

    def make_random_events() -> list[tuple]:
        planned = [
            rng.randrange(-20, 20) * 45 + rng.choice([0, 1440, 1441])
            for _ in range(600)
        ]
        return [
            (rng.choice("aab"), minute, minute + rng.choice([-1440, 0, 0, 15, 60, 150]))
            for minute in planned
        ]

    leaders = make_random_events()
    followers = make_random_events()
    event_rows = [(*event, False) for event in leaders] + [
        (*event, True) for event in followers
    ]
    events = spark.createDataFrame(
        event_rows, "key string, planned bigint, actual bigint, follows boolean"
    )
    pairs = [
        (a[0], b[2] - a[2] < 30)
        for a in leaders
        for b in followers
        if a[0] == b[0] and 45 <= b[1] - a[1] <= 180
    ]
    counts = Counter(pairs)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        actual = collect_sorted_rows(
            count_followers(events, ["key"], (45, 180), 30, chunk_rows)
        )
    assert actual == [
        (key, counts[key, True] + counts[key, False], counts[key, True]) for key in "ab"
    ]


def make_hourly_events(spark, days: int):
    """Create a DataFrame with a leader event on every even hour and a follower event on every odd hour."""
    rows = [("a", hour * 60, hour * 60, hour % 2 == 1) for hour in range(24 * days)]
    return spark.createDataFrame(
        rows, "key string, planned bigint, actual bigint, follows boolean"
    )


def test_unskewed_events_shuffle_once_without_pre_aggregation(spark, capsys):
    count_followers(make_hourly_events(spark, 10), ["key"], (45, 180), 30).explain()
    upstream_plan = capsys.readouterr().out.partition("MapInArrow")[2]
    assert (
        upstream_plan.count("Exchange") == 1
        and "Aggregate" not in upstream_plan.partition("Exchange")[2]
    )


@pytest.mark.parametrize(("days", "copies"), [(100, 0), (1000, 0), (100, 5000)])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, days, copies):
    original_map_groups = range_counts.map_whole_groups
    partition_sizes = []

    def record_partition_sizes(df, *args):
        partition_sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_map_groups(df, *args)

    monkeypatch.setattr(range_counts, "map_whole_groups", record_partition_sizes)
    late_leaders = spark.range(copies).selectExpr("'a'", "0L", "40L", "false")
    actual = count_followers(
        make_hourly_events(spark, days).union(late_leaders),
        ["key"],
        (45, 180),
        30,
        task_rows=500,
    )
    assert collect_sorted_rows(actual) == [("a", 24 * days - 1 + 2 * copies, copies)]
    assert max(partition_sizes) <= 1000
