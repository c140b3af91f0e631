"""Test the generic operators against brute-force results. Each test runs many random groups in one Spark job."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby
from math import prod
from time import monotonic

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_dataframe
from tests.compare import assert_rows
from tillroll.functions.time import from_seconds
from tillroll.operators import joins
from tillroll.operators.components import connected_components
from tillroll.operators.intervals import flatten_intervals, merge_intervals
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.similarity import similar_sets
from tillroll.vocabulary import OPEN_END


def find_runs(values):
    """Yield ``(first index, last index, value)`` for each run of consecutive equal values, skipping None."""
    for value, run in groupby(enumerate(values), key=lambda pair: pair[1]):
        indexes = [index for index, _ in run]
        if value is not None:
            yield indexes[0], indexes[-1], value


@pytest.fixture
def intervals():
    rng = random.Random(3)
    keys = [0] * 150 + [rng.randrange(1, 60) for _ in range(300)]
    starts = [rng.randrange(200) for _ in keys]
    return [
        (
            key,
            start,
            max(0, start + rng.choice([-2, 0, 1, 3, 9, 40, 130])),
            rng.random(),
            rng.choice("abc"),
        )
        for key, start in zip(keys, starts, strict=True)
    ]


def test_ordered_scans(spark, either_size):
    rng = random.Random(1)
    groups = {
        key: [rng.randrange(100) for _ in range(size)]
        for key, size in ((None, 40), (1, 1), (2, 7), (3, 2))
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    scanned = (
        OrderedGroups.of(
            make_dataframe(spark, rows, "key long, place long, value long"),
            ["key"],
            ["place"],
        )
        .max_before("highest", "value")
        .min_after("lowest", "value")
        .sum_before("so_far", "value")
        .previous("last", "value")
        .trailing("recent", "value", 9)
    )
    expected = []
    for key, position, value in rows:
        preceding = groups[key][:position]
        following = groups[key][position + 1 :]
        scans = (
            max(preceding, default=None),
            min(following, default=None),
            sum(preceding),
            (preceding or [None])[-1],
        )
        expected.append((key, position, value, *scans, preceding[::-1][:9]))
    assert_rows(scanned.rows, expected)


def test_skewed_group_is_split_across_tasks(spark, as_if_huge):
    ordered = OrderedGroups.of(
        spark.range(8000).withColumn("key", lit("hot")), ["key"], ["id"]
    )
    block_sizes = [
        row["count"] for row in ordered.frame.groupBy("scan_block").count().collect()
    ]
    assert len(block_sizes) == 8 and max(block_sizes) < 2000


def test_merge_intervals_preserves_coverage(spark, either_size, intervals):
    expected = [
        (key, start, end)
        for key in range(60)
        for start, end, _ in find_runs(
            any(k == key and first <= point <= last for k, first, last, *_ in intervals)
            or None
            for point in range(340)
        )
    ]
    df = make_dataframe(
        spark, [row[:3] for row in intervals], "key long, start long, end long"
    )
    assert_rows(merge_intervals(df, ["key"]), expected)


def test_flatten_intervals_resolves_overlaps_by_priority(spark, either_size, intervals):
    expected = []
    for key in range(60):
        key_intervals = [row for row in intervals if row[0] == key]
        resolved_values = (
            max(
                (r[3:] for r in key_intervals if r[1] <= point <= r[2]),
                default=(0, None),
            )[1]
            for point in range(340)
        )
        expected += [(key, *run) for run in find_runs(resolved_values)]
    df = make_dataframe(
        spark,
        intervals,
        "key long, start long, end long, priority double, value string",
    )
    assert_rows(flatten_intervals(df, ["key"], ["priority"], "value"), expected)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(200), 200)
    star_edges = [(1300, node) for node in range(1000, 1300)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star_edges,
        (-1, -2),
        (-2, -1),
        (-2, -3),
        (-3, -1),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in range(1001, 1301)
    ]
    components_df = connected_components(
        make_dataframe(spark, edges, "a long, b long"), "a", "b"
    )
    assert_rows(components_df, [*expected, (-1, -3), (-2, -3)])


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4)])
def test_similar_sets_finds_every_pair(spark, either_size, monkeypatch, threshold):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    rng = random.Random(4)
    base_sets = [rng.sample(range(60), rng.randrange(4, 16)) for _ in range(12)]
    sets = [
        {item for item in rng.choice(base_sets) if rng.random() < 0.85}
        | {rng.randrange(150)}
        for _ in range(120)
    ]
    sets += [sets[0]] * 15 + [sets[0] | {999}] * 6
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 4 and len(x & y) >= threshold * len(x | y)
    ]
    df = make_dataframe(
        spark,
        [(n, item) for n, items in enumerate(sets) for item in items] * 2,
        "id long, item long",
    )
    assert_rows(similar_sets(df, "id", "item", threshold, min_size=4), expected)


def test_frequent_itemsets_handles_many_duplicate_large_baskets(spark):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(25, 40), rng.randrange(1, 9))) for _ in range(200)
    ] + [list(range(30))] * 100
    counts = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(basket, size)
    )
    expected = [
        (
            *(*items, None)[:3],
            count,
            count / 300,
            count / 300 / prod(counts[(item,)] / 300 for item in items),
        )
        for items, count in counts.items()
        if len(items) > 1 and count >= 9
    ]
    df = make_dataframe(
        spark,
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "id long, item long",
    )
    assert_rows(frequent_itemsets(df, ["id"], "item", Fraction(3, 100)), expected)


def test_null_keys_do_not_match_and_duplicate_keys_do_not_fan_out(spark, either_size):
    df = make_dataframe(
        spark,
        [(1, True), (1, None), (2, True), (None, True)],
        "key long, guard boolean",
    )
    lookup_df = make_dataframe(spark, [(1,), (1,), (None,)], "key long")
    assert_rows(
        joins.anti_join(df, lookup_df, ["key"], col("guard")),
        [(1, None), (2, True), (None, True)],
    )
    flagged_df = joins.flag_if_exists(df, lookup_df, ["key"], "found").drop("guard")
    assert_rows(flagged_df, [(1, True), (1, True), (2, False), (None, False)])


@pytest.mark.parametrize(
    "versions_per_key",
    [joins.MAX_DIRECT_JOIN_VERSIONS, joins.MAX_DIRECT_JOIN_VERSIONS + 1],
)
def test_point_in_time_join_matches_all_effective_versions(
    spark, either_size, versions_per_key
):
    rng = random.Random(7)
    start = datetime(2024, 3, 10, 2, 30)
    times = [
        start
        + timedelta(microseconds=rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 15)))
        for _ in range(40)
    ]
    times += [start, datetime(1, 1, 1), OPEN_END, None]
    rows = [(key, time) for key in (1, 2, 3, None) for time in times] * 2
    keys = enumerate([1, 2, None] * versions_per_key)
    versions = [
        (key, rng.choice(times), rng.choice(times), version_id)
        for version_id, key in keys
    ]
    expected = []
    for key, time in rows:
        matches = [
            v[3]
            for v in versions
            if None not in (time, *v) and v[0] == key and v[1] <= time <= v[2]
        ]
        expected += [(key, time, version_id) for version_id in matches or [None]]
    joined_df = joins.point_in_time_join(
        make_dataframe(spark, rows, "key long, at timestamp_ntz"),
        make_dataframe(
            spark,
            versions,
            "key long, valid_from timestamp_ntz, valid_to timestamp_ntz, number long",
        ),
        ["key"],
        "at",
    )
    assert_rows(joined_df, expected)


def test_point_in_time_join_scales_with_output_size_for_hot_key(spark, as_if_huge):
    # Comparing all 4 * 10^10 pairs would take half an hour.
    hourly_df = spark.range(200_000).withColumns(
        {"key": lit(1), "at": from_seconds(col("id") * 3600)}
    )
    versions_df = hourly_df.selectExpr(
        "key",
        "id AS number",
        "at AS valid_from",
        "at + INTERVAL 59 MINUTES AS valid_to",
    )
    start_time = monotonic()
    joined_df = joins.point_in_time_join(hourly_df, versions_df, ["key"], "at")
    assert_rows(
        joined_df.groupBy(col("id") == col("number")).count(), [(True, 200_000)]
    )
    assert monotonic() - start_time < 120
