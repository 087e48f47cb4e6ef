"""Tests comparing skew-safe plans with pure-Python references, with and without key splitting."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tallyrail.plans import graphs, intervals, ranks, scans
from tallyrail.plans.groups import Groups, first_per_key, join_lookup
from tallyrail.plans.hot_keys import find_hot_keys
from tallyrail.plans.spacing import select_spaced_timestamps
from tests.support import at, make_df, collect_by_key, collect_tuples

ROWS_SCHEMA = "key string, id bigint, time timestamp, value bigint"
WINDOWS_SCHEMA = "key string, name string, window_start timestamp, window_end timestamp"


def hypothesis_settings(max_examples):
    return settings(
        max_examples=max_examples, deadline=None, derandomize=True, database=None
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    keys = ["hot"] * 70 + [None] * 20 + ["a", "a", "b", ""]
    return [
        {
            "key": key,
            "id": row_id,
            "time": at(rng.randrange(12)),
            "value": rng.choice([None, None, *range(-5, 6)]),
        }
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def windows():
    rng = Random(4)
    starts = [rng.randrange(-2, 12) for _ in range(24)]
    return [
        {
            "key": rng.choice(["hot", "hot", "hot", "a", "unused"]),
            "name": f"w{index}",
            "window_start": at(start),
            "window_end": at(start + rng.choice([-1, 0, 1, 1, 2, 6])),
        }
        for index, start in enumerate(starts)
    ]


def get_sorted_group(row, rows):
    group = [other for other in rows if other["key"] == row["key"]]
    return sorted(group, key=lambda other: (other["time"], other["id"]))


def values(rows):
    return [row["value"] for row in rows if row["value"] is not None]


def window_contains(window, row):
    return (
        row["key"] == window["key"]
        and window["window_start"] <= row["time"] < window["window_end"]
    )


def test_scans_and_totals_match_sequential_reference(either_spark, rows):
    scan_specs = {
        "place": scans.row_number(),
        "sum": scans.running_sum("value"),
        "high": scans.running_max("value"),
        "low_before": scans.running_min("value", inclusive=False),
        "latest": scans.last_non_null("value"),
        "before": scans.lag("id"),
        "after": scans.following("id"),
    }
    groups = Groups.of(make_df(either_spark, ROWS_SCHEMA, rows), ["key"]).ordered_by(
        "time", "id"
    )
    result_df = groups.with_scans(**scan_specs).with_totals(size=count("id")).rows()

    def compute_expected(row):
        group = get_sorted_group(row, rows)
        index = group.index(row)
        prefix_values = values(group[: index + 1])
        padded_ids = [None, *(other["id"] for other in group), None]
        return (
            index + 1,
            sum(prefix_values),
            max(prefix_values, default=None),
            min(values(group[:index]), default=None),
            [None, *prefix_values][-1],
            padded_ids[index],
            padded_ids[index + 2],
            len(group),
        )

    assert collect_by_key(result_df, "id", *scan_specs, "size") == {
        row["id"]: compute_expected(row) for row in rows
    }


def test_hot_key_is_split_across_partitions_despite_tied_timestamps(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(900_000).withColumns({"key": key, "time": lit(0)})
    groups = Groups.of(skewed_df, ["key"]).ordered_by("time", "id")
    hot_key_df = (
        groups.with_scans(place=scans.row_number()).rows().filter("place > 1 OR id = 0")
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(hot_key_df.groupBy(spark_partition_id()).count())
    ]
    assert len(groups.hot_keys.hashes) == 1
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 40_000
    assert not find_hot_keys(skewed_df, ["id"])


def test_key_is_not_split_when_small_relative_to_partition(spark):
    uniform_df = spark.range(30_000_000).withColumn("key", col("id") % 60)
    assert not find_hot_keys(uniform_df, ["key"])
    assert len(find_hot_keys(uniform_df, ["key"], for_memory=True).hashes) == 60


def test_join_lookup_and_first_per_key(either_spark, rows):
    df = make_df(either_spark, ROWS_SCHEMA, rows)
    lookup_df = first_per_key(df, ["key"], "time", "id").selectExpr(
        "key", "id AS first"
    )
    assert collect_by_key(join_lookup(df, lookup_df, ["key"]), "id", "first") == {
        row["id"]: None if row["key"] is None else get_sorted_group(row, rows)[0]["id"]
        for row in rows
    }


def test_percentiles_use_nearest_rank(either_spark, rows):
    ranked = ranks.rank_values(
        Groups.of(make_df(either_spark, ROWS_SCHEMA, rows), ["key"]), "value", "id"
    )
    percentile_cols = [
        ranks.percentile("value", percent).alias(f"p{percent}") for percent in (50, 95)
    ]
    actual = collect_by_key(
        ranked.rows().groupBy("key").agg(*percentile_cols), "key", "p50", "p95"
    )
    for row in rows:
        sorted_values = sorted(values(get_sorted_group(row, rows))) or [None]
        nearest_ranks = [
            -(-len(sorted_values) * percent // 100) for percent in (50, 95)
        ]
        assert actual[row["key"]] == tuple(
            sorted_values[rank - 1] for rank in nearest_ranks
        )


def test_pages_are_bounded_and_concatenate_in_order(either_spark, rows):
    items_df = make_df(either_spark, ROWS_SCHEMA, rows).withColumn(
        "item", col("id").cast("string")
    )
    pages_df = ranks.paginate(items_df, ["key"], "id", "item", page_size=6)
    assert pages_df.agg(F.max(F.size("items"))).first()[0] == 6
    assert collect_by_key(
        ranks.concat_pages(pages_df, ["key"], "all"), "key", "all"
    ) == {
        row["key"]: ",".join(
            str(other["id"]) for other in rows if other["key"] == row["key"]
        )
        for row in rows
    }


def test_sum_within_windows(either_spark, rows, windows):
    events_df = make_df(either_spark, ROWS_SCHEMA, rows)
    windows_df = make_df(either_spark, WINDOWS_SCHEMA, windows)
    result_df = intervals.sum_within_windows(
        windows_df, events_df, ["key"], "time", "id", {"sum": col("value")}
    )
    assert collect_by_key(result_df, "name", "sum") == {
        window["name"]: sum(
            values([row for row in rows if window_contains(window, row)])
        )
        for window in windows
    }


def test_selects_earliest_covering_window(either_spark, rows, windows):
    events_df = make_df(either_spark, ROWS_SCHEMA, rows)
    windows_df = make_df(either_spark, WINDOWS_SCHEMA, windows)
    result_df = intervals.with_covering_window(
        events_df, windows_df, ["key"], "time", "id", "name"
    )
    sorted_windows = sorted(
        windows, key=lambda window: (window["window_start"], window["name"])
    )
    assert collect_by_key(result_df, "id", "name") == {
        row["id"]: next(
            (
                window["name"]
                for window in sorted_windows
                if window_contains(window, row)
            ),
            None,
        )
        for row in rows
    }


def test_overlapping_pairs(either_spark, windows):
    pairs_df = intervals.find_overlapping_pairs(
        make_df(either_spark, WINDOWS_SCHEMA, windows), ["key"], "name"
    )
    actual = collect_tuples(
        pairs_df.selectExpr("earlier.name AS one", "later.name AS other")
    )
    expected = [
        sorted((left["name"], right["name"]))
        for left, right in combinations(windows, 2)
        if left["key"] == right["key"]
        and max(left["window_start"], right["window_start"])
        < min(left["window_end"], right["window_end"])
    ]
    assert sorted(map(sorted, actual)) == sorted(expected)


def test_trailing_sums_include_ties_and_exclude_lower_bound(either_spark, rows):
    durations = {"short": timedelta(seconds=1), "long": timedelta(seconds=4)}
    groups = Groups.of(make_df(either_spark, ROWS_SCHEMA, rows), ["key"])
    sum_specs = {name: (col("value"), duration) for name, duration in durations.items()}

    def compute_expected(row, duration):
        group = get_sorted_group(row, rows)
        return sum(
            values(
                [
                    other
                    for other in group
                    if row["time"] - duration < other["time"] <= row["time"]
                ]
            )
        )

    assert collect_by_key(
        intervals.with_trailing_sums(groups, "time", "id", sum_specs), "id", *durations
    ) == {
        row["id"]: tuple(
            compute_expected(row, duration) for duration in durations.values()
        )
        for row in rows
    }


@hypothesis_settings(2)
@given(st.lists(st.sets(st.integers(-60, 60), min_size=1), min_size=8, max_size=12))
@example(
    [
        set(range(100)),
        set(range(100)),
        set(range(0, 200, 3)),
        {5},
        set(range(9)) | {10**12},
    ]
)
def test_spaced_timestamps_match_greedy_reference(splitting_spark, timestamps_by_gap):
    expected = []
    for gap, timestamps in enumerate(timestamps_by_gap, start=1):
        selected = []
        for timestamp in sorted(timestamps):
            if not selected or timestamp >= selected[-1] + gap * gap:
                selected.append(timestamp)
        expected += [(gap, ts) for ts in selected]
    rows = [
        {"gap": gap, "at": ts}
        for gap, group in enumerate(timestamps_by_gap, 1)
        for ts in group
    ]
    df = make_df(splitting_spark, "gap bigint, at bigint", rows)
    assert (
        collect_tuples(select_spaced_timestamps(df, ["gap"], col("gap") * col("gap")))
        == expected
    )


@pytest.fixture(scope="module")
def uses():
    """Node-link rows for a shuffled path, a high-degree link, a cycle, two pairs and an isolated node."""
    path = Random(5).sample([f"chain{index:02}" for index in range(14)], 14)
    cycle = [f"ring{index}" for index in range(4)]
    links = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("x", "y"),
        ("v", "w"),
    ]
    links += [[path[0], *(f"fan{index}" for index in range(12))], ["alone"]]
    return [
        {"node": node, "link": f"l{index}"}
        for index, link in enumerate(links)
        for node in link
    ]


def reference_hop_counts(source, node_links):
    nodes_by_link = defaultdict(set)
    for row in node_links:
        nodes_by_link[row["link"]].add(row["node"])
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in set().union(
            *(link for link in nodes_by_link.values() if node in link)
        ) - set(hops):
            hops[neighbor] = hops[node] + 1
            queue.append(neighbor)
    return hops


def test_connected_components(either_spark, uses):
    shared_links_df = graphs.find_shared_links(
        make_df(either_spark, "node string, link string", uses)
    )
    assert collect_by_key(
        graphs.find_connected_components(shared_links_df), "node", "component"
    ) == {
        row["node"]: min(reference_hop_counts(row["node"], uses))
        for row in uses
        if row["node"] != "alone"
    }


def test_shortest_distances_to_nearest_seed(either_spark, uses):
    seeds = ["chain03", "chain09", "chain12", "ring0", "ring2", "y", "alone"]
    shared_links_df = graphs.find_shared_links(
        make_df(either_spark, "node string, link string", uses)
    )
    result_df = graphs.compute_shortest_distances(
        shared_links_df,
        make_df(either_spark, "node string", [{"node": s} for s in seeds]),
    )
    distances = defaultdict(list)
    for seed in seeds:
        for node, hops in reference_hop_counts(seed, uses).items():
            distances[node].append((hops, seed))
    assert collect_by_key(result_df, "node", "hops", "nearest") == {
        node: min(distances[node]) for node in distances
    }
