"""Connected components and shortest distances in a bipartite graph of nodes and links.

The input is a set of distinct ``(node, link)`` rows. Nodes that share a link are neighbours, but
they are never expanded into all pairs, so a link shared by a million nodes needs only a million
rows.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyrail.plans.groups import Groups, join_lookup
from tallyrail.plans.hot_keys import (
    find_hot_keys,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from tallyrail.sources.scratch import ScratchSpace, checkpoint_dataframe, held

_FIRST_HOPS_BY_JOINS = 3
_BUCKETS_PER_PARTITION = 16


def find_shared_links(node_links: DataFrame) -> DataFrame:
    """Keep rows whose link has multiple nodes, adding the link's minimum node ID as ``hub``."""
    return checkpoint_dataframe(
        Groups.of(node_links, ["link"])
        .with_totals(hub=F.min("node"), sharers=count("node"))
        .rows()
        .where(col("sharers") > 1)
        .select("node", "link", "hub")
    )


def find_connected_components(shared_links: DataFrame) -> DataFrame:
    """Return one row per node, with the minimum node ID of its component as ``component``.

    Takes the output of ``find_shared_links``. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converge in few
    iterations even for long chains. Between iterations, each task also merges its local edges.
    """
    edges = shared_links.select("node", col("hub").alias("parent")).where(
        "node <> parent"
    )
    with ScratchSpace(shared_links.sparkSession):
        edges = held(_merge_local_components(edges))
        while not _is_star_forest(edges):
            edges = held(_large_star(edges))
            edges = held(_merge_local_components(_small_star(edges)))
        members = edges.select(
            explode(array("node", "parent")).alias("node"),
            col("parent").alias("component"),
        )
        return checkpoint_dataframe(members.distinct())


def compute_shortest_distances(shared_links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the distance in ``hops`` to the ``nearest`` seed for each seed and reachable node.

    Ties go to the smallest seed ID. Small components are each traversed within a single task, so
    long chains need no extra iterations. Large components use join-based breadth-first search, one
    hop per iteration. After a few hops the unvisited subgraph has usually split into small
    components, so components are recomputed.
    """
    is_large = col("size") > get_hot_key_threshold(shared_links.sparkSession)
    frontier = seeds.select("node", lit(0).alias("hops"), col("node").alias("nearest"))
    results = [frontier]
    max_join_hops = _FIRST_HOPS_BY_JOINS
    while True:
        reachable = _get_frontier_components(shared_links, frontier)
        results.append(_bfs_in_tasks(reachable.where(~is_large)))
        large_components = reachable.where(is_large)
        frontiers = list(islice(_bfs_by_joins(large_components), max_join_hops))
        results += frontiers
        if len(frontiers) < max_join_hops:
            return reduce(DataFrame.unionByName, results)
        visited = checkpoint_dataframe(
            reduce(DataFrame.unionByName, [frontier, *frontiers[:-1]])
        )
        frontier = frontiers[-1]
        remaining = join_lookup(
            large_components.select("node", "link"), visited, ["node"], "left_anti"
        )
        shared_links = find_shared_links(checkpoint_dataframe(remaining))
        max_join_hops *= 2


def _merge_local_components(edges: DataFrame) -> DataFrame:
    """Collapse each component within an Arrow batch into a star rooted at its minimum node ID."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, node_ids = pd.factorize(
                pd.concat([batch["node"], batch["parent"]]), sort=True
            )
            src, dst = np.split(codes, 2)
            root = np.arange(len(node_ids))
            while (root[src] != root[dst]).any():
                endpoint_roots = root[src], root[dst]
                np.minimum.at(
                    root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
                )
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = root != np.arange(len(node_ids))
            yield pd.DataFrame(
                {"node": node_ids[is_leaf], "parent": node_ids[root[is_leaf]]}
            )

    return edges.mapInPandas(union_find, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_child").alias("child")
    )
    return degrees.where("child AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its parent's minimum neighbour."""
    min_parents = edges.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("least")
    )
    joined = (
        Groups.of(edges.withColumnRenamed("parent", "via"), ["via"])
        .join(min_parents)
        .rows()
    )
    return joined.select("node", coalesce("least", "via").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min_parent = (
        Groups.of(edges, ["node"]).with_totals(least=F.min("parent")).rows()
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return with_min_parent.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _get_frontier_components(shared_links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return rows of components containing a frontier node. ``hops`` is null for other nodes."""
    nodes = find_connected_components(shared_links).join(frontier, "node", "left")
    return checkpoint_dataframe(
        Groups.of(
            checkpoint_dataframe(join_lookup(shared_links, nodes, ["node"], "inner")),
            ["component"],
        )
        .with_totals(size=count("node"), reached=count("hops"))
        .rows()
        .where(col("reached") > 0)
        .select("component", "size", "node", "link", "hops", "nearest")
    )


def _bfs_in_tasks(node_links: DataFrame) -> DataFrame:
    """Run an in-memory breadth-first search from the frontier on each hash bucket of components."""

    def search_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        links_by_node, nodes_by_link = {}, {}
        for node, link in zip(pdf["node"], pdf["link"]):
            links_by_node.setdefault(node, []).append(link)
            nodes_by_link.setdefault(link, []).append(node)
        # The queue stays sorted by (hops, seed), so the first visit to a node is optimal.
        frontier = pdf[["node", "hops", "nearest"]].dropna().drop_duplicates()
        visited = set(frontier["node"])
        queue = frontier.sort_values("nearest").to_numpy().tolist()
        for node, hops, seed in queue:
            for link in links_by_node[node]:
                neighbours = set(nodes_by_link.pop(link, ())) - visited
                visited |= neighbours
                queue.extend((neighbour, hops + 1, seed) for neighbour in neighbours)
        return pd.DataFrame(queue[len(frontier) :], columns=frontier.columns).astype(
            {"hops": "int32"}
        )

    num_buckets = (
        get_shuffle_partitions(node_links.sparkSession) * _BUCKETS_PER_PARTITION
    )
    bucketed = node_links.withColumn(
        "bundle", pmod(xxhash64("component"), lit(num_buckets))
    )
    return bucketed.groupBy("bundle").applyInPandas(
        search_bucket, "node string, hops int, nearest string"
    )


def _bfs_by_joins(node_links: DataFrame) -> Iterator[DataFrame]:
    """Yield successive breadth-first search frontiers, one per hop, until no new nodes remain."""
    if node_links.isEmpty():
        return
    pairs = node_links.select("node", "link")
    by_node = Groups.split(pairs, find_hot_keys(pairs, ["node"]))
    by_link = Groups.split(pairs, find_hot_keys(pairs, ["link"]))
    min_aggs = [F.min("hops").alias("hops"), F.min("nearest").alias("nearest")]
    prev_frontier = frontier = held(
        node_links.select("node", "hops", "nearest").dropna().distinct()
    )
    while True:
        links = by_node.join(frontier, "inner").rows().groupBy("link").agg(*min_aggs)
        neighbours = by_link.join(links, "inner").rows().groupBy("node").agg(*min_aggs)
        # A neighbour is in the previous, current or next frontier, so no full visited set is needed.
        unvisited = neighbours.join(
            prev_frontier.unionByName(frontier), "node", "left_anti"
        )
        prev_frontier = frontier
        frontier = held(unvisited.withColumn("hops", col("hops") + 1))
        if frontier.isEmpty():
            return
        yield frontier
