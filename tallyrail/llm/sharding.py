"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Shards own virtual nodes on a 64-bit hash ring. Rows are assigned in key hash order, each to the
first node clockwise whose shard has spare capacity. All rows on the arc between two nodes follow
the same probe sequence, so one row count per node determines the entire assignment. Only those
counts are collected to the driver. Spark ranks the rows by ring position, and a row's rank
determines its shard and slot.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64

from tallyrail.llm.words import hash_strings
from tallyrail.plans.groups import with_row_number


@dataclass(frozen=True)
class HashRing:
    """A hash ring with ``virtual_nodes`` nodes per shard. Adding a shard moves no existing nodes.

    A shard's capacity is ``1 + slack`` times the mean row count, rounded up. Higher slack moves
    fewer rows when shards are added. With zero slack, shard sizes differ by at most one row.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "shards and virtual_nodes must be positive, and slack not negative"
            )

    @cached_property
    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """The positions of all virtual nodes in clockwise order, and the shard that owns each."""
        names = [
            f"{shard}/{n}"
            for shard in range(self.shards)
            for n in range(self.virtual_nodes)
        ]
        positions = hash_strings(pa.array(names)).view(np.int64)
        order = np.argsort(positions)
        return positions[order], order // self.virtual_nodes

    def capacities(self, num_rows: int) -> list[int]:
        """Return the maximum row count for each shard."""
        if self.slack:
            return [ceil(num_rows * (1 + self.slack) / self.shards)] * self.shards
        rows_per_shard, remainder = divmod(num_rows, self.shards)
        return [rows_per_shard + (shard < remainder) for shard in range(self.shards)]


def assign_shards(
    df: DataFrame, ring: HashRing, key: str = "doc_id", ignored: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous from 0 per shard) and ``home_shard`` (before overflow).

    Slots follow key hash order, so each shard's rows are in a deterministic pseudorandom order.
    Every row is assigned regardless of its text or length, including rows with a null key. Rows
    with the same key are ordered by a content hash and overflow like any others, so a hot key
    cannot overfill a shard. Input columns pass through, except that existing columns with the three
    output names are overwritten. Empty input yields empty output.
    Columns in ``ignored`` are excluded from the content hash.
    """
    positions, _ = ring.nodes
    dtypes = df.drop(*ignored).dtypes
    hashable_cols = [df[f"`{name}`"] for name, dtype in dtypes if "map<" not in dtype]
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("position"),
        xxhash64(*hashable_cols).alias("content"),
    )
    ranked_df = with_row_number(hashed_df, "rank", "position", "content")
    arc = _count_below(positions, col("position"))
    arc_counts = ranked_df.select(arc.alias("arc")).groupBy("arc").count().collect()
    last_ranks, routing_table = _build_routing_table(ring, dict(arc_counts))

    # Safe to broadcast: at most one rank range per virtual node, one per shard, one for wraparound.
    routing_df = df.sparkSession.createDataFrame(routing_table)
    bucketed_df = ranked_df.withColumn("stretch", _count_below(last_ranks, col("rank")))
    row = (
        col("row")
        .withField("shard", col("shard").cast("int"))
        .withField("slot", col("rank") + col("rank_to_slot"))
        .withField("home_shard", col("home_shard").cast("int"))
    )
    return (
        bucketed_df.join(broadcast(routing_df), "stretch")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. File names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _build_routing_table(
    ring: HashRing, arc_counts: dict[int, int]
) -> tuple[np.ndarray, pa.Table]:
    """Split ranks into single-shard ranges. Return each range's last rank and the routing table."""
    node_shards = ring.nodes[1].tolist()
    capacities = ring.capacities(sum(arc_counts.values()))
    loads = [0] * ring.shards
    ranges, num_assigned, node = [], 0, 0
    for arc, remaining in sorted(arc_counts.items()):
        # Nodes skipped by earlier rows stay full, so there is no need to revisit them.
        node = max(node, arc)
        while remaining:
            shard = node_shards[node % len(node_shards)]
            range_size = min(remaining, capacities[shard] - loads[shard])
            if not range_size:
                node += 1
                continue
            home_shard = node_shards[arc % len(node_shards)]
            rank_to_slot = loads[shard] - num_assigned - 1
            ranges.append(
                (
                    num_assigned + range_size,
                    len(ranges),
                    shard,
                    home_shard,
                    rank_to_slot,
                )
            )
            loads[shard] += range_size
            num_assigned = num_assigned + range_size
            remaining = remaining - range_size
    last_ranks, *columns = np.array(ranges, np.int64).reshape(-1, 5).T
    return last_ranks, pa.table(
        columns, ["stretch", "shard", "home_shard", "rank_to_slot"]
    )


def _count_below(sorted_values: np.ndarray, value: Column) -> Column:
    """Count the elements of the ascending ``sorted_values`` that are less than ``value``."""

    @arrow_udf("bigint")
    def search(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(sorted_values, values.to_numpy()), pa.int64())

    return search(value)
