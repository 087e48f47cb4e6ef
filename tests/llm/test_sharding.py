"""Test shard assignment against a row-by-row consistent hashing reference."""

from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from tallyrail.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_tuples


def reference_shard_assignments(ring: HashRing, hashes: list[int]) -> list[tuple]:
    positions, node_shards = (array.tolist() for array in ring.nodes)
    capacities = ring.capacities(len(hashes))
    loads = Counter()
    assignments = []
    for key_hash in sorted(hashes):
        start = bisect_left(positions, key_hash)
        probe_order = node_shards[start:] + node_shards[:start]
        shard = next(shard for shard in probe_order if loads[shard] < capacities[shard])
        assignments.append((key_hash, shard, loads[shard], probe_order[0]))
        loads[shard] += 1
    return sorted(assignments)


@pytest.mark.parametrize(
    "ring", [HashRing(24), HashRing(5, 2, slack=0.1), HashRing(1), HashRing(900, 1)]
)
def test_assigns_rows_to_next_shard_on_ring_with_capacity(spark, ring):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        *[(n, "same") for n in range(20, 400)],
    ]
    rows += [(7, "one hot key")] * 200 + [(None, "no key")] * 3
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "row", "position", "rank", "shard"
    )
    assigned_df = assign_shards(docs, ring)
    assert assigned_df.columns == [*docs.columns, "slot", "home_shard"]
    actual = collect_tuples(
        assigned_df.select(xxhash64("doc_id"), "shard", "slot", "home_shard")
    )
    assert len(actual) == len(rows)
    assert actual == reference_shard_assignments(ring, [row[0] for row in actual])
    loads = Counter(row[1] for row in actual)
    assert max(loads.values()) < len(rows) / ring.shards * (1 + ring.slack) + 1


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_by_key(assign_shards(docs, HashRing(n)), "doc_id", "shard")
        for n in (24, 25)
    )
    assert set(Counter(before.values()).values()) == {833, 834}
    assert sum(before[key] != after[key] for key in before) < 0.12 * len(before)


def test_written_files_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), HashRing(3)),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_assign_shards_handles_empty_input(spark):
    assert (
        collect_tuples(assign_shards(make_documents_df(spark, []), HashRing(24))) == []
    )
