"""Bulk key lookups and sums against a table that is too large to broadcast.

A join would shuffle one row per key occurrence. Instead, each chunk of rows (``portion``) requests
each distinct key once, so frequent keys cause no skew. The table is bucketed by key range
(``bundle``), and each chunk exchanges one request row and one response row per bucket it needs.

Responses are pre-aggregated by *slot*. A key that occurs once in a chunk uses its row's slot.
A repeated key gets a dedicated slot, shared by all rows that reference it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyrail.llm.arrays import (
    lengths_to_offsets,
    pack_segments,
    run_offsets,
    unpack_segments,
)
from tallyrail.llm.tasks import Batches, map_batches
from tallyrail.plans.hot_keys import get_shuffle_partitions

# Lists are serialized with ``pack_segments``: keys as uint64, slots as int32 and sums as float64.
REQUEST_SCHEMA = "wanted binary, slots binary, slot int, shared binary"

# A task loads one bucket at a time. These are the target counts of stored and requested keys per bucket.
_KEYS_PER_BUNDLE = 250_000
_USES_PER_BUNDLE = 8_000_000


def build_lookup_requests(
    keys: np.ndarray, row_indices: np.ndarray, rows: int
) -> dict[str, pa.Array]:
    """Build the ``REQUEST_SCHEMA`` columns for a chunk of ``rows`` rows that reference ``keys``.

    A row's ``slot`` is its index in the chunk; ``row_indices`` gives it for each key occurrence. The first row
    holds the chunk's ``wanted`` keys and their ``slots``. Each row lists a ``shared`` slot per repeated-key occurrence.
    """
    unique_keys, inverse, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    slots = np.empty(len(unique_keys), np.int32)
    slots[inverse] = row_indices
    slots[is_shared] = rows + np.arange(is_shared.sum())
    shared_indices = np.flatnonzero(is_shared[inverse])
    shared_indices = shared_indices[
        np.argsort(row_indices[shared_indices], kind="stable")
    ]
    shared_offsets = lengths_to_offsets(
        np.bincount(row_indices[shared_indices], minlength=rows)
    )
    request_offsets = np.append(0, np.full(rows, len(unique_keys)))
    return {
        "wanted": pack_segments(unique_keys, request_offsets),
        "slots": pack_segments(slots, request_offsets),
        "slot": pa.array(np.arange(rows, dtype=np.int32)),
        "shared": pack_segments(slots[inverse[shared_indices]], shared_offsets),
    }


@dataclass(frozen=True)
class BucketedTable:
    """A lookup table with a unique hashed ``key`` and non-null numeric columns, partitioned by bucket."""

    table: DataFrame
    bundles: int

    def sums(self, rows: DataFrame) -> DataFrame:
        """For each ``row``, sum every value column over the keys it references, as a double.

        ``rows`` must be staged and have the columns from ``build_lookup_requests``. Its ``row`` ids
        must be unique, and consecutive within a chunk. Keys missing from the table contribute 0.
        """
        value_columns = self.table.drop("bundle", "key").columns
        rows = rows.withColumn("portion", col("row") - col("slot"))
        requests = map_batches(
            rows.where("slot = 0").select("portion", "wanted", "slots"),
            partial(_route_requests, self.bundles),
            "portion bigint, bundle int, keys binary, slots binary",
        )
        packed_schema = ", ".join(f"{name} binary" for name in value_columns)
        responses = (
            requests.groupBy("bundle")
            .cogroup(self.table.groupBy("bundle"))
            .applyInArrow(
                _lookup_bucket, f"portion bigint, slots binary, {packed_schema}"
            )
        )
        sums_schema = ", ".join(f"{name} double" for name in value_columns)
        return (
            rows.select("portion", "row", "slot", "shared")
            .groupBy("portion")
            .cogroup(responses.groupBy("portion"))
            .applyInArrow(_merge_lookup_results, f"row bigint, {sums_schema}")
        )


@contextmanager
def bundled(table: DataFrame, most_uses: int) -> Iterator[BucketedTable]:
    """Bucket and persist a staged table so it is shuffled only once for all sums in the block.

    ``most_uses`` estimates the maximum key occurrences per ``sums`` call. It only affects memory use.
    """
    min_buckets = get_shuffle_partitions(table.sparkSession)
    num_buckets = max(
        table.count() // _KEYS_PER_BUNDLE, most_uses // _USES_PER_BUNDLE, min_buckets
    )
    bucketed = (
        table.withColumn("bundle", expr(f"int(((key >>> 32) * {num_buckets}) >>> 32)"))
        .repartition(num_buckets, "bundle")
        .sortWithinPartitions("bundle")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Spark only knows the partitioning of a cached table once it is materialized.
        bucketed.count()
        yield BucketedTable(bucketed, num_buckets)
    finally:
        bucketed.unpersist()


def _route_requests(bundles: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk_id, packed_keys, slots in zip(*batch.columns):
            keys = np.frombuffer(packed_keys.as_py(), np.uint64)
            slots = np.frombuffer(slots.as_py(), np.int32)
            bucket_ids = ((keys >> 32) * bundles >> 32).view(np.int64)
            order = np.argsort(bucket_ids << 32 | slots)
            offsets = run_offsets(bucket_ids[order])
            yield pa.record_batch(
                {
                    "portion": pa.repeat(chunk_id, len(offsets) - 1),
                    "bundle": bucket_ids[order[offsets[:-1]]].astype(np.int32),
                    "keys": pack_segments(keys[order], offsets),
                    "slots": pack_segments(slots[order], offsets),
                }
            )


def _lookup_bucket(asked: pa.Table, stored: pa.Table) -> pa.Table:
    """Look up the requested keys in one bucket and return each chunk's partial sums by slot."""
    keys, _ = unpack_segments(asked["keys"], np.int64)
    slots, request_indices = _unpack_slots(asked["slots"])
    run_starts = run_offsets(request_indices << 32 | slots)[:-1]
    offsets = lengths_to_offsets(
        np.bincount(request_indices[run_starts], minlength=len(asked))
    )
    responses = {
        "portion": asked["portion"],
        "slots": pack_segments(slots[run_starts], offsets),
    }
    match_indices = pd.Index(stored["key"].to_numpy()).get_indexer(keys)
    for name in stored.drop_columns(["bundle", "key"]).column_names:
        # Missing keys have index -1, which selects the appended zero.
        values = np.append(stored[name].to_numpy(), 0.0).take(match_indices)
        responses[name] = pack_segments(np.add.reduceat(values, run_starts), offsets)
    return pa.table(responses)


def _merge_lookup_results(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """For each row in a chunk, combine the partial sums of its own slot and its shared slots."""
    row_slots = rows["slot"].to_numpy()
    sums = {"row": rows["row"]}
    shared_slots, row_indices = _unpack_slots(rows["shared"])
    slots, _ = unpack_segments(answers["slots"], np.int32)
    for name in answers.drop_columns(["portion", "slots"]).column_names:
        values, _ = unpack_segments(answers[name], np.float64)
        slot_sums = np.bincount(slots, values, len(rows)).astype(np.float64)
        sums[name] = slot_sums[row_slots] + np.bincount(
            row_indices, slot_sums[shared_slots], len(rows)
        )
    return pa.table(sums)


def _unpack_slots(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened slots of a packed column and the row index of each slot."""
    slots, offsets = unpack_segments(column, np.int32)
    return slots, np.repeat(np.arange(len(column)), np.diff(offsets))
