"""Pack documents into full training sequences with balanced compute cost.

Attention is restricted to each document piece, so a piece of ``n`` tokens costs ``n`` for the
linear layers plus a multiple of ``n * n``. Documents are tokenized map-side, split at the sequence
length, and hash-partitioned into pools of bounded size in a single shuffle. Each pool allocates the
minimum number of sequences. Pieces are assigned, longest first, to the lowest-cost sequence with
enough capacity. A piece that fits in none is split to fill the largest remaining gap and its
remainder is requeued, so each pool needs less than one sequence of padding.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tallyrail.llm.arrays import lengths_to_offsets, positions_in_segments
from tallyrail.llm.staging import hint_build_side, staged
from tallyrail.llm.tasks import (
    CHUNK_BYTES,
    map_batches,
    iter_chunk_slices,
    sanitized_text,
)
from tallyrail.llm.tokens import Encoder
from tallyrail.plans.groups import Groups, first_per_key
from tallyrail.plans.scans import running_sum

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, cost double, ids binary, pieces array<struct<"
    "doc_id: bigint, copy: bigint, start: bigint, length: bigint, doc_tokens: bigint, "
    "offset: bigint>>"
)

_PIECE_FIELDS = ("doc_id", "copy", "start", "length", "doc_tokens", "offset")
_ID_BYTES = 4
_ROW_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``length`` tokens, appending ``end_id`` to each document.

    ``break_even`` is the piece length at which attention costs as much as the linear layers, about
    six times the model's hidden size. Each pool holds about ``pool_bytes`` of text.
    """

    end_id: int
    length: int = 2048
    break_even: int = 6144
    pool_bytes: int = 4 << 20

    def __post_init__(self):
        if self.end_id < 0 or min(self.length, self.break_even, self.pool_bytes) < 1:
            raise ValueError(
                "end_id must not be negative, and all sizes must be positive"
            )

    def cost(self, num_tokens: int) -> float:
        """Estimate the cost of training on one piece."""
        return num_tokens + num_tokens * num_tokens / self.break_even


class Placement(NamedTuple):
    """A slice of ``length`` tokens from an item, starting at token offset ``skip``."""

    item: int
    skip: int
    length: int


def pack(docs: DataFrame, tokenizer_file: str, packing: PackingConfig) -> DataFrame:
    """Pack documents into sequences, returning one ``SEQUENCE_SCHEMA`` row per sequence.

    Every token belongs to exactly one piece. ``ids`` holds the token ids as little-endian uint32
    values, without padding. Sequence ids are unique but not consecutive. The result does not depend
    on how the input is partitioned.

    A null or empty text yields only the end id, and a long text spans as many sequences as needed.
    Ties in length are broken by id, copy and start. Rows with duplicate ids are all packed, and
    ``copy`` numbers them from 0. Rows with a null id are packed with that null id. Empty input
    produces no sequences. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_file)
    id_type = np.promote_types(encoder.id_type, np.min_scalar_type(packing.end_id))
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    texts = texts.withColumn(
        "version", struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    size_aggs = count("*").alias("copies"), F.sum(octet_length("text") + 1).alias(
        "size"
    )
    versions = staged(texts.groupBy("version").agg(*size_aggs), lasting=True)
    num_pools = (versions.agg(F.sum("size")).first()[0] or 0) // packing.pool_bytes + 1

    def pack_group(key: tuple, items: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_pack_pool(key[0].as_py(), items, packing, id_type)]
        )

    items = map_batches(
        _with_copy_ranges(texts, versions),
        partial(
            _tokenize_and_split, spark.sparkContext.broadcast(encoder), packing, id_type
        ),
        "doc_id bigint, first bigint, last bigint, start bigint, doc_tokens bigint, ids binary",
    )
    copies = items.withColumn("copy", explode(sequence("first", "last"))).drop(
        "first", "last"
    )
    pool_id = pmod(xxhash64("doc_id", "copy", "start"), lit(num_pools))
    return (
        copies.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_group, SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its fields, its ``sequence_id`` and its slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    piece_tokens = substring(
        "ids", col("offset") * _ID_BYTES + 1, col("length") * _ID_BYTES
    )
    return pieces.withColumn("ids", piece_tokens)


def assign_to_sequences(
    lengths: Sequence[int], packing: PackingConfig
) -> list[list[Placement]]:
    """Bin-pack items of the given lengths into the fewest sequences, splitting items as needed."""
    sequences = [[] for _ in range(-(-sum(lengths) // packing.length))]
    item_heap = [(-length, item_index, 0) for item_index, length in enumerate(lengths)]
    heapq.heapify(item_heap)
    # Item lengths never increase, so a sequence stays eligible until it is assigned an item.
    eligible_by_cost = []
    waiting_by_capacity = [
        (-packing.length, 0.0, seq_index) for seq_index in range(len(sequences))
    ]
    while item_heap:
        length, item_index, offset = heapq.heappop(item_heap)
        length = -length
        while waiting_by_capacity and -waiting_by_capacity[0][0] >= length:
            neg_capacity, cost, seq_index = heapq.heappop(waiting_by_capacity)
            heapq.heappush(eligible_by_cost, (cost, seq_index, neg_capacity))
        if eligible_by_cost:
            cost, seq_index, neg_capacity = heapq.heappop(eligible_by_cost)
        else:
            neg_capacity, cost, seq_index = heapq.heappop(waiting_by_capacity)
        piece_length = min(length, -neg_capacity)
        sequences[seq_index].append(Placement(item_index, offset, piece_length))
        heapq.heappush(
            waiting_by_capacity,
            (neg_capacity + piece_length, cost + packing.cost(piece_length), seq_index),
        )
        if piece_length < length:
            heapq.heappush(
                item_heap, (piece_length - length, item_index, offset + piece_length)
            )
    return sequences


def _with_copy_ranges(texts: DataFrame, versions: DataFrame) -> DataFrame:
    """Deduplicate texts per id, adding the ``first`` and ``last`` copy number each row represents.

    Only texts with duplicate ids are shuffled. Very large copy ranges are split into several rows.
    """
    flattened = versions.select("version", "version.*", "copies")
    with_totals = (
        Groups.of(flattened, ["doc_id"])
        .ordered_by("text_hash")
        .with_totals(rows=F.sum("copies"))
    )
    numbered = (
        with_totals.with_scans(end=running_sum("copies")).rows().filter("rows > 1")
    )
    duplicates = staged(numbered.select("version", "copies", "end"), lasting=True)
    single_copy_exprs = ["doc_id", "text", "0L AS first", "0L AS last"]
    if duplicates.isEmpty():
        return texts.selectExpr(*single_copy_exprs)

    duplicates = hint_build_side(duplicates)
    end = col("end")
    copies_per_row = floor(CHUNK_BYTES / (octet_length("text") + _ROW_BYTES)) + 1
    first = explode(sequence(end - col("copies"), end - 1, copies_per_row))
    last = least(col("first") + copies_per_row, end) - 1
    copy_ranges = (
        first_per_key(texts.join(duplicates, "version"), ["version"], "end")
        .withColumn("first", first)
        .select("doc_id", "text", "first", last.alias("last"))
    )
    is_partial_range = col("last") - col("first") + 1 < copies_per_row
    full_ranges = copy_ranges.filter(~is_partial_range).repartition("doc_id", "first")
    unique_docs = texts.join(duplicates, "version", "left_anti").selectExpr(
        *single_copy_exprs
    )
    return unique_docs.union(copy_ranges.filter(is_partial_range)).union(full_ranges)


def _tokenize_and_split(
    encoder: Broadcast[Encoder],
    packing: PackingConfig,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each text and split it into items no longer than the sequence length."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            encoded = encoder.value.encode(batch["text"][chunk])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = encoded.flatten().to_numpy().astype(id_type, copy=False)
            ids = np.insert(ids, np.cumsum(token_counts), packing.end_id)
            item_counts = token_counts // packing.length + 1
            doc_indices = np.repeat(np.arange(len(token_counts)), item_counts)
            starts = (
                positions_in_segments(lengths_to_offsets(item_counts)) * packing.length
            )
            byte_offsets = (
                np.append(
                    lengths_to_offsets(token_counts + 1)[doc_indices] + starts, len(ids)
                )
                * ids.itemsize
            )
            buffers = [
                None,
                pa.py_buffer(byte_offsets.astype(np.int32)),
                pa.py_buffer(ids),
            ]
            doc_columns = {
                name: batch[name][chunk].take(doc_indices)
                for name in ("doc_id", "first", "last")
            }
            yield pa.record_batch(
                {
                    **doc_columns,
                    "start": starts,
                    "doc_tokens": token_counts[doc_indices] + 1,
                    "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
                }
            )


def _pack_pool(
    pool_id: int, table: pa.Table, packing: PackingConfig, id_type: np.dtype
) -> pa.RecordBatch:
    items = table.sort_by(
        [(name, "ascending") for name in ("doc_id", "copy", "start")]
    ).to_pylist()
    for item in items:
        item["ids"] = np.frombuffer(item["ids"], id_type)
    sequences = assign_to_sequences([len(item["ids"]) for item in items], packing)
    return _build_sequence_batch(pool_id << 32, sequences, items, packing)


def _build_sequence_batch(
    first_id: int,
    sequences: list[list[Placement]],
    items: list[dict],
    packing: PackingConfig,
) -> pa.RecordBatch:
    token_counts = []
    costs = []
    token_buffers = []
    piece_lists = []
    for placements in sequences:
        token_slices, pieces, offset = [], [], 0
        for item_index, item_offset, length in placements:
            item = items[item_index]
            token_slices.append(item["ids"][item_offset : item_offset + length])
            source_fields = item["doc_id"], item["copy"], item["start"] + item_offset
            pieces.append((*source_fields, length, item["doc_tokens"], offset))
            offset += length
        token_counts.append(offset)
        costs.append(sum(packing.cost(placement.length) for placement in placements))
        token_buffers.append(np.concatenate(token_slices).astype("<u4").tobytes())
        piece_lists.append(pieces)
    piece_type = pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "n_tokens": token_counts,
            "cost": costs,
            "ids": token_buffers,
            "pieces": pa.array(piece_lists, pa.list_(piece_type)),
        }
    )
