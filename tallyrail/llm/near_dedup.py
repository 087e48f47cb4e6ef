"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Index each representative by every (coordinate, value) of its signature. Two signatures that
   match on ``t`` of ``n`` coordinates share a posting list among the ``n - t + 1`` shortest of each,
   so only that prefix is kept (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
   Approximate String Searches", 2008). Most documents have no shared list left and are pruned here.
3. Group overlapping posting lists into candidate pools, so each text is shuffled about once rather
   than once per list. Partition each pool into bounded-size blocks. Tasks merge a block's posting
   lists, count collisions and verify edges against the full shingle sets.
4. In multi-block pools, compare members still outside the largest component with every other block.
   This recovers cross-block edges without an all-pairs comparison of a large duplicate cluster.

Pages that share a template collide without being near-duplicates. Before step 4, a linear-time
filter therefore prunes members if too many of their shingles occur in no other component of the
pool. Step 4 costs the number of members left outside the largest component times the pool size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyrail.llm.arrays import to_list_array, to_struct_array, run_offsets
from tallyrail.llm.minhash import TileMember, Similarity, find_spanning_edges
from tallyrail.llm.staging import hint_build_side, staged, exclude_documents
from tallyrail.llm.tasks import (
    map_batches,
    apply_text_udf,
    iter_chunk_slices,
    sanitized_text,
)
from tallyrail.plans.graphs import find_connected_components
from tallyrail.plans.groups import Groups, first_per_key, join_lookup
from tallyrail.sources.scratch import ScratchSpace

# Documents per block. Longer documents count once per thousand shingles.
BLOCK_SIZE = 1000
_SHINGLES_PER_DOCUMENT = 1000

# The pool members with the most collisions are replicated to all its blocks to connect them.
_ANCHORS = 4

# Members of a posting list up to this size are more similar to each other than to the rest of
# their pool.
_SHORT_LIST = 16

_LIST = ["coordinate", "value"]
_TILE = ["pool", "low", "high"]


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the lowest id in the connected component, and only that document is kept.
    Matching is case-insensitive for A-Z. ``block_size`` affects memory and speed, not the result.

    Null, empty or blank text has no shingles and matches nothing. Long texts are not truncated.
    Rows with the same id count as one document, using the text with the lowest hash. Rows with a
    null id are excluded. Empty input returns an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketch = apply_text_udf(
        spark,
        partial(_sketch, similarity),
        "n_shingles bigint, fingerprint binary, signature array<bigint>",
    )
    with ScratchSpace(spark):
        sketched = texts.select("doc_id", "text_hash", sketch.alias("sketch"))
        sketches = staged(sketched.select("doc_id", "text_hash", "sketch.*"))
        unique_docs = staged(
            first_per_key(sketches.drop("signature"), ["doc_id"], "text_hash")
        )
        non_empty = unique_docs.filter("n_shingles > 0")
        deduped = staged(first_per_key(non_empty, ["fingerprint"], "doc_id"))

        signatures = first_per_key(sketches, ["fingerprint"], "doc_id")
        minhashes = deduped.join(
            signatures.select("fingerprint", "signature"), "fingerprint"
        )
        members = _build_candidate_pools(
            _build_prefix_postings(minhashes, similarity)
        ).join(deduped, "doc_id")
        labels = _find_components(
            texts, staged(members.drop("fingerprint")), similarity, block_size
        )

        component_lookup = _with_component(deduped, labels).select(
            "fingerprint", "component"
        )
        component = coalesce("component", "doc_id")
        result = join_lookup(unique_docs, component_lookup, ["fingerprint"]).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == col("doc_id")).alias("kept"),
        )
        return staged(result, lasting=True)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving null-id rows and all columns."""
    return exclude_documents(
        docs, cluster_near_duplicates(docs, similarity).filter("NOT kept")
    )


def _sketch(similarity: Similarity, texts: pa.Array) -> pa.Array:
    shingle_sets = similarity.shingle_sets(texts)
    values = np.concatenate([similarity.signature(s) for s in shingle_sets])
    return to_struct_array(
        n_shingles=np.array([len(s) for s in shingle_sets], np.int64),
        fingerprint=pa.array(
            [xxh3_128_digest(s.tobytes()) for s in shingle_sets], pa.binary()
        ),
        signature=to_list_array(
            values, np.arange(len(shingle_sets) + 1) * similarity.coordinates
        ),
    )


def _build_prefix_postings(minhashes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's prefix postings in shared lists, with its total ``collisions``."""
    signatures = staged(minhashes.select("doc_id", "signature"))
    postings = signatures.select("doc_id", posexplode("signature").alias(*_LIST))
    with_lengths = Groups.of(postings, _LIST).with_totals(length=count("doc_id")).rows()
    doc_window = Window.partitionBy("doc_id")
    # Singleton lists sort first in every prefix, so each one shortens the remaining prefix.
    prefix_length = count("length").over(doc_window) - similarity.least_matches + 1
    rank = row_number().over(doc_window.orderBy("length", "coordinate"))
    ranked = with_lengths.filter("length > 1").select(
        "doc_id",
        *_LIST,
        (rank <= prefix_length).alias("in_prefix"),
        F.sum("length").over(doc_window).alias("collisions"),
    )
    return staged(ranked.filter("in_prefix").drop("in_prefix"))


def _build_candidate_pools(prefixes: DataFrame) -> DataFrame:
    """Group posting lists into candidate pools, returning one row per pool and member.

    Each list is assigned in full to the pool of the lowest id within two hops. A member's ``mate``
    is the lowest id in its short posting lists and determines its block.
    """
    heads = prefixes.groupBy(*_LIST).agg(
        F.min("doc_id").alias("head"), count("*").alias("size")
    )
    shared_postings = join_lookup(prefixes, heads.filter("size > 1"), _LIST, "inner")
    doc_window = Window.partitionBy("doc_id")
    neighbor_id = when(col("size") <= _SHORT_LIST, col("head")).otherwise(col("doc_id"))
    min_ids = {
        "head": F.min("head").over(doc_window),
        "mate": F.min(neighbor_id).over(doc_window),
    }
    shared_postings = staged(shared_postings.withColumns(min_ids).drop("size"))
    pools = shared_postings.groupBy(*_LIST).agg(F.min("head").alias("pool"))
    return (
        join_lookup(shared_postings, pools, _LIST, "inner")
        .groupBy("pool", "doc_id", "mate", "collisions")
        .agg(collect_list(col("coordinate").cast("smallint")).alias("prefix"))
    )


def _find_components(
    texts: DataFrame, members: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return each matched ``node`` and its ``component``, comparing within then across blocks."""
    block_counts = members.groupBy("pool").agg(_block_count(block_size).alias("blocks"))
    members = staged(join_lookup(members, block_counts, ["pool"]))
    edges = _confirm(texts, _blocks_with_anchors(members), similarity)
    labels = find_connected_components(edges)

    multi_block = members.filter("blocks > 1")
    if multi_block.isEmpty():
        return labels
    multi_component = _filter_multi_component_pools(
        _with_component(multi_block, labels)
    )
    if multi_component.isEmpty():
        return labels
    tiles = _build_cross_component_tiles(
        _filter_linkable_members(texts, multi_component, similarity), block_size
    )
    if tiles.isEmpty():
        return labels
    new_edges = _confirm(texts, tiles, similarity)
    return (
        labels
        if new_edges.isEmpty()
        else find_connected_components(edges.unionByName(new_edges))
    )


def _blocks_with_anchors(members: DataFrame) -> DataFrame:
    """Assign each member to a block and replicate each pool's anchors to all of its blocks."""
    anchor_window = Window.partitionBy("pool").orderBy(desc("collisions"), "doc_id")
    ranked = members.filter("blocks > 1").withColumn(
        "rank", row_number().over(anchor_window)
    )
    own_block = _assign_block("blocks")
    other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), own_block)
    anchors = (
        ranked.filter(col("rank") <= _ANCHORS)
        .drop("rank")
        .withColumn("seats", other_blocks)
    )
    assigned = members.withColumn("seats", array(own_block)).unionByName(anchors)
    tiles = transform("seats", lambda block: _tile_assignment(block, block))
    return staged(assigned.withColumns({"seats": tiles, "component": col("doc_id")}))


def _filter_multi_component_pools(members: DataFrame) -> DataFrame:
    """Return the members of pools that contain more than one component."""
    pools = members.groupBy("pool").agg(
        (F.min("component") < F.max("component")).alias("divided")
    )
    return staged(
        join_lookup(
            members, pools.filter("divided").select("pool"), ["pool"], "left_semi"
        )
    )


def _filter_linkable_members(
    texts: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the members that share enough shingles with other components to possibly match one.

    A match requires the intersection to cover at least the threshold fraction of each set. Shingles
    are pre-aggregated map-side, so template shingles are shuffled only once per chunk of text.
    """
    doc_components = staged(
        members.select("doc_id", "text_hash", "component").distinct()
    )
    labeled_texts = texts.join(hint_build_side(doc_components), ["doc_id", "text_hash"])
    partial_stats = map_batches(
        labeled_texts.select("doc_id", "component", sanitized_text().alias("text")),
        partial(_summarize_shingles, similarity),
        "shingle bigint, least bigint, greatest bigint, doc_id bigint",
    )
    stats = staged(partial_stats)
    flags = stats.groupBy("shingle").agg(
        (F.min("least") == F.max("greatest")).alias("is_own")
    )
    exclusive_shingles = join_lookup(
        stats.dropna(), flags.filter("is_own"), ["shingle"], "left_semi"
    )
    exclusive_counts = staged(exclusive_shingles.groupBy("doc_id").count())
    with_counts = members.join(exclusive_counts, "doc_id", "left").fillna(0, "count")
    size = col("n_shingles")
    return staged(
        with_counts.filter(similarity.is_met(size - col("count"), size)).drop("count")
    )


def _summarize_shingles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's min and max component per chunk, with its doc ids if they are equal."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            sets = similarity.shingle_sets(batch["text"][chunk])
            shingles, sizes = np.concatenate(sets).view(np.int64), list(map(len, sets))
            order = np.argsort(shingles)
            ids, labels = (
                np.repeat(batch[name][chunk].to_numpy(), sizes)[order]
                for name in ("doc_id", "component")
            )
            offsets = run_offsets(shingles[order])
            min_labels, max_labels = (
                np.repeat(ufunc.reduceat(labels, offsets[:-1]), np.diff(offsets))
                for ufunc in (np.minimum, np.maximum)
            )
            keep_mask = min_labels == max_labels
            doc_ids = pa.array(ids, mask=~keep_mask)
            keep_mask[offsets[:-1]] = True
            columns = {
                "shingle": shingles[order],
                "least": min_labels,
                "greatest": max_labels,
            }
            yield pa.record_batch(columns | {"doc_id": doc_ids}).filter(keep_mask)


def _build_cross_component_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Pair each outer block with every block in its pool, including itself.

    Outer blocks hold the members outside the pool's largest component.
    """
    counts = members.groupBy("pool", "component").count()
    largest = max_by("component", struct("count", "component")).alias("largest")
    members = join_lookup(
        members, staged(counts.groupBy("pool").agg(largest)), ["pool"]
    )
    is_outer = col("component") != col("largest")
    n_outer = col("outer_blocks")
    outer_by_pool = members.filter(is_outer).groupBy("pool")
    block_counts = staged(
        outer_by_pool.agg(_block_count(block_size).alias("outer_blocks"))
    )

    own_block = when(is_outer, _assign_block(n_outer)).otherwise(
        n_outer + _assign_block("blocks")
    )
    paired_blocks = sequence(
        lit(0), n_outer + when(is_outer, col("blocks")).otherwise(0) - 1
    )
    tiles = transform(paired_blocks, lambda block: _tile_assignment(own_block, block))
    return staged(
        join_lookup(members, block_counts, ["pool"], "inner").withColumn("seats", tiles)
    )


def _confirm(texts: DataFrame, seated: DataFrame, similarity: Similarity) -> DataFrame:
    """Shuffle texts to their tiles and return verified edges as ``node`` and lower-id ``hub``."""
    seated = seated.select(
        "doc_id", "text_hash", "pool", "component", "prefix", "seats"
    )
    n_values = (
        seated.agg(F.sum(4 + F.size("prefix") / 4 + 3 * F.size("seats"))).first()[0]
        or 0
    )
    tiles = (
        texts.join(hint_build_side(seated, n_values), ["doc_id", "text_hash"])
        .select(
            "pool",
            inline("seats"),
            "doc_id",
            "component",
            "prefix",
            sanitized_text().alias("text"),
        )
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE, "block", "doc_id")
    )
    return staged(
        map_batches(
            tiles, partial(_find_tile_edges, similarity), "node bigint, hub bigint"
        )
    )


def _find_tile_edges(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_tile_members() -> Iterator[tuple[tuple, TileMember]]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                sets = similarity.shingle_sets(batch["text"][chunk])
                for row, shingles in zip(
                    batch[chunk].drop_columns("text").to_pylist(), sets
                ):
                    yield tuple(map(row.pop, _TILE)), TileMember(
                        **row, shingles=shingles
                    )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, rows in groupby(iter_tile_members(), itemgetter(0)):
            tile = {member.doc_id: member for _, member in rows}
            yield from find_spanning_edges(list(tile.values()), similarity)

    for pairs in map(np.array, batched(iter_edges(), 10_000)):
        yield pa.record_batch({"node": pairs.max(axis=1), "hub": pairs.min(axis=1)})


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _block_count(block_size: int) -> Column:
    weight = F.sum(greatest("n_shingles", lit(_SHINGLES_PER_DOCUMENT)))
    return ceil(weight / (block_size * _SHINGLES_PER_DOCUMENT))


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("mate"), n_blocks)


def _tile_assignment(own_block: Column, paired_block: Column) -> Column:
    low = least(own_block, paired_block)
    high = greatest(own_block, paired_block)
    return struct(low.alias("low"), high.alias("high"), own_block.alias("block"))
