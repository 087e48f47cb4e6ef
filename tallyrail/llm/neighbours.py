"""Approximate nearest neighbours by inner product, using greedy search on an NN-descent graph.

Based on Dong, Charikar and Li, "Efficient k-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011). Each iteration compares every node's neighbours pairwise and updates
their neighbour lists with any closer matches. A search keeps a beam of the best nodes per query and
follows their edges until the results stop improving.

Vectors are partitioned into blocks of bounded size, each with its own graph. Iterations and
traversals therefore need no shuffle, and build cost is linear in the number of vectors. Every query
is sent to every block and the candidates are ranked globally, so a search costs one traversal per
query and block. Nothing is broadcast or collected: a task holds one block and a bounded query batch.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    stddev_pop,
    xxhash64,
)

from tallyrail.llm import neighbour_lists
from tallyrail.llm.staging import staged
from tallyrail.llm.tasks import ship_library
from tallyrail.plans.groups import first_per_key, join_lookup, with_row_number
from tallyrail.sources.scratch import ScratchSpace

BEAM = 96
PROBES = 500

# Above this many queries, each block is replicated across several tasks.
ASKS_PER_TASK = 8192

# An index that fits in one block is still split for parallelism, unless the blocks would be tiny.
_LEAST_BLOCKS = 4
_TINY_BLOCK = 1024

# Relative tolerance for inner products, whose rounding depends on summation order.
_ROUNDING = 1e-12


class UnsettledGraphWarning(UserWarning):
    """NN-descent reached its iteration limit before the neighbour lists converged."""


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings for building a graph with ``degree`` neighbours per node.

    Iteration stops when the fraction of changed edges falls below ``settled_share``, or with an
    ``UnsettledGraphWarning`` after ``most_rounds``. ``block_values`` is the approximate limit on
    the number of values in a block's vectors, neighbour lists and candidate sets.
    """

    degree: int = 32
    settled_share: float = 0.1
    most_rounds: int = 20
    block_values: int = 1 << 23

    def __post_init__(self):
        if min(self.degree, self.most_rounds, self.block_values) < 1:
            raise ValueError("degree, most_rounds and block_values must be positive")


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index. Duplicate vectors share a node so they cannot dominate a neighbour list.

    ``nodes`` has ``node`` (consecutive from 0), ``block``, ``fingerprint``, ``vector`` and ``links``.
    Links stay within their block. ``members`` maps each ``vec_id`` to its ``node``.
    """

    nodes: DataFrame
    members: DataFrame

    def embeddings(self) -> DataFrame:
        """Return the indexed rows as ``vec_id`` and ``embedding``."""
        vectors = self.nodes.select("node", col("vector").alias("embedding"))
        return join_lookup(self.members, vectors, ["node"]).select(
            "vec_id", "embedding"
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder."""
        self.nodes.write.parquet(f"{folder}/nodes")
        self.members.write.parquet(f"{folder}/members")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NeighbourGraph:
        """Read a saved index."""
        return cls(
            spark.read.parquet(f"{folder}/nodes"),
            spark.read.parquet(f"{folder}/members"),
        )


def build_graph(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Build an index from the ``vec_id`` and ``embedding`` columns.

    A row is dropped if its id is null, or its vector is null, empty, zero, or has a null or
    non-finite component. Shorter vectors are treated as zero-padded. Rows are deduplicated by id,
    keeping the vector with the smallest hash. Other columns are ignored. Empty input produces an
    empty index.
    """
    spark = embeddings.sparkSession
    ship_library(spark)
    with ScratchSpace(spark):
        valid_vectors = staged(_filter_valid_vectors(embeddings))
        unique_vectors = staged(first_per_key(valid_vectors, ["fingerprint"], "vec_id"))
        num_nodes, dimensions = unique_vectors.agg(
            F.count("*"), F.max(size("vector"))
        ).first()
        required_blocks = (
            num_nodes * ((dimensions or 0) + 4 * config.degree) // config.block_values
            + 1
        )
        num_blocks = max(
            min(required_blocks, num_nodes),
            min(_LEAST_BLOCKS, num_nodes // _TINY_BLOCK),
            1,
        )
        # Number nodes by their smallest vec_id, so that id breaks all ties.
        numbered = with_row_number(unique_vectors, "place", "vec_id")
        nodes = staged(
            numbered.select((col("place") - 1).alias("node"), "fingerprint", "vector")
        )

        linked_nodes = _build_block_graphs(nodes, num_blocks, config)
        ids = valid_vectors.select("vec_id", "fingerprint")
        members = join_lookup(ids, nodes.select("fingerprint", "node"), ["fingerprint"])
        return NeighbourGraph(
            linked_nodes, staged(members.drop("fingerprint"), lasting=True)
        )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = BEAM,
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Queries follow the schema and validation rules of ``build_graph``. The score is the inner product
    in double precision, with ties broken by the smaller id. If there are fewer than ``k`` candidates,
    all are returned. A wider ``beam`` improves recall. In each block, the search starts from entry
    points spread across the block, plus the node matching the query vector if present.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    beam_width = max(beam, k + 1)
    ship_library(spark)
    with ScratchSpace(spark):
        hits = _search_blocks(
            graph.nodes, staged(_filter_valid_vectors(queries)), beam_width, k + 1
        )
        top_hits = staged(
            _top_n_per_key(hits, k + 1, "query_id", desc("score"), col("node")).drop(
                "rank"
            )
        )
        # Among duplicate vectors, only the smallest ids can reach the top k.
        top_members = _top_n_per_key(graph.members, k + 1, "node", col("vec_id")).drop(
            "rank"
        )
        ids_by_node = top_members.groupBy("node").agg(
            collect_list("vec_id").alias("ids")
        )
        candidates = join_lookup(top_hits, ids_by_node, ["node"], "inner").withColumn(
            "vec_id", explode("ids")
        )
        if exclude_self:
            candidates = candidates.filter("vec_id <> query_id")
        nearest = _top_n_per_key(
            candidates, k, "query_id", desc("score"), col("vec_id")
        )
        return staged(
            nearest.select("query_id", "rank", "vec_id", "score"), lasting=True
        )


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.9,
    beam: int = BEAM,
    probes: int = PROBES,
) -> DataFrame:
    """Run ``search``, doubling the beam width until ``min_recall`` is reached.

    Recall at a fixed beam width drops as the index grows. The width is therefore tuned against
    brute force on a hash-based sample of ``probes`` queries, whose mean recall must clear the target
    by three standard errors. The sample only determines the width: all queries are then run against
    the graph once.

    Each row also includes the ``beam`` used and the sample's mean recall as ``measured_recall``.
    """
    if not 0 <= min_recall <= 1 or probes < 1:
        raise ValueError("least_recall must be in [0, 1] and probes positive")
    recall = col("n_found") / col("n_true")
    beam = max(beam, k + 1)
    lower_bound_expr = avg(recall) - 3 * stddev_pop(recall) / sqrt(F.count("*"))
    with ScratchSpace(queries.sparkSession):
        sample = (
            _filter_valid_vectors(queries).orderBy(xxhash64("vec_id")).limit(probes)
        )
        sample = staged(sample.select("vec_id", col("vector").alias("embedding")))
        while True:
            results = search(graph, sample, k, beam)
            recall_counts = measure_recall(graph.embeddings(), sample, results, k)
            mean_recall, lower_bound = recall_counts.agg(
                avg(recall), lower_bound_expr
            ).first()
            # Once the beam covers every node, the search is exhaustive.
            if (
                lower_bound is None
                or lower_bound >= min_recall
                or beam >= graph.nodes.count()
            ):
                metrics = {
                    "beam": lit(beam),
                    "measured_recall": lit(mean_recall).cast("double"),
                }
                return search(graph, queries, k, beam).withColumns(metrics)
            beam *= 2


def measure_recall(
    embeddings: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Compare ``search`` results with brute force, returning ``query_id``, ``n_true`` and ``n_found``.

    ``n_true`` is ``k``, or the number of candidates if there are fewer. ``n_found`` is the number of
    true neighbours the search returned, including ties with the last one. Queries and vectors are
    compared in blocks of about ``block_values`` components, so memory is bounded, but every pair is
    scored: use few queries with a large index.

    Embeddings and queries are validated as in ``build_graph``. Queries with no candidates are omitted.
    """
    if min(k, block_values) < 1:
        raise ValueError("k and block_values must be positive")

    def score_block(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        return neighbour_lists.exact_top_k_scores(k, exclude_self, query_batch, block)

    def count_blocks(rows: DataFrame) -> int:
        return (rows.agg(F.sum(size("vector"))).first()[0] or 0) // block_values + 1

    ship_library(queries.sparkSession)
    with ScratchSpace(queries.sparkSession):
        query_vectors = staged(_filter_valid_vectors(queries).drop("fingerprint"))
        vectors = staged(_filter_valid_vectors(embeddings).drop("fingerprint"))
        num_groups = count_blocks(query_vectors)
        num_blocks = count_blocks(vectors)
        query_vectors = query_vectors.withColumn(
            "group", _hash_bucket("vec_id", num_groups)
        )
        vectors = vectors.withColumn("block", _hash_bucket("vec_id", num_blocks))
        scores = (
            query_vectors.withColumn("block", _explode_range(num_blocks))
            .groupBy("group", "block")
            .cogroup(
                vectors.withColumn("group", _explode_range(num_groups)).groupBy(
                    "group", "block"
                )
            )
            .applyInArrow(score_block, "query_id bigint, score double")
        )
        nearest = _top_n_per_key(scores, k, "query_id", desc("score")).groupBy(
            "query_id"
        )
        ground_truth = nearest.agg(
            F.count("*").alias("n_true"), F.min("score").alias("last_score")
        )
        is_true_neighbour = col("score") >= col("last_score") - _ROUNDING * F.abs(
            "last_score"
        )
        top_results = results.filter(col("rank") <= k).select("query_id", "score")
        counts = (
            ground_truth.join(top_results, "query_id", "left")
            .groupBy("query_id", "n_true")
            .agg(count_if(is_true_neighbour).alias("n_found"))
        )
        return staged(counts, lasting=True)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_float32 = rows.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_zero = forall("vector", lambda value: value == 0)
    fingerprint = concat_ws("/", xxhash64("vector"), xxhash64(lit(1), "vector"))
    valid_vectors = (
        rows.select(col("vec_id").cast("bigint"), vector.alias("vector"))
        .filter(col("vec_id").isNotNull() & is_finite & ~is_zero)
        .withColumn("fingerprint", fingerprint)
    )
    return first_per_key(valid_vectors, ["vec_id"], "fingerprint")


def _build_block_graphs(
    nodes: DataFrame, num_blocks: int, config: NNDescentConfig
) -> DataFrame:
    """Run NN-descent per block, adding ``block`` and ``links``. The result outlives the scratch space."""
    settings = config.degree, config.settled_share, config.most_rounds

    def build_block_graph(block: pa.Table) -> pa.Table:
        return neighbour_lists.run_nn_descent(*settings, block)

    vector_type = nodes.schema["vector"].dataType.simpleString()
    schema = f"node bigint, fingerprint string, vector {vector_type}, block int, links array<bigint>"
    grouped_nodes = _group_one_per_partition(
        nodes, "block", col("node") % num_blocks, num_blocks
    )
    linked_nodes = staged(
        grouped_nodes.applyInArrow(build_block_graph, f"{schema}, changed double"),
        lasting=True,
    )
    (max_change_rate,) = linked_nodes.agg(F.max("changed")).first()
    if max_change_rate is not None and max_change_rate > config.settled_share:
        message = f"{max_change_rate:.0%} of a block's edges changed in round {config.most_rounds}"
        warnings.warn(
            f"{message}; raise most_rounds", UnsettledGraphWarning, stacklevel=3
        )
    return linked_nodes.drop("changed")


def _search_blocks(
    nodes: DataFrame, queries: DataFrame, beam_width: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` hits per block as ``query_id``, ``node`` and ``score``."""
    schema = "query_id bigint, node bigint, score double"

    def search_batch(batch: pa.Table, block: pa.Table) -> pa.Table:
        return (
            neighbour_lists.search_block(beam_width, k, batch, block)
            if len(batch)
            else pa.table({})
        )

    (num_blocks,) = nodes.agg(F.max("block") + 1).first()
    if num_blocks is None:
        return nodes.sparkSession.createDataFrame([], schema).limit(0)
    num_groups = queries.count() // ASKS_PER_TASK + 1
    query_batches = queries.withColumn("group", _hash_bucket("vec_id", num_groups))
    query_batches, block_replicas = (
        _group_one_per_partition(
            rows,
            "tile",
            col("group") * num_blocks + col("block"),
            num_groups * num_blocks,
        )
        for rows in (
            query_batches.withColumn("block", _explode_range(num_blocks)),
            nodes.withColumn("group", _explode_range(num_groups)),
        )
    )
    return query_batches.cogroup(block_replicas).applyInArrow(search_batch, schema)


def _group_one_per_partition(
    rows: DataFrame, name: str, partition_id: Column, count: int
) -> GroupedData:
    """Group by ``partition_id``, which must be below ``count``, with one partition per group.

    Spark would otherwise coalesce groups that are small in bytes but expensive to process.
    """
    keyed_rows = rows.withColumn(name, partition_id.cast("int"))
    return keyed_rows.repartitionById(count, col(name)).groupBy(name)


def _hash_bucket(key_col: str, groups: int) -> Column:
    return pmod(xxhash64(key_col), lit(groups))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))


def _top_n_per_key(rows: DataFrame, count: int, key: str, *order: Column) -> DataFrame:
    """Return the top ``count`` rows per key with their ``rank``. Tasks apply the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)
