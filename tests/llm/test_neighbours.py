"""Test graph-based nearest neighbour search against brute-force inner product search."""

import math
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from tallyrail.llm import neighbours
from tallyrail.llm.neighbours import (
    NNDescentConfig,
    NeighbourGraph,
    build_graph,
    measure_recall,
    search,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_tuples


def embeddings(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return make_df(spark, "vec_id bigint, embedding array<double>", records)


def test_recall_for_indexed_and_new_queries(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = (
        rng.normal(size=(4100, 24))
        + 2 * rng.normal(size=(8, 24))[rng.integers(8, size=4100)]
    )
    vectors *= rng.uniform(0.7, 1.3, (4100, 1))
    vectors[:1300] = vectors[0]
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    built_graph = build_graph(
        vectors_df.filter("vec_id < 4000"),
        NNDescentConfig(degree=16, block_values=1 << 20),
    )
    built_graph.save(str(tmp_path / "index"))
    graph = NeighbourGraph.load(spark, str(tmp_path / "index"))
    assert (graph.nodes.count(), graph.members.count()) == (2701, 4000)

    results = collect_tuples(
        search(
            graph, vectors_df.filter("vec_id % 20 = 0 OR vec_id >= 4000"), 10, beam=48
        )
    )
    expected_scores = [
        vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in results
    ]
    assert [row[3] for row in results] == pytest.approx(expected_scores, rel=1e-12)
    result_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    for query_ids in (range(0, 4000, 20), range(4000, 4100)):
        hits = 0
        for query_id in query_ids:
            ranked_ids = np.argsort(
                -(vectors[:4000] * vectors[query_id]).sum(axis=1), kind="stable"
            )
            hits += sum(
                (query_id, vec_id) in result_pairs
                for vec_id in ranked_ids[ranked_ids != query_id][:10]
            )
        assert hits >= 0.9 * 10 * len(query_ids)


def test_beam_is_widened_until_target_recall_is_reached(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 24))
    inner_products = vectors @ vectors.T
    np.fill_diagonal(inner_products, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(300)
        for vec_id in np.argsort(-inner_products[query_id])[:5]
    }
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    with pytest.warns(neighbours.UnsettledGraphWarning, match="changed in round 2"):
        graph = build_graph(vectors_df, NNDescentConfig(degree=4, most_rounds=2))

    def compute_recall(results_df):
        return len(
            ground_truth.intersection(collect_tuples(results_df, "query_id", "vec_id"))
        ) / len(ground_truth)

    assert compute_recall(search(graph, vectors_df, 5, beam=16)) < 0.9
    wide_beam_df = neighbours.search_to_recall(
        graph, vectors_df, 5, beam=16, probes=150
    )
    assert compute_recall(wide_beam_df) >= 0.9

    probe_ids = [row.vec_id for row in vectors_df.orderBy(xxhash64("vec_id")).head(150)]
    probe_pairs = collect_tuples(
        wide_beam_df.filter(col("query_id").isin(probe_ids)), "query_id", "vec_id"
    )
    ((beam_width, reported_recall),) = set(
        collect_tuples(wide_beam_df, "beam", "measured_recall")
    )
    assert beam_width > 16
    assert reported_recall == pytest.approx(
        len(ground_truth.intersection(probe_pairs)) / (5 * len(probe_ids))
    )


def test_build_rounds_and_search_hops_do_not_rescan_index(spark):
    vectors = np.random.default_rng(4).integers(-3, 4, size=(600, 12)).astype(float)
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    with patch.object(
        neighbours, "staged", side_effect=neighbours.staged
    ) as staged_spy:
        graph = build_graph(
            vectors_df, NNDescentConfig(degree=16, block_values=1 << 14)
        )
        results = collect_tuples(search(graph, vectors_df.filter("vec_id % 20 = 0"), 5))
    assert staged_spy.call_count <= 8
    assert collect_tuples(graph.nodes.groupBy("block").count()) == [
        (0, 200),
        (1, 200),
        (2, 200),
    ]

    inner_products = vectors @ vectors.T
    np.fill_diagonal(inner_products, -np.inf)
    assert results == [
        (query_id, rank, vec_id, inner_products[query_id, vec_id])
        for query_id in range(0, 600, 20)
        for rank, vec_id in enumerate(
            np.argsort(-inner_products[query_id], kind="stable")[:5], 1
        )
    ]


def test_search_handles_edge_case_rows_ties_and_skewed_blocks(
    splitting_spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ASKS_PER_TASK", 2)
    valid_vectors = {
        5: [1.0, 0.0],
        3: [1.0, 0.0],
        -4: [1.0, 1.0],
        9: [-2.0],
        2**62: [0.0, 1.0, 7.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_vectors.items(),
        (5, valid_vectors[5]),
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors, 100),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(splitting_spark, rows), "vector", "node", "score"
    )

    expected = []
    for query_id, vector in sorted(valid_vectors.items()):
        scores = {
            vec_id: sum(map(math.prod, zip(vector, valid_vectors[vec_id])))
            for vec_id in valid_vectors
        }
        ranked_ids = sorted(
            valid_vectors.keys() - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids, 1)
        ]
    assert collect_tuples(search(build_graph(vectors_df), vectors_df, 20)) == expected


@pytest.mark.filterwarnings("error::tallyrail.llm.neighbours.UnsettledGraphWarning")
@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = embeddings(spark, rows)
    queries_df = embeddings(spark, [(1, [1.0])])
    results_df = neighbours.search_to_recall(build_graph(vectors_df), queries_df, 20)
    assert (
        collect_tuples(results_df)
        == collect_tuples(measure_recall(vectors_df, queries_df, results_df, 20))
        == []
    )


@pytest.mark.parametrize("block_values", [2, 1000])
def test_measure_recall_counts_ties_as_hits_and_excludes_misses(spark, block_values):
    vectors = {
        1: [1.0, 0.0],
        2: [3.0],
        3: [2.0, 1.0],
        4: [2.0, -1.0],
        5: [-1.0, 5.0],
        6: None,
    }
    vectors_df = with_conflicting_columns(
        embeddings(spark, [*vectors.items(), (2, [3.0])]), "block", "score"
    )
    # Query 1 has a result tied with its second-nearest neighbour, query 3 misses its
    # second-nearest neighbour, and query 5 has no results.
    results = [(1, 1, 2, 3.0), (1, 2, 4, 2.0), (3, 1, 2, 6.0), (3, 2, 1, 2.0)]
    results_df = spark.createDataFrame(
        results, "query_id bigint, rank int, vec_id bigint, score double"
    )
    queries_df = vectors_df.filter("vec_id IN (1, 3, 5, 6)")
    recall_df = measure_recall(
        vectors_df, queries_df, results_df, 2, block_values=block_values
    )
    assert collect_tuples(recall_df) == [(1, 2, 2), (3, 2, 1), (5, 2, 0)]
