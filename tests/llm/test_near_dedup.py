"""Test near-duplicate clusters against an all-pairs comparison. All texts are synthetic."""

import random
from itertools import combinations
from math import comb

import numpy as np
import pytest

from tallyrail.llm import near_dedup
from tallyrail.llm.minhash import Similarity
from tallyrail.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples


def shingles(text):
    tokens = words(text, lower=True)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def reference_near_dedup(texts: dict, threshold_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        a = shingle_sets[left_id]
        b = shingle_sets[right_id]
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in texts
    )


@pytest.mark.parametrize("block_size", [1000, 12])
def test_clusters_match_all_pairs_reference(spark, block_size):
    rng = random.Random(1)
    base_text = random_text(rng, 150)
    long_text = random_text(rng, 30_000)
    passage = random_text(rng, 60)
    edit_chain = [random_text(rng, 200)]
    for _ in range(40):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    variants = [
        replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(150)
    ]
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *variants,
        *[replace_random_words(rng, text, 1) for text in variants[:40]],
        *[random_text(rng, 80)] * 30,
        *[f"{random_text(rng, 40)} {passage}" for _ in range(20)],
        long_text,
        replace_random_words(rng, long_text, 100),
        long_text[:90_000] + random_text(rng, 15_000),
    ]
    texts = dict(zip(rng.sample(range(-1000, 1000), len(corpus)), corpus))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts.items()), Similarity(0.85), block_size
    )
    assert collect_tuples(clusters_df) == reference_near_dedup(texts, 85)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    original_confirm = near_dedup._confirm
    assignment_counts = []
    template = random_text(rng, 150)
    pages = [f"{template} {random_text(rng, 50)}" for _ in range(600)]
    texts = dict(enumerate([*pages, *[f"{page} edited" for page in pages[:200]]]))

    def confirm_spy(texts, assignments_df, similarity):
        assignment_counts.append(
            assignments_df.selectExpr("sum(size(seats))").first()[0]
        )
        return original_confirm(texts, assignments_df, similarity)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts.items()), Similarity(0.85), 20
    )
    assert collect_tuples(clusters_df) == reference_near_dedup(texts, 85)
    # Allow extra assignments for anchors and a second pool. Pairing all 40 blocks would need 40 per page.
    assert sum(assignment_counts) < 2 * len(texts)


def test_threshold_is_exact_when_hot_keys_are_split(splitting_spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    texts = {
        1: make_text("a", 100),
        2: make_text("A", 85),
        3: make_text("b", 100),
        4: make_text("b", 84),
    }
    texts |= {n: make_text("c", 200 + n // 10) for n in range(10, 110)}
    clusters_df = cluster_near_duplicates(
        make_documents_df(splitting_spark, texts.items()), Similarity(0.85)
    )
    assert [row[1:3] for row in collect_tuples(clusters_df)[:4]] == [
        (100, 1),
        (85, 1),
        (100, 3),
        (84, 4),
    ]
    assert collect_tuples(clusters_df) == reference_near_dedup(texts, 85)


def test_drop_near_duplicates_preserves_columns_repeated_rows_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "dropped_id", "kept", "text_hash"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 1, 1, 3, 4)
    ]


def test_empty_input(spark):
    assert collect_tuples(cluster_near_duplicates(make_documents_df(spark, []))) == []


def test_minhash_match_rate_estimates_jaccard_similarity():
    rng = np.random.default_rng(0)
    similarity = Similarity(0.8)
    match_counts = []
    for _ in range(2000):
        union = rng.integers(0, 2**64, 100, np.uint64)
        match_counts.append(
            (similarity.signature(union[:90]) == similarity.signature(union[10:])).sum()
        )
    assert np.mean(match_counts) == pytest.approx(64 * 0.8, abs=0.3)
    assert np.var(match_counts) == pytest.approx(64 * 0.8 * 0.2, rel=0.15)
    false_negative_rate = sum(
        comb(64, n) * 0.8**n * 0.2 ** (64 - n) for n in range(similarity.least_matches)
    )
    assert 1e-9 < false_negative_rate <= 1e-7
