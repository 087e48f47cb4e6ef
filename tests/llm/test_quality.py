"""Test rule statistics against a pure-Python reference, and the isolation forest on held-out labels."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, xxhash64

from tallyrail.llm.isolation_forest import IsolationForest, average_path_length
from tallyrail.llm.quality import (
    STATISTICS,
    QualityRules,
    calibrate_threshold,
    drop_low_quality,
    evaluate_quality,
    rule_statistics,
)
from tallyrail.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples

FRAGMENTS = ["a ", "a b ", "A ", "é", "\n", "\r", " ", " ", "#|", "\v", "😀"]


def reference_statistics(text: str) -> tuple:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = [tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_rule_statistics_match_reference(texts):
    actual = rule_statistics(pa.array(texts)).to_pylist()
    assert [tuple(row[name] for name in STATISTICS[:5]) for row in actual] == [
        reference_statistics(text) for text in texts
    ]


def test_outlier_has_highest_anomaly_score():
    rows = np.vstack([np.random.default_rng(0).normal(size=(500, 3)), [9, 9, 9]])
    scores = IsolationForest.fit(rows, 100, 256, 0).scores(rows)
    assert scores.argmax() == 500 and scores[500] > 0.7 and np.median(scores) < 0.45
    for undersized_sample in (rows[:0], rows[:1]):
        assert set(IsolationForest.fit(undersized_sample, 4, 256, 0).scores(rows)) == {
            0.5
        }


def test_detects_outlier_not_seen_in_training():
    inlier_score, outlier_score = IsolationForest.fit(
        np.ones((40, 2)), 4, 32, 0
    ).scores(np.array([[1, 1], [1, 2]]))
    assert inlier_score == 0.5 and outlier_score > 0.85


def test_calibrated_threshold_is_midpoint_between_classes(spark):
    scores = [
        (1, 0.3),
        (2, 0.3),
        (3, 0.4005),
        (4, 0.5005),
        (5, 0.9),
        (6, 0.9),
        (7, 0.45),
    ]
    labels = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
        (4, 1),
        (5, 0),
        (6, 0),
        (7, None),
        (None, 0),
    ]
    scores = spark.createDataFrame(scores, "doc_id bigint, anomaly_score double")
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    assert calibrate_threshold(scores, labels, QualityRules()) == 0.451
    assert (
        calibrate_threshold(scores, labels.filter("quality = 1"), QualityRules())
        == 0.65
    )


def test_single_label_adjusts_threshold_minimally(spark):
    scores_df = spark.sql(
        "VALUES (1, 0.4005D), (2, 0.9005D) AS scored(doc_id, anomaly_score)"
    )
    for doc_id, quality, expected_threshold in ((1, 0, 0.4), (2, 1, 0.901)):
        label_df = spark.sql(f"SELECT {doc_id} AS doc_id, {quality} AS quality")
        assert (
            calibrate_threshold(scores_df, label_df, QualityRules())
            == expected_threshold
        )


def test_path_lengths_match_row_by_row_tree_traversal():
    rows = np.random.default_rng(1).integers(0, 4, (32, 3)).astype(float)
    forest = IsolationForest.fit(rows, 20, 32, 0)
    path_lengths = []
    for features, split_values in zip(forest.features, forest.cuts):
        leaves = []
        for row in rows:
            node = 1
            while node < 32 and split_values[node] != np.inf:
                node = 2 * node + int(row[features[node]] > split_values[node])
            leaves.append(node)
        path_lengths.append(
            [
                leaf.bit_length() - 1 + average_path_length(leaves.count(leaf))
                for leaf in leaves
            ]
        )
    assert np.allclose(
        -np.log2(forest.scores(rows)),
        np.mean(path_lengths, 0) / average_path_length(32),
    )


def test_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = xxhash64("doc_id") % 2 == 0
    predictions_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), labels_df.filter(~is_held_out)
    )
    held_out_df = predictions_df.filter("NOT base_failed").join(
        labels_df.filter(is_held_out), "doc_id"
    )
    retention_rates = dict(
        collect_tuples(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.05


def test_drop_low_quality_handles_edge_case_long_and_duplicate_rows(spark):
    # Use synthetic prose and low-quality text derived from it.
    rng = random.Random(5)
    high_quality_rows = [(n, random_text(rng, 300)) for n in range(200)]
    high_quality_rows += [
        high_quality_rows[0],
        (None, high_quality_rows[1][1]),
        (200, random_text(rng, 200_000)),
    ]
    low_quality_rows = [
        (0, random_text(rng, 300).upper().replace(" ", "$$$ ")),
        (None, "spam " * 60),
    ]
    low_quality_rows += [(300, random_text(rng, 49)), *enumerate(EDGE_CASE_TEXTS, 400)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, high_quality_rows + low_quality_rows),
        "kept",
        "text_hash",
        "counts",
    )
    filtered_df = drop_low_quality(docs_df, rules=QualityRules(prior_threshold=0.8))
    assert filtered_df.columns == docs_df.columns
    assert Counter(collect_tuples(filtered_df, "doc_id", "text")) == Counter(
        high_quality_rows
    )


def test_hard_rules_at_boundary_values(spark):
    unique_words = [f"w{n}" for n in range(50)]
    word_lists = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    predictions_df = evaluate_quality(
        make_documents_df(spark, enumerate(map(" ".join, word_lists)))
    )
    assert collect_tuples(predictions_df, "doc_id", "base_failed") == [
        *enumerate([True, False, False, True])
    ]


def test_empty_input(spark):
    assert collect_tuples(evaluate_quality(make_documents_df(spark, []))) == []
