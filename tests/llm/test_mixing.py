"""Test mixing targets against hand-computed values, and sampling for balance and bias."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrail.llm import cube
from tallyrail.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tallyrail.llm.queries import production_mix
from tests.llm.corpus import collect_dicts, make_documents_df, with_conflicting_columns
from tests.support import collect_tuples

UNITS = st.tuples(st.sampled_from([0, 1, 2, 7, 7, 300, 10**6]), st.floats(0, 1))


@settings(max_examples=400, deadline=None)
@given(st.lists(UNITS, min_size=1, max_size=40), st.integers(0, 100))
def test_flight_phase_preserves_expected_count_and_size(units, seed):
    sizes, inclusion_probs = np.array(sorted(units, reverse=True), float).T
    rng = np.random.default_rng(seed)
    flight_probs = cube.run_flight_phase(inclusion_probs, sizes, rng)
    assert cube.is_fractional(flight_probs).sum() <= 2
    assert flight_probs.sum() == pytest.approx(inclusion_probs.sum(), abs=1e-5)
    assert flight_probs @ sizes == pytest.approx(inclusion_probs @ sizes, abs=0.5)
    sample_mask = cube.run_landing_phase(flight_probs, sizes, rng)
    assert set(sample_mask) <= {0, 1}
    assert abs((sample_mask - inclusion_probs) @ sizes) <= sizes.max() / 2 + 0.5


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    rng = np.random.default_rng(0)
    sizes = np.array([90.0, 40, 40, 12, 9, 5, 2, 0])
    inclusion_probs = np.array([0.3, 0.5, 0.9, 0.1, 0.3, 0.3, 0.7, 0.4])
    mean_probs = np.mean(
        [cube.run_flight_phase(inclusion_probs, sizes, rng) for _ in range(3000)],
        axis=0,
    )
    assert mean_probs == pytest.approx(inclusion_probs, abs=0.03)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 10, "a": 90, "é": 400, "😀": 0, None: 500}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    docs_df = make_documents_df(spark, rows)
    weights = dict(collect_tuples(cyclic_weights(docs_df, (5, 2, 1))))
    assert weights == {"B": 5, "a": 2, "é": 1, "😀": 5, None: 2}
    targets = dict(collect_tuples(production_mix(docs_df), "source", "target"))
    assert targets == pytest.approx(
        {"B": 20, "a": 180, "é": 1300 / 3, "😀": 0, None: 2600 / 3}
    )


def test_word_and_document_counts_are_balanced_across_cells(either_spark):
    rng = random.Random(4)
    rows = [
        (n, "w " * rng.randint(0, 60), "hot" if n % 5 else "cold") for n in range(1500)
    ]
    rows.append((-1, "w " * 200_000, "long"))

    def build_plan(num_partitions):
        docs_df = make_documents_df(either_spark, rows, num_partitions)
        return plan_mix(
            docs_df,
            {"hot": 5, "cold": 3},
            total_share=0.15,
            most_repeats=2,
            cell_size=16,
        )

    plan_df = build_plan(3)
    rows_by_source = defaultdict(list)
    assert collect_tuples(plan_df) == collect_tuples(build_plan(7))
    for row in collect_dicts(plan_df):
        rows_by_source[row["source"]].append(row)
    assert [(row["size"], row["copies"]) for row in rows_by_source.pop("long")] == [
        (200_000, 0)
    ]
    for source_rows in rows_by_source.values():
        target = source_rows[0]["target"]
        sampling_rate = target / source_rows[0]["source_size"]
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target) <= 30
        )
        assert (
            abs(
                sum(row["copies"] for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 2
        )
        assert {row["copies"] for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }


def test_apply_mix_replicates_rows_and_preserves_columns(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, None, "s"),
        (3, "d", "other"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row", "copies", "size", "col"
    )
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, {"s": 1}, total_share=9, most_repeats=2)
    )
    assert mixed_df.columns == docs_df.columns
    counts = Counter(collect_tuples(mixed_df, "doc_id", "copies"))
    assert counts == {(1, "mine"): 4, (None, "mine"): 2, (2, "mine"): 2}


def test_empty_input(spark):
    assert collect_tuples(production_mix(make_documents_df(spark, []))) == []
