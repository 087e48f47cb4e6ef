"""Test boilerplate removal against exact distinct site counts. All texts are synthetic."""

from collections import defaultdict

import pytest

from tallyrail.llm import line_dedup, staging
from tallyrail.llm.line_dedup import drop_boilerplate, strip_boilerplate
from tallyrail.llm.words import SPACE_CHARACTERS
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import explain_plan, collect_tuples


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if site is not None and line.strip(SPACE_CHARACTERS):
                sites_by_line[line.strip(SPACE_CHARACTERS)].add(site)
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(SPACE_CHARACTERS)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("broadcast_values", [staging.BROADCAST_VALUES, -1])
def test_edge_case_long_and_duplicate_rows_match_reference(
    splitting_spark, monkeypatch, broadcast_values
):
    for module in (staging, line_dedup):
        monkeypatch.setattr(module, "BROADCAST_VALUES", broadcast_values)
    rows = [
        (None, "menu\nno id", "a"),
        *[(n, f"menu\r\nown {n}\n\n  menu\ntwo sites", "ab"[n % 2]) for n in range(20)],
        *[(20, "menu\ntwo sites", None)] * 2,
        (21, "\n".join("menu" if n % 2 else f"line {n}" for n in range(40_000)), "c"),
        *[(30 + n, text, "c") for n, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(splitting_spark, rows), "row", "cut", "line", "n_lines"
    )
    cleaned_df = strip_boilerplate(docs_df, least_sites=3)
    assert collect_tuples(cleaned_df, "doc_id", "text", "n_lines", "n_removed") == list(
        reference_line_dedup(rows, 3)
    )
    assert cleaned_df.columns == [*docs_df.columns, "n_removed"]
    assert not any(
        keyword in explain_plan(cleaned_df)
        for keyword in ("Python", "Pandas", "InArrow")
    )


def test_site_counts_near_threshold_are_exact(spark):
    site_counts = [*range(280, 320), 5, 1000]
    rows = [
        (
            site,
            "\n".join(
                f"on {site_count} sites"
                for site_count in site_counts
                if site < site_count
            ),
            str(site),
        )
        for site in range(1000)
    ]
    cleaned_df = strip_boilerplate(
        make_documents_df(spark, rows), least_sites=300, sketch_bits=6
    )
    assert collect_tuples(cleaned_df, "doc_id", "text", "n_lines", "n_removed") == list(
        reference_line_dedup(rows, 300)
    )


def test_keep_first_retains_one_copy_of_duplicate_document(spark):
    rows = [
        (1, "x\ny", "a", 3),
        (2, "x\ny", "b", 3),
        (3, "x\nzé", "c", 4),
        (4, None, "c", 9),
    ]
    docs_df = spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, n_chars bigint")
    cleaned_df = drop_boilerplate(docs_df, least_sites=2, keep_first=True)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_tuples(cleaned_df) == [rows[0], (3, "zé", "c", 2), rows[3]]


def test_empty_input(spark):
    assert collect_tuples(strip_boilerplate(make_documents_df(spark, []))) == []
