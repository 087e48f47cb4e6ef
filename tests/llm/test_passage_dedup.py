"""Test passage deduplication against a reference that indexes every sliding window."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrail.llm.passage_dedup import (
    PassageDedupConfig,
    drop_repeated_passages,
    remove_repeats,
)
from tallyrail.llm.queries import repeated_passages
from tallyrail.llm.segments import deal
from tallyrail.llm.suffix_sort import find_shared_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import INT64_MAX, INT64_MIN, collect_tuples


def reference_removals(rows, window_size):
    """Yield the document ID, removed spans and retained bytes for each row."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for start in range(len(content) - window_size + 1):
            min_id_by_window.setdefault(content[start : start + window_size], doc_id)
    for doc_id, content in contents:
        is_removed = [False] * len(content)
        for start in range(len(content) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[content[start : start + window_size]] < doc_id
            ):
                is_removed[start : start + window_size] = [True] * window_size
        runs = groupby(range(len(content)), is_removed.__getitem__)
        spans = [list(offsets) for removed, offsets in runs if removed]
        kept_bytes = bytes(
            byte for byte, removed in zip(content, is_removed) if not removed
        )
        yield doc_id, tuple((span[0], span[-1] + 1) for span in spans), kept_bytes


def make_edge_case_rows():
    """Build synthetic rows with shared passages, duplicate texts, in-document repeats and duplicate IDs."""
    rng = random.Random(5)
    passage, line, long_text, internal_repeat = (
        random_text(rng, num_words) for num_words in (70, 14, 60_000, 30)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        long_text,
        f"{internal_repeat} {internal_repeat}",
    ]
    texts += [f"<{passage[9:58]}>", f"<{passage[9:59]}>", passage[:25], passage[25:50]]
    texts += [passage[:50] + passage[100:150], passage[:50] + "#" + passage[100:150]]
    texts += [
        "é" * 40 + "è",
        "É" + "é" * 40 + "ê",
        "a" * 300_000,
        "ab" * 5000,
        "ba" * 30,
        "a" * 60,
    ]
    texts += [f"{random_text(rng, 9)} {line} {random_text(rng, 9)}" for _ in range(60)]
    texts += (
        [replace_random_words(rng, passage, 2) for _ in range(20)]
        + [passage] * 40
        + [long_text[200_000:]]
    )
    same_id_text = random_text(rng, 20)
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, internal_repeat),
        (INT64_MIN, line),
        (INT64_MAX, line),
    ]
    return rows + [
        (500, f"{same_id_text} one"),
        (500, f"{same_id_text} {line}"),
        *[(501, f"{line} again")] * 30,
    ]


def collect_removals(docs_df, config):
    rows = collect_dicts(remove_repeats(docs_df, config))
    return Counter(
        (
            row["doc_id"],
            tuple(tuple(span.values()) for span in row["removed"]),
            row["kept_bytes"],
        )
        for row in rows
    )


@settings(max_examples=200, deadline=None)
@given(st.text("ab\x00", max_size=200), st.integers(1, 20), st.integers(1, 30))
def test_shared_windows_are_grouped_in_sorted_order(text, window_size, doc_size):
    content = (text * 2).encode()
    offsets = np.arange(max(len(content) - window_size + 1, 0))
    offsets_by_window = defaultdict(list)
    for offset in offsets.tolist():
        offsets_by_window[content[offset : offset + window_size]].append(offset)
    sorted_groups = [offsets_by_window[window] for window in sorted(offsets_by_window)]
    expected = [
        group
        for group in sorted_groups
        if group[0] // doc_size != group[-1] // doc_size
    ]
    data = np.frombuffer(content, np.uint8)
    initial_bounds = np.unique([0, len(offsets)])
    suffixes, bounds = find_shared_windows(
        data, offsets, offsets // doc_size, initial_bounds, window_size
    )
    assert [suffixes[start:end].tolist() for start, end in pairwise(bounds)] == expected


@pytest.mark.parametrize(
    "repeats",
    [
        PassageDedupConfig(),
        PassageDedupConfig(waves=1, crowd=2),
        PassageDedupConfig(7, 2, 10),
        PassageDedupConfig(1, 1),
    ],
    ids=str,
)
def test_removed_spans_match_reference(spark, repeats):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "removed", "kept_bytes", "text_hash", "route"
    )
    assert collect_removals(docs_df, repeats) == Counter(
        reference_removals(rows, repeats.length)
    )


def test_routing_key_can_span_multiple_batches(splitting_spark):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    docs_df = make_documents_df(splitting_spark, rows, 7)
    assert collect_removals(docs_df, PassageDedupConfig(waves=1)) == Counter(
        reference_removals(rows, 50)
    )


def test_report_counts_and_checksums_match_reference(spark, tmp_path):
    rows = make_edge_case_rows()
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter()
    for doc_id, spans, kept_bytes in reference_removals(rows, 50):
        num_removed = sum(end - start for start, end in spans)
        expected[
            doc_id,
            len(kept_bytes) + num_removed,
            num_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ] += 1
    assert Counter(collect_tuples(repeated_passages(spark, str(tmp_path)))) == expected


def test_duplicate_texts_and_common_lines_do_not_skew_routing():
    rng = random.Random(6)
    duplicate_text = random_text(rng, 100)
    common_line = random_text(rng, 7)
    texts = [
        (
            duplicate_text
            if n % 2
            else f"{random_text(rng, 40)} {common_line} {random_text(rng, 40)}"
        )
        for n in range(20_000)
    ]
    ids = np.arange(len(texts))
    batch = pa.record_batch({"doc_id": ids, "text_hash": ids, "text": texts})

    def count_rows_per_key(hot_keys):
        segments = pa.Table.from_batches(deal(50, hot_keys, 0, 1, [batch]))
        return np.unique(
            segments["route"].to_numpy().view(np.uint64), return_counts=True
        )

    routing_keys, row_counts = count_rows_per_key(np.uint64([]))
    assert row_counts.max() > 5000
    assert count_rows_per_key(routing_keys[row_counts > 400])[1].max() <= 400


def test_drop_repeated_passages_preserves_other_columns(spark):
    shared_passage = "é" * 30
    rows = [(1, f"{shared_passage}è"), (2, f"one {shared_passage}ê two"), (3, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "removed", "row")
    cleaned_df = drop_repeated_passages(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_tuples(cleaned_df, "doc_id", "text") == [
        rows[0],
        (2, "one � two"),
        rows[2],
    ]


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
