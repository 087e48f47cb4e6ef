"""Test TableHead lookups against a reference dictionary."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyrail.llm.split_table import KeyBloomFilter, TableHead

UINT64_MAX = 2**64 - 1
KEYS = (
    st.integers(0, 9)
    | st.integers(UINT64_MAX - 9, UINT64_MAX)
    | st.integers(0, UINT64_MAX)
)


@settings(deadline=None)
@given(st.sets(KEYS), st.lists(KEYS))
@example(set(), [0, UINT64_MAX])
@example({UINT64_MAX - 1}, [UINT64_MAX])
def test_head_lookup_returns_hits_and_defers_misses_to_tail(stored_keys, extra_keys):
    row_by_key = {key: row for row, key in enumerate(sorted(stored_keys))}
    saturated_filter = KeyBloomFilter(np.array([UINT64_MAX], np.uint64))
    head = TableHead(
        np.array(list(row_by_key), np.uint64),
        [np.arange(len(row_by_key))],
        saturated_filter,
    )
    lookup_keys = [*extra_keys, *stored_keys]
    hit_indices, (values,), tail_indices = head.find(np.array(lookup_keys, np.uint64))
    expected = {
        i: row_by_key[key] for i, key in enumerate(lookup_keys) if key in row_by_key
    }
    assert dict(zip(hit_indices.tolist(), values.tolist())) == expected
    assert tail_indices.tolist() == [
        i for i in range(len(lookup_keys)) if i not in expected
    ]
