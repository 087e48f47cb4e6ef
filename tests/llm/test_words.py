"""Test word hashing against regex tokenization. All texts are synthetic."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyrail.llm.words import WORD_PATTERN, hash_words

ONE_BYTE_APART = [
    f"{'a' * prefix_len}b{'a' * suffix_len}"
    for prefix_len in range(20)
    for suffix_len in range(20)
]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00\x08\x0e\x1f\xa0é😀 \t\n\v\f\r", max_size=40), max_size=8)
)
@example([])
@example(["", "", "a", "", "a", " "])
@example([*ONE_BYTE_APART, " ".join(ONE_BYTE_APART)])
@example([char * size for char in "a\x00" for size in (*range(1, 20), 1_000_000)])
def test_words_and_hashes_map_one_to_one(texts):
    words_per_text = [re.findall(WORD_PATTERN, text) for text in texts]
    hashes, offsets = hash_words(pa.array(["before", *texts, "after"])[1:-1])
    assert (offsets[0], np.diff(offsets).tolist()) == (
        0,
        [len(words) for words in words_per_text],
    )
    all_words = [word for words in words_per_text for word in words]
    pairs = set(zip(all_words, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(all_words)) == len(set(hashes.tolist()))
