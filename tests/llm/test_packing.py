"""Test sequence packing by unpacking the output and comparing it with full-text tokenization."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyrail.llm import tokens
from tallyrail.llm.packing import (
    PackingConfig,
    assign_to_sequences,
    pack,
    explode_pieces,
)
from tallyrail.llm.queries import packed_pieces
from tallyrail.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\t\x1c\x85 '.!1Σİé😀́\x00", "it", "'s", "THE", "<|endoftext|>"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def loaded(name: str) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(tokenizer_path(name)), Encoder(tokenizer_path(name))


def encode_full_text(name: str, text: str | None) -> list[int]:
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    encoder = loaded(WORD_LEVEL)[1]
    assert encoder.by_words and not loaded(BYTE_LEVEL)[1].by_words
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_full_text(WORD_LEVEL, t) for t in texts
    ]


def test_words_are_retokenized_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 300)
    encoder = Encoder(tokenizer_path(WORD_LEVEL))
    texts = [random_text(random.Random(n), 40) for n in range(3)]
    for text in texts * 2:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encode_full_text(WORD_LEVEL, text)
        ]


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoin", "0123456789abcdef", "Aa1+/'s", "É語😀"]
)
def test_long_text_without_spaces_matches_full_text_encoding(alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=140_001))
    assert loaded(WORD_LEVEL)[1].encode(pa.array([text]))[
        0
    ].as_py() == encode_full_text(WORD_LEVEL, text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=30))
def test_sequence_assignment_matches_greedy_lowest_cost_reference(lengths):
    config = PackingConfig(end_id=1, length=16, break_even=4)
    sequences = [[] for _ in range(-(-sum(lengths) // 16))]
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]

    def get_free_capacity(sequence):
        return 16 - sum(num_tokens for *_, num_tokens in sequence)

    def compute_cost(sequence):
        return sum(config.cost(num_tokens) for *_, num_tokens in sequence)

    while pending:
        neg_remaining, item, offset = pending.pop(pending.index(min(pending)))
        piece_length = min(-neg_remaining, max(map(get_free_capacity, sequences)))
        best_sequence = min(
            (seq for seq in sequences if get_free_capacity(seq) >= piece_length),
            key=compute_cost,
        )
        best_sequence.append((item, offset, piece_length))
        if piece_length < -neg_remaining:
            pending.append((neg_remaining + piece_length, item, offset + piece_length))
    assert assign_to_sequences(lengths, config) == sequences


def test_assignment_prefers_lowest_cost_over_fewest_tokens():
    # After assigning 10 and 6 + 6, the costs are 110 and 84, though the first sequence has fewer tokens.
    assignments = assign_to_sequences(
        [3, 6, 10, 6], PackingConfig(end_id=1, length=16, break_even=1)
    )
    assert assignments == [[(2, 0, 10)], [(1, 0, 6), (3, 0, 6), (0, 0, 3)]]


def test_item_that_does_not_fit_is_split_to_fill_largest_gap():
    assignments = assign_to_sequences([7, 6, 6], PackingConfig(end_id=1, length=10))
    assert assignments == [[(0, 0, 7), (2, 4, 2)], [(1, 0, 6), (2, 0, 4)]]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_every_token_is_packed_exactly_once(splitting_spark, name):
    rng = random.Random(6)
    config = PackingConfig(end_id=70_000, length=64, pool_bytes=8000)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 5000),
        *[random_text(rng, rng.randint(1, 40)) for _ in range(100)],
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        *[(500, "a " * 63)] * 200,
        (501, "a " * 64),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(splitting_spark, rows), "ids", "pool", "start"
    )
    pieces = collect_dicts(explode_pieces(pack(docs_df, tokenizer_path(name), config)))

    unpacked = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = unpacked[piece["doc_id"], piece["copy"], piece["doc_tokens"]]
        assert piece["start"] == len(token_ids)
        token_ids += np.frombuffer(piece["ids"], "<u4").tolist()
    expected = [
        (doc_id, *encode_full_text(name, text), 70_000) for doc_id, text in rows
    ]
    assert Counter((key[0], *ids) for key, ids in unpacked.items()) == Counter(expected)
    assert all(len(ids) == key[2] for key, ids in unpacked.items())

    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(
        sequence_lengths.values()
    ) == 64 and sequence_lengths.total() > 0.98 * 64 * len(sequence_lengths)


def test_output_is_independent_of_partitioning(spark):
    rows = [(n, random_text(random.Random(n), n % 9)) for n in range(200)]
    config = PackingConfig(end_id=1, length=32, pool_bytes=2000)
    single_partition_df, multi_partition_df = (
        pack(make_documents_df(spark, rows, n), tokenizer_path(WORD_LEVEL), config)
        for n in (1, 5)
    )
    assert collect_tuples(explode_pieces(single_partition_df)) == collect_tuples(
        explode_pieces(multi_partition_df)
    )


def test_duplicate_ids_are_spread_across_pools_with_distinct_copy_numbers(spark):
    rows = (
        [(1, "the same row")] * 3000
        + [(2, f"text {n}") for n in range(6)]
        + [(None, "a")] * 2
    )
    config = PackingConfig(end_id=1, length=32, pool_bytes=2000)
    pieces_df = explode_pieces(
        pack(make_documents_df(spark, rows), tokenizer_path(WORD_LEVEL), config)
    )
    first_pieces = collect_tuples(
        pieces_df.filter("start = 0"), "doc_id", "copy", "sequence_id"
    )
    copy_counts = {None: 2, 1: 3000, 2: 6}
    assert [row[:2] for row in first_pieces] == [
        (doc_id, n) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    ]
    pool_sizes = Counter(sequence_id >> 32 for *_, sequence_id in first_pieces)
    assert len(pool_sizes) == 20 and max(pool_sizes.values()) < 200


def test_report_includes_checksum_for_each_piece(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(7), 3000)]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = collect_dicts(packed_pieces(spark, str(tmp_path)))
    encoded_texts = [encode_full_text(WORD_LEVEL, text) for text in texts]
    assert sum(piece["length"] for piece in pieces) == sum(
        len(token_ids) + 1 for token_ids in encoded_texts
    )
    for piece in pieces:
        expected_ids = np.array([*encoded_texts[piece["doc_id"]], 1], "<u4")[
            piece["start"] :
        ][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(expected_ids.tobytes())


def test_empty_input(spark):
    assert (
        collect_tuples(
            pack(
                make_documents_df(spark, []),
                tokenizer_path(WORD_LEVEL),
                PackingConfig(end_id=1),
            )
        )
        == []
    )
