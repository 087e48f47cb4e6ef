"""Test token alignment against a reference built from full-text tokenization and byte offsets."""

import gc
import os
import random
import weakref
from collections import Counter
from functools import cache, partial
from hashlib import sha256
from itertools import accumulate, pairwise
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyrail.llm import alignment, staging
from tallyrail.llm.alignment import TokenizerPair, align, count_links
from tallyrail.llm.queries import (
    BYTE_LEVEL_FILE,
    PIECE_FILE,
    TOKENIZER_FILE,
    token_alignment,
)
from tallyrail.llm.vocabularies import (
    ByteLevelVocabulary,
    PieceVocabulary,
    split_phrases,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

FRAGMENTS = [*"   \n\t\x1c\x85  　'.1Σé😀語\x00", "it", "'s", "<|endoftext|>", "<s>"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a ▁ mark",
    "<|endoftext|> </s> <0x41>",
    "  two  spaces  ",
    " ",
]


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@cache
def plain_tokenizers():
    byte_level = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL_FILE))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=tokenizer_path(PIECE_FILE))


@cache
def tokenizer_pair():
    a = ByteLevelVocabulary(tokenizer_path(BYTE_LEVEL_FILE))
    b = PieceVocabulary(tokenizer_path(PIECE_FILE))
    return TokenizerPair(a, b)


def reference_tokens(text):
    """Return each tokenizer's tokens as (id, start, end). Byte-level tokens have one character per byte."""
    if not text or "▁" in text:
        return [], []
    a, b = plain_tokenizers()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text)
    a_sizes = [len(a.id_to_token(token_id)) for token_id in a_ids]
    b_sizes = [
        (
            1
            if b.is_byte(token_id)
            else len(b.id_to_piece(token_id).replace("▁", " ").encode())
        )
        for token_id in b_ids
    ]
    return [
        [
            (token_id, *span)
            for token_id, span in zip(ids, pairwise(accumulate(sizes, initial=0)))
        ]
        for ids, sizes in ((a_ids, a_sizes), (b_ids, b_sizes))
    ]


def reference_groups(text):
    encodings = reference_tokens(text)
    shared_ends = {end for *_, end in encodings[0]} & {end for *_, end in encodings[1]}
    grouped = [[[]], [[]]]
    for tokens, groups in zip(encodings, grouped):
        for token_id, _, end in tokens:
            groups[-1].append(token_id)
            if end in shared_ends:
                groups.append([])
    return list(zip(*grouped))[:-1]


def reference_report(rows):
    groups = {text: reference_groups(text) for _, text in rows}
    counts = Counter((a[-1], b[-1]) for _, text in rows for a, b in groups[text])
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    for doc_id, text in rows:
        doc_groups = groups[text]
        links = [(a[-1], b[-1]) for a, b in doc_groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in doc_groups
        )
        yield (
            doc_id,
            sum(len(a) for a, _ in doc_groups),
            sum(len(b) for _, b in doc_groups),
            len(doc_groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            serialized and sha256(serialized.encode()).hexdigest(),
        )


def assert_ids_match_full_encoding(text):
    pair, (phrases, _) = tokenizer_pair(), split_phrases(pa.array([text]))
    for vocabulary, tokens in zip((pair.a, pair.b), reference_tokens(text)):
        assert vocabulary.encode(phrases).flatten().to_pylist() == [
            token_id for token_id, *_ in tokens
        ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=30).map("".join))
def test_phrase_encoding_matches_full_text_and_is_order_independent(text):
    assert_ids_match_full_encoding(text)
    pair, (phrases, _) = tokenizer_pair(), split_phrases(
        pa.array([text, text[::-1], text[1:] + "x"])
    )
    for vocabulary in (pair.a, pair.b):
        unbatched = [
            vocabulary.encode(phrases[i : i + 1])[0].as_py()
            for i in range(len(phrases))
        ]
        assert vocabulary.encode(phrases[::-1]).to_pylist() == unbatched[::-1]


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "ab", "etaoin", "語😀é", "a1'.s=", "\n-"]
)
def test_long_text_without_word_boundaries_matches_full_encoding(alphabet):
    assert_ids_match_full_encoding(
        "".join(random.Random(1).choices(alphabet, k=140_001))
    )


@pytest.mark.parametrize("broadcast_values", [staging.BROADCAST_VALUES, 0])
def test_alignment_report_matches_reference(
    spark, tmp_path, monkeypatch, broadcast_values
):
    monkeypatch.setattr(staging, "BROADCAST_VALUES", broadcast_values)
    rng = random.Random(2)
    texts = [
        *TEXTS,
        random_text(rng, 20_000),
        *[random_text(rng, rng.randint(1, 60)) for _ in range(40)],
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(3, "the same row again")] * 30]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "links", "groups", "n_a", "aligned", "_row"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_tuples(token_alignment(spark, str(tmp_path)))
    assert Counter(actual) == Counter(reference_report(rows))


@pytest.mark.parametrize("ends_only", [True, False])
def test_links_match_brute_force_search(spark, ends_only):
    rng = random.Random(3)
    texts = [*TEXTS, *[random_text(rng, 80) for _ in range(90)]]
    aligned = align(
        make_documents_df(spark, enumerate(texts), 1),
        tokenizer_pair(),
        ends_only=ends_only,
    )
    counts = Counter()
    for row in collect_dicts(aligned):
        a, b = reference_tokens(texts[row["doc_id"]])
        assert [row["a_ids"], row["b_ids"]] == [
            [token_id for token_id, *_ in tokens] for tokens in (a, b)
        ]
        pairs = [(i, j) for i in range(len(a)) for j in range(len(b))]
        group_starts = [(i, j) for i, j in pairs if a[i][1] == b[j][1]]
        overlaps = [(i, j) for i, j in pairs if a[i][1] < b[j][2] and b[j][1] < a[i][2]]
        links = [(i, j) for i, j in overlaps if a[i][2] == b[j][2] or not ends_only]
        assert list(zip(row["a_firsts"], row["b_firsts"])) == group_starts
        assert list(zip(row["a_places"], row["b_places"])) == links
        counts.update((a[i][0], b[j][0]) for i, j in links)
    actual = collect_tuples(count_links(aligned), "a_id", "b_id", "count")
    assert actual == sorted((*link, count) for link, count in counts.items())


def test_used_tokenizer_pair_is_freed_without_garbage_collection():
    pair = TokenizerPair(tokenizer_pair().a, tokenizer_pair().b)
    pair.encode(pa.array([" some", " phrases"]))
    encoder_ref = weakref.ref(pair.encode)
    gc.disable()
    try:
        del pair
        assert encoder_ref() is None
    finally:
        gc.enable()


def test_alignment_yields_small_chunks_matching_unbatched_results():
    rng = random.Random(4)
    texts = [*TEXTS, *[random_text(rng, 500) for _ in range(7)]]
    fake_broadcast = SimpleNamespace(
        value=TokenizerPair(tokenizer_pair().a, tokenizer_pair().b)
    )
    align_texts = partial(
        alignment._align_texts, fake_broadcast, tuple(alignment.FIELDS), True
    )
    unbatched = [
        chunk for text in texts for chunk in align_texts(pa.array([text or ""]))
    ]
    chunks = list(align_texts(pa.array([text or "" for text in texts] * 100)))
    assert pa.concat_arrays(chunks).equals(pa.concat_arrays(unbatched * 100))
    assert (
        max(chunk.nbytes for chunk in chunks)
        < sum(chunk.nbytes for chunk in chunks) / 5
    )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteLevelVocabulary(tokenizer_path(TOKENIZER_FILE))


def test_empty_input_returns_empty_report(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment(spark, str(tmp_path)).isEmpty()
