"""Test importance resampling against a reference that uses explicit n-grams and a full sort."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrail.llm.ngram_buckets import NgramHasher
from tallyrail.llm.queries import importance_sample
from tallyrail.llm.quickselect import find_kth_key, rank_smallest_k
from tallyrail.llm.resampling import (
    SamplingConfig,
    Importance,
    select_sampled_documents,
    resample,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import INT64_MAX, INT64_MIN, collect_tuples


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def plain_buckets(text):
    words = reference_words(text)
    ngrams = [words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def reference_sample(rows, targets):
    corpus_counts = Counter(
        bucket for _, text in rows for bucket in plain_buckets(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in plain_buckets(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        n: (target_counts[n] + 1)
        * corpus_total
        / ((corpus_counts[n] + 1) * target_total)
        for n in corpus_counts
    }
    scored_rows = []
    for doc_id, text in rows:
        weight = sum(
            math.floor(1000 * math.log(ratios[bucket_id]))
            for bucket_id in plain_buckets(text)
        )
        uniform = (
            int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        score = None if doc_id is None else weight + gumbel_noise
        n_features = len(plain_buckets(text))
        n_words = len(reference_words(text))
        scored_rows.append([doc_id, n_features, weight, score, None, n_words])
    eligible = [row for row in scored_rows if row[0] is not None and row[5] >= 20]
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: 5 * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored_rows))


def run_importance_sample(spark, data_dir, rows, targets):
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "weight", "score", "rank", "row"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_documents_df(spark, enumerate(targets)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return Counter(collect_tuples(importance_sample(spark, str(data_dir))))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aZ09/:@[`{_ \n\x00\x7fÉé😀 ", max_size=40), min_size=1))
def test_ngram_buckets_match_reference(texts):
    hasher = NgramHasher()
    words = hasher.words(pa.array(["before", *texts])[1:])
    actual = [[] for _ in texts]
    for buckets, valid_mask in hasher.features(words):
        for doc_index, bucket in zip(words.owners[valid_mask], buckets[valid_mask]):
            actual[doc_index].append(bucket)
    assert actual == list(map(plain_buckets, texts))


def test_sample_matches_full_sort_reference(either_spark, tmp_path):
    rng = random.Random(1)
    targets = [
        None,
        *[random_text(rng, 60) for _ in range(3)],
        *[random_text(rng, 60)] * 300,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        "x" * 100_000 + " tail",
        *targets[1:4],
    ]
    texts += [random_text(rng, rng.randint(18, 40)) for _ in range(300)]
    rows = [*enumerate(texts, -20), (None, targets[1]), (INT64_MAX, targets[2])]
    rows += [(900, " ".join(targets[4].split()[:40]))] * 150
    expected = reference_sample(rows, targets)
    assert {row[4] is None for row in expected if row[0] == 900} == {True, False}
    assert run_importance_sample(either_spark, tmp_path, rows, targets) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(n, "word " * 20) for n in range(19)]]
)
def test_samples_nothing_with_too_few_documents_and_empty_target(spark, tmp_path, rows):
    assert run_importance_sample(spark, tmp_path, rows, []) == reference_sample(
        rows, []
    )


def test_samples_documents_similar_to_target_and_preserves_columns(spark):
    rng = random.Random(2)
    topics = [random_text(rng, 30).split() for _ in range(4)]
    rows = [(n, " ".join(rng.choices(topics[n % 4], k=50))) for n in range(80)]
    target_df = make_documents_df(
        spark, [(0, " ".join(rng.choices(topics[3], k=5000)))]
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows), "rank", "drawn_id")
    sampled_df = select_sampled_documents(
        docs,
        resample(docs, Importance.fit(docs, target_df), SamplingConfig(share=0.25)),
    )
    assert collect_tuples(sampled_df, "doc_id", "rank") == [
        (n, "mine") for n in range(3, 80, 4)
    ]


@pytest.mark.parametrize("pivots", [1, 31])
def test_quickselect_matches_full_sort(spark, pivots):
    rng = random.Random(3)
    keys = [(rng.randint(-3, 3), rng.randint(-50, 50)) for _ in range(100)] + [
        (1, 7)
    ] * 50
    keys += [(INT64_MIN, INT64_MAX), (INT64_MAX, INT64_MIN)]
    df = spark.createDataFrame(pa.table(list(map(list, zip(*keys))), ["a", "b"]))
    keys.sort()
    for k in (1, 40, 110, len(keys)):
        assert find_kth_key(df, ["a", "b"], k, pivots) == keys[k - 1]
    k_within_tie = keys.index((1, 7)) + 9
    actual = collect_tuples(
        rank_smallest_k(df, ["a", "b"], k_within_tie, pivots), "rank", "a", "b"
    )
    assert actual == [(rank, *key) for rank, key in enumerate(keys[:k_within_tie], 1)]
    with pytest.raises(IndexError):
        find_kth_key(df, ["a", "b"], len(keys) + 1, pivots)
