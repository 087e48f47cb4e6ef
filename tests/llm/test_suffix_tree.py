"""Test suffix tree scores against a dictionary-based reference. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tallyrail.llm import split_table, suffix_tree
from tallyrail.llm.queries import language_model_scores
from tallyrail.llm.staging import staged
from tallyrail.llm.suffix_tree import SuffixTreeConfig, SuffixTree
from tallyrail.sources.folders import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples

END_TOKEN = ""


class ReferenceSuffixTree:
    """Pure-Python reference implementation that processes one token at a time."""

    def __init__(self, texts, config: SuffixTreeConfig):
        self.growth = config
        self.following = defaultdict(Counter)
        self.backoff = cache(self._backoff)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][token] += 1
        self.tokens = self.following[()].total()
        self.states = {()}
        for context, counts in list(self.following.items()):
            if (
                context
                and counts.total() >= config.least_count
                and self.diverges(context)
            ):
                self.states |= {context[start:] for start in range(len(context))}

    def steps(self, text):
        tokens = [END_TOKEN, *words(text, lower=True), END_TOKEN]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.growth.depth, 0) : i]), tokens[i]

    def stored(self, context):
        return [
            token
            for token, n in self.following[context].items()
            if n >= self.growth.least_count
        ]

    def chance(self, context, token):
        counts = self.following[context]
        if not context:
            return (counts[token] + 0.1) / (self.tokens + 0.1 * (len(counts) + 1))
        if counts[token] >= self.growth.least_count:
            return (counts[token] - self.growth.discount) / counts.total()
        return self.backoff(context) * self.chance(context[1:], token)

    def _backoff(self, context):
        leftover_mass, parent_leftover_mass = (
            1 - sum(self.chance(state, token) for token in self.stored(context))
            for state in (context, context[1:])
        )
        return leftover_mass / parent_leftover_mass

    def diverges(self, context):
        vocab = [*self.following[()], "an unknown word"]
        probs = [self.chance(context, token) for token in vocab]
        assert sum(probs) == pytest.approx(1)
        ratios = (
            prob / self.chance(context[1:], token) for prob, token in zip(probs, vocab)
        )
        kl_divergence = sum(
            prob * math.log(ratio) for prob, ratio in zip(probs, ratios)
        )
        size_penalty = self.growth.least_gain * (len(self.stored(context)) + 1)
        return self.following[context].total() * kl_divergence >= size_penalty

    def row(self, doc_id, text):
        steps = [
            (
                next(
                    history[n:]
                    for n in range(len(history) + 1)
                    if history[n:] in self.states
                ),
                token,
            )
            for history, token in self.steps(text)
        ]
        return (
            doc_id,
            len(steps),
            sum(token in self.following[()] for _, token in steps),
            self.tokens,
            pytest.approx(
                sum(math.log10(self.chance((), token)) for _, token in steps)
            ),
            pytest.approx(sum(math.log10(self.chance(*step)) for step in steps)),
            pytest.approx(sum(len(state) for state, _ in steps) / len(steps)),
        )


def random_phrases(rng: random.Random, count: int) -> str:
    """Generate text where the word after "of the" depends on the word before that bigram."""
    phrases = ["top of the hill", "End of the road", "the end", "a hill road"]
    sampled = (
        rng.choice(phrases) if rng.random() < 0.9 else random_text(rng, 1)
        for _ in range(count)
    )
    return " ".join(sampled)


def test_scores_use_longest_matching_suffix(either_spark, tmp_path):
    rng = random.Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS * 3,
        *[random_phrases(rng, rng.randint(1, 30)) for _ in range(80)],
    ]
    rows = [
        (None, "top of the"),
        *enumerate([*train_texts, "never seen", random_phrases(rng, 10_000)]),
    ]
    rows.append(rows[-1])
    reference = ReferenceSuffixTree(train_texts, SuffixTreeConfig())
    assert ("top", "of", "the") in reference.states and (
        "hill",
        "top",
        "of",
    ) not in reference.states

    suffix_tree.train(make_documents_df(either_spark, enumerate(train_texts))).save(
        str(tmp_path / "tree")
    )
    tree = SuffixTree.load(either_spark, str(tmp_path / "tree"))
    assert tree.nodes.count() == len(reference.states)
    docs = with_conflicting_columns(
        make_documents_df(either_spark, rows), "score", "row", "sums"
    )
    expected = [reference.row(*row) for row in rows]
    for broadcast_limit in (1_000_000, 20, 0):
        assert (
            collect_tuples(suffix_tree.score(docs, tree, broadcast_limit)) == expected
        )


def test_learns_rare_context_in_large_corpus(spark):
    train_texts = (
        ["filler " * 100_000] * 30 + ["toy kite falls"] * 100 + ["red kite soars"] * 5
    )
    reference = ReferenceSuffixTree(train_texts, SuffixTreeConfig())
    assert (
        reference.tokens > 3_000_000 and {("red",), ("red", "kite")} <= reference.states
    )

    tree = suffix_tree.train(make_documents_df(spark, enumerate(train_texts)))
    assert tree.nodes.count() == len(reference.states)
    rows = list(enumerate(["red kite soars", "red kite falls"]))
    for broadcast_limit in (1_000_000, 0):
        scores_df = suffix_tree.score(
            make_documents_df(spark, rows), tree, broadcast_limit
        )
        assert collect_tuples(scores_df) == [reference.row(*row) for row in rows]


def test_saturated_bloom_filters_do_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr(split_table, "_MOST_CELLS", 1)
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 300)] * 5 + [
        random_phrases(rng, 10) for _ in range(60)
    ]
    reference = ReferenceSuffixTree(texts, SuffixTreeConfig())
    docs = make_documents_df(spark, enumerate(texts))
    scores_df = suffix_tree.score(docs, suffix_tree.train(docs), 20)
    assert collect_tuples(scores_df) == [
        reference.row(*row) for row in enumerate(texts)
    ]


def test_lookup_keys_are_staged_one_batch_at_a_time(spark, monkeypatch):
    rng, staged_batches = random.Random(6), []
    texts = [random_phrases(rng, 10) for _ in range(200)]
    reference = ReferenceSuffixTree(texts, SuffixTreeConfig())
    docs = make_documents_df(spark, enumerate(texts))

    def staged_spy(df, lasting=False):
        staged_df = staged(df, lasting)
        if "wanted" in staged_df.columns:
            assert not any(Folder(spark, path).exists() for path, _ in staged_batches)
            staged_batches.append((staged_df.inputFiles()[0], staged_df.count()))
        return staged_df

    monkeypatch.setattr(suffix_tree, "staged", staged_spy)
    scores_df = suffix_tree.score(docs, suffix_tree.train(docs), 0)
    assert collect_tuples(scores_df) == [
        reference.row(*row) for row in enumerate(texts)
    ]
    assert max(count for _, count in staged_batches) < len(texts) / 2


def test_lookup_keys_are_deduplicated_for_repeated_phrases(spark, monkeypatch):
    rng, lookup_sizes = random.Random(7), Counter()
    train_texts = [random_phrases(rng, 10) for _ in range(60)]
    reference = ReferenceSuffixTree(train_texts, SuffixTreeConfig())
    tree = suffix_tree.train(make_documents_df(spark, enumerate(train_texts)))

    def staged_spy(df, lasting=False):
        staged_df = staged(df, lasting)
        if "wanted" in staged_df.columns:
            lookup_sizes[repeats] += sum(
                len(keys) for (keys,) in collect_tuples(staged_df, "wanted")
            )
        return staged_df

    monkeypatch.setattr(suffix_tree, "staged", staged_spy)
    for repeats in (1, 5):
        rows = list(enumerate(["top of the hill " * 3 * repeats] * 40 * repeats))
        scores_df = suffix_tree.score(
            make_documents_df(spark, rows, partitions=1), tree, 0
        )
        assert collect_tuples(scores_df) == [reference.row(*row) for row in rows]
    assert 0 < lookup_sizes[1] == lookup_sizes[5]


def test_training_reads_each_text_once_and_deletes_staged_tokens(spark, monkeypatch):
    rng, token_files = random.Random(8), []
    texts = [random_phrases(rng, 10) for _ in range(60)]
    docs = make_documents_df(spark, enumerate(texts))
    rows_read = spark.sparkContext.accumulator(0)
    batch_size = spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def staged_spy(df, lasting=False):
        if not token_files:
            token_files.extend(df.inputFiles())
        if "inherited" in df.columns:
            assert not any(Folder(spark, path).exists() for path in token_files)
        return staged(df, lasting)

    suffix_tree.train(
        docs.mapInArrow(count_rows, docs.schema), SuffixTreeConfig(depth=1)
    )
    assert rows_read.value == len(texts)
    monkeypatch.setattr(suffix_tree, "staged", staged_spy)
    assert suffix_tree.train(docs).nodes.count() == len(
        ReferenceSuffixTree(texts, SuffixTreeConfig()).states
    )
    assert (
        token_files
        and spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == batch_size
    )


def test_outperforms_unigram_baseline_on_held_out_texts(spark, tmp_path):
    rng = random.Random(3)
    texts = {doc_id: random_phrases(rng, 20) for doc_id in range(-50, 150)}
    make_documents_df(spark, texts.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_dicts(language_model_scores(spark, str(tmp_path)))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_tokens = sum(
        len(words(texts[doc_id])) + 1 for doc_id in texts.keys() - held_out_ids
    )
    assert {row["doc_id"] for row in rows if row["held_out"]} == held_out_ids
    assert {row["train_tokens"] for row in rows} == {train_tokens}
    assert all(
        0.8 * row["base_score"] < row["score"] < 0 for row in rows if row["held_out"]
    )


def test_train_and_score_handle_empty_input(spark):
    tree = suffix_tree.train(make_documents_df(spark, []))
    assert collect_tuples(suffix_tree.score(make_documents_df(spark, []), tree)) == []
    assert collect_tuples(
        suffix_tree.score(make_documents_df(spark, [(1, "a")]), tree)
    ) == [(1, 2, 0, 0, 0, 0, 0)]
