"""A word-level probabilistic suffix tree language model.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). Each node is a context of preceding
words, and its parent is the same context without the oldest word. The corpus is tokenized and
hashed once, and the tree is then built one level per pass over the tokens:

* A context is a candidate if it occurs at least ``least_count`` times, regardless of corpus size.
* Its next-word distribution is smoothed by absolute discounting. The discounted mass goes to all
  other words in proportion to the parent's distribution. The root uses additive smoothing.
* It is retained if this distribution diverges enough from its parent's, or if any of its
  descendants is retained.

A word is scored using the longest retained suffix of the preceding words. Its probability in that
state is the product, along the path from the root, of each node's backoff factor and the node's
*lift* for the word, if any. Nodes and lifts grow with the corpus, so they are kept as DataFrames:
the most frequent entries are broadcast, and each chunk of texts looks up the rest once per key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    ln,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tallyrail.llm.arrays import (
    pack_segments,
    to_struct_array,
    run_offsets,
    unpack_segments,
)
from tallyrail.llm.bundled_table import (
    REQUEST_SCHEMA,
    BucketedTable,
    bundled,
    build_lookup_requests,
)
from tallyrail.llm.split_table import (
    KEYS_PER_STRETCH,
    KeyBloomFilter,
    SplitTable,
    TableHead,
)
from tallyrail.llm.staging import single_row_scan_batches, staged, staged_blocks
from tallyrail.llm.tasks import apply_text_udf
from tallyrail.llm.token_blocks import read_blocks, build_token_blocks
from tallyrail.llm.words import (
    extend_ngram_hash,
    extend_ngram_hash_column,
    hash_strings,
    hash_words,
    rotate_hashes,
    windows,
)
from tallyrail.plans.hot_keys import get_shuffle_partitions
from tallyrail.sources.scratch import ScratchSpace

# End-of-text token, also the context of a text's first word. Safe because words are never empty.
_END = hash_strings(pa.array([""]))
_ROOT = 0

# Counts are shuffled in hash buckets ("bundles"). A task holds one bucket in memory at a time.
_LEAST_BUNDLES_PER_PARTITION = 8
_PAIRS_PER_BUNDLE = 2_000_000
_COUNTED = {"context": np.int64, "word": np.int64, "count": np.int32}

# The largest shuffles run in this many sequential waves, freeing disk space after each one.
_WAVES = 4


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for training a suffix tree.

    A context stores the words that follow it at least ``least_count`` times. It passes the
    divergence test if its count times its Kullback-Leibler divergence from the parent is at least
    ``least_gain`` nats per stored probability. Sampling noise alone gives about half a nat.
    """

    depth: int = 3
    least_count: int = 5
    least_gain: float = 2.0
    discount: float = 0.75
    pseudo_count: float = 0.1

    def __post_init__(self):
        if self.pseudo_count <= 0 or not 0 < self.discount < 1:
            raise ValueError("pseudo_count must be positive, discount in (0, 1)")


@dataclass(frozen=True)
class SuffixTree:
    """A trained tree. Words and contexts are 64-bit hashes, and all factors are in log10.

    ``nodes`` has the ``depth``, ``context``, ``total`` count and ``backoff`` of the root and every
    retained context. ``lifts`` has the ``depth``, ``key``, ``count`` and lift (``value``) of each
    stored (context, word) pair.
    """

    nodes: DataFrame
    lifts: DataFrame

    def save(self, folder: str) -> None:
        """Write the tree to a new folder as Parquet."""
        self.nodes.write.parquet(f"{folder}/nodes")
        self.lifts.write.parquet(f"{folder}/lifts")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SuffixTree:
        """Read a saved tree."""
        return cls(
            spark.read.parquet(f"{folder}/nodes"), spark.read.parquet(f"{folder}/lifts")
        )


def train(docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()) -> SuffixTree:
    """Train a tree on the full texts, tokenized as ASCII-lowercased words plus an end token.

    A null or empty text contributes only the end token, and rows are not deduplicated. Empty input
    gives a tree that assigns probability 1 to the unknown word. Other columns are ignored.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark), ExitStack() as blocks_scope:
        blocks = blocks_scope.enter_context(
            staged_blocks(build_token_blocks(docs, _hash_tokens))
        )
        (n_tokens,) = blocks.agg(coalesce(F.sum("n_tokens"), lit(0))).first()
        word_counts = _count_successors(blocks, n_tokens, 0, None, 1)
        smoothed_total = n_tokens + config.pseudo_count * (word_counts.count() + 1)
        root_backoff = math.log10(config.pseudo_count / smoothed_total)
        root = spark.range(1).select(
            lit(0).alias("depth"),
            lit(_ROOT).cast("bigint").alias("context"),
            lit(n_tokens).cast("bigint").alias("total"),
            lit(root_backoff).alias("backoff"),
        )
        unigrams = word_counts.withColumns(
            {
                "depth": lit(0),
                "parent": lit(None).cast("bigint"),
                "total": lit(n_tokens).cast("bigint"),
                "chance": (col("count") + config.pseudo_count) / smoothed_total,
            }
        )
        successors = _build_smoothed_probabilities(blocks, n_tokens, unigrams, config)
        blocks_scope.close()

        parent_probs = successors.where(col("depth") < config.depth).select(
            col("context").alias("parent"), "word", col("chance").alias("inherited")
        )
        joined_probs = staged(
            successors.where("depth > 0").join(parent_probs, ["parent", "word"])
        )
        nodes = staged(
            root.unionByName(_prune_candidates(joined_probs, config)), lasting=True
        )

        # The root stores every word, so it would be a hot key in the join.
        root_probs = unigrams.withColumns(
            {"inherited": lit(1.0), "backoff": lit(root_backoff)}
        )
        non_root_probs = joined_probs.join(
            nodes.select("context", "backoff"), "context"
        )
        lifts = non_root_probs.unionByName(root_probs).select(
            "depth",
            _key().alias("key"),
            "count",
            (log10(col("chance") / col("inherited")) - col("backoff")).alias("value"),
        )
        return SuffixTree(nodes, staged(lifts, lasting=True))


def score(
    docs: DataFrame, tree: SuffixTree, broadcast_lifts: int = 1_000_000
) -> DataFrame:
    """Return the log10 probability of the full text for each row of ``docs``.

    The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (unigram score), ``score``, and ``mean_depth`` of the
    states used. ``broadcast_lifts`` affects memory and speed, not the result.

    A null or empty text is scored as a single end token. Duplicate rows and rows with a null id are
    scored like any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    root = tree.nodes.where("depth = 0").first()
    (depth,) = tree.nodes.agg(F.max("depth")).first()
    with ScratchSpace(spark):
        factors = SplitTable.of(
            staged(_build_factor_table(tree)), ["lift", "backoff"], broadcast_lifts
        )
        partial_sums = apply_text_udf(
            spark,
            partial(_sum_factors, factors.head, depth, root["backoff"]),
            "n_tokens bigint, n_known bigint, base_score double, score double, depths bigint, "
            + REQUEST_SCHEMA,
        )
        wave_id = pmod(xxhash64("doc_id"), lit(_WAVES))
        wave_dfs = [docs.where(wave_id == i) for i in range(_WAVES)]
        max_lookups = _estimate_max_words(docs) * (depth + 1) // _WAVES
        with bundled(_build_score_terms(factors.tail), max_lookups) as tail:
            scores = [
                _finalize_scores(df, partial_sums, tail, root["total"])
                for df in wave_dfs
            ]
        return reduce(DataFrame.unionByName, scores)


def _finalize_scores(
    docs: DataFrame, partial_sums: Column, tail: BucketedTable, train_tokens: int
) -> DataFrame:
    """Add the terms from ``tail`` to ``partial_sums``, then free the staged lookup requests."""
    with ScratchSpace(docs.sparkSession):
        sums_df = docs.select("doc_id", partial_sums.alias("sums")).select(
            "doc_id", "sums.*"
        )
        indexed_df = staged(sums_df.withColumn("row", monotonically_increasing_id()))

        def add_tail_sum(name: str) -> Column:
            tail_sum = coalesce(f"more_{name}", lit(0)).cast(
                indexed_df.schema[name].dataType
            )
            return (col(name) + tail_sum).alias(name)

        scores = indexed_df.join(tail.sums(indexed_df), "row", "left")
        scores = scores.select(
            "doc_id",
            "n_tokens",
            add_tail_sum("n_known"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            add_tail_sum("base_score"),
            add_tail_sum("score"),
            (add_tail_sum("depths") / col("n_tokens")).alias("mean_depth"),
        )
        return staged(scores, lasting=True)


def _build_factor_table(tree: SuffixTree) -> DataFrame:
    """Merge nodes and lifts into one table keyed by n-gram, so one lookup returns both.

    Each row has the last token's ``lift`` and, if the n-gram is a node, the next one's ``backoff``.
    """
    lifts = tree.lifts.select(
        "key", (col("depth") + 1).alias("length"), "count", col("value").alias("lift")
    )
    nodes = tree.nodes.where("depth > 0").withColumnsRenamed(
        {"context": "key", "depth": "length", "total": "count"}
    )
    return (
        lifts.unionByName(nodes, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            coalesce(F.max("lift"), lit(0.0)).alias("lift"),
            *[F.max(name).alias(name) for name in ("backoff", "length", "count")],
        )
    )


def _build_score_terms(factors: DataFrame) -> DataFrame:
    """Return each key's per-occurrence contribution to a text's totals."""
    is_unigram = col("length") == 1
    return factors.select(
        "key",
        is_unigram.cast("tinyint").alias("more_n_known"),
        when(is_unigram, col("lift")).otherwise(0.0).alias("more_base_score"),
        (col("lift") + coalesce("backoff", lit(0.0))).alias("more_score"),
        col("backoff").isNotNull().cast("tinyint").alias("more_depths"),
    )


def _build_smoothed_probabilities(
    blocks: DataFrame, n_tokens: int, unigrams: DataFrame, config: SuffixTreeConfig
) -> DataFrame:
    """Return each stored word's smoothed probability (``chance``) for the root and candidates."""
    is_frequent = col("count") >= config.least_count
    levels = [unigrams]
    for depth in range(1, config.depth + 1):
        ngrams = levels[-1].where(is_frequent).withColumn("key", _key())
        if not (n_ngrams := ngrams.count()):
            break
        is_valid_context = lit(depth == 1) | (col("word") != _END.view(np.int64).item())
        suffix = coalesce(
            extend_ngram_hash_column(col("parent"), col("word")), lit(_ROOT)
        )
        candidates = ngrams.where(is_valid_context).select(
            col("key").alias("context"),
            suffix.alias("parent"),
            col("count").alias("total"),
        )
        bloom_filter = KeyBloomFilter.of(ngrams, n_ngrams)
        counts = _count_successors(
            blocks, n_tokens, depth, bloom_filter, config.least_count
        )
        probability = (col("count") - config.discount) / col("total")
        level = staged(counts.join(candidates, "context"))
        levels.append(level.withColumns({"depth": lit(depth), "chance": probability}))
    return reduce(DataFrame.unionByName, levels)


def _prune_candidates(joined_probs: DataFrame, config: SuffixTreeConfig) -> DataFrame:
    """Return the candidates that pass the divergence test, and their ancestors."""
    backoff_mass = 1 - F.sum(col("count") - config.discount) / col("total")
    backoff = backoff_mass / (1 - F.sum("inherited"))
    stored_divergence = F.sum(col("chance") * ln(col("chance") / col("inherited")))
    gain = col("total") * (stored_divergence + backoff_mass * ln(backoff))
    candidates = staged(
        joined_probs.groupBy("depth", "context", "parent", "total").agg(
            log10(backoff).alias("backoff"),
            (gain >= config.least_gain * (count("*") + 1)).alias("diverges"),
        )
    )
    generations = [candidates.where("diverges")]
    for _ in range(1, config.depth):
        parents = generations[-1].select(col("parent").alias("context")).distinct()
        generations.append(candidates.join(parents, "context", "left_semi"))
    retained = reduce(DataFrame.unionByName, generations)
    return retained.select("depth", "context", "total", "backoff").distinct()


def _count_successors(
    blocks: DataFrame,
    n_tokens: int,
    depth: int,
    frequent: KeyBloomFilter | None,
    least_count: int,
) -> DataFrame:
    """Count the words after each ``depth``-token context, dropping counts below ``least_count``.

    Below the root, ``frequent`` is a Bloom filter of the frequent n-grams of that length. A
    (context, word) pair can be frequent only if its prefix and suffix are, so others are skipped.

    Tasks pre-aggregate their counts and shuffle them as packed buckets, which takes far fewer bytes
    than one row per pair. Bucketing on both context and word avoids skew from common words. Most
    pairs are rare and are dropped before becoming rows. Each wave scans all texts and counts its
    own range of buckets. The filter is more selective at deeper levels, so they need fewer waves.
    """
    spark = blocks.sparkSession
    min_buckets = get_shuffle_partitions(spark) * _LEAST_BUNDLES_PER_PARTITION
    n_buckets = max(n_tokens // _PAIRS_PER_BUNDLE, min_buckets)
    waves = max(_WAVES // depth, 1) if depth else 1
    count_fn = partial(
        _count_by_bucket, depth, spark.sparkContext.broadcast(frequent), n_buckets
    )
    wave_counts = [
        blocks.mapInArrow(
            partial(count_fn, wave, waves),
            "bundle int, context binary, word binary, count binary",
        )
        .repartition("bundle")
        .sortWithinPartitions("bundle")
        .mapInArrow(
            partial(_aggregate_buckets, least_count),
            "context bigint, word bigint, count bigint",
        )
        for wave in range(waves)
    ]
    with single_row_scan_batches(spark):
        return reduce(DataFrame.unionByName, map(staged, wave_counts))


def _aggregate_buckets(
    least_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[tuple[int, list[np.ndarray]]]:
        for batch in batches:
            bucket_ids = batch["bundle"].to_numpy()
            columns = [
                unpack_segments(batch[name], dtype) for name, dtype in _COUNTED.items()
            ]
            for start, end in pairwise(run_offsets(bucket_ids).tolist()):
                segments = [
                    values[offsets[start] : offsets[end]] for values, offsets in columns
                ]
                yield bucket_ids[start], segments

    for _, bucket in groupby(iter_partial_counts(), itemgetter(0)):
        tables, n_buffered = [], 0
        for _, table in bucket:
            tables.append(table)
            n_buffered += len(table[0])
            # A frequent pair arrives once per text chunk, so merge incrementally to limit memory.
            if n_buffered > _PAIRS_PER_BUNDLE:
                tables, n_buffered = [_merge_counts(tables)], 0
        yield pa.record_batch(_merge_counts(tables, least_count), list(_COUNTED))


def _merge_counts(
    tables: list[list[np.ndarray]], least_count: int = 1
) -> list[np.ndarray]:
    contexts, words, counts = map(np.concatenate, zip(*tables))
    keys = extend_ngram_hash(contexts.view(np.uint64), words.view(np.uint64))
    codes, unique_keys = pd.factorize(keys, size_hint=len(keys))
    indices = np.empty(len(unique_keys), np.intp)
    indices[codes] = np.arange(len(codes))
    totals = np.bincount(codes, counts)
    frequent_codes = np.flatnonzero(totals >= least_count)
    indices = indices[frequent_codes]
    return [contexts[indices], words[indices], totals[frequent_codes].astype(np.int64)]


def _count_by_bucket(
    depth: int,
    frequent: Broadcast[KeyBloomFilter | None],
    bundles: int,
    wave: int,
    waves: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for hashes, codes in read_blocks(batches):
        if depth:
            contexts, words = _extract_context_word_pairs(
                hashes, codes, depth, frequent.value, wave, waves
            )
        else:
            contexts = np.full_like(hashes, _ROOT)
            words = hashes
        keys = extend_ngram_hash(contexts, words)
        bucket_ids = _assign_hash_buckets(keys, bundles)
        order = _approximate_argsort(bucket_ids, contexts, words)
        key_offsets = run_offsets(keys.take(order))
        first_indices = order.take(key_offsets[:-1])
        counts = (
            np.diff(key_offsets) if depth else np.bincount(codes).take(first_indices)
        )
        bucket_offsets = run_offsets(bucket_ids.take(first_indices))
        yield pa.record_batch(
            {
                "bundle": bucket_ids[first_indices[bucket_offsets[:-1]]].astype(
                    np.int32
                ),
                "context": pack_segments(contexts.take(first_indices), bucket_offsets),
                "word": pack_segments(words.take(first_indices), bucket_offsets),
                "count": pack_segments(counts.astype(np.int32), bucket_offsets),
            }
        )


def _extract_context_word_pairs(
    hashes: np.ndarray,
    codes: np.ndarray,
    depth: int,
    frequent: KeyBloomFilter,
    wave: int,
    waves: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's (context, word) pairs that belong to ``wave`` and pass the Bloom filter."""
    padded_codes = np.pad(codes, (depth, 0), "wrap")
    contexts = []
    words = []
    for start in range(0, len(codes), KEYS_PER_STRETCH):
        tokens = hashes.take(padded_codes[start : start + KEYS_PER_STRETCH + depth])
        # N-gram i is the context of token i, and n-gram i + 1 ends with that token.
        ngrams = windows(tokens, depth)
        tokens = tokens[depth:]
        indices = np.flatnonzero(
            _assign_hash_buckets(extend_ngram_hash(ngrams[:-1], tokens), waves) == wave
        )
        for keys in (ngrams[:-1], ngrams[1:]):
            indices = indices.compress(frequent.passes(keys.take(indices)))
        contexts.append(ngrams.take(indices))
        words.append(tokens.take(indices))
    return np.concatenate(contexts), np.concatenate(words)


def _assign_hash_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each hash to one of ``n_buckets`` equal-width ranges."""
    return (keys >> 32) * n_buckets >> 32


def _approximate_argsort(
    bundle: np.ndarray, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return indices sorted by bucket, then by the low bits of the context and word hashes.

    The sort key and index are packed into one integer, which sorts far faster than rows. Pairs that
    collide on those bits may be emitted as several partial counts, which are summed downstream.
    """
    index_bits = len(words).bit_length()
    bits = (64 - index_bits - int(bundle.max(initial=0)).bit_length()) // 2
    sort_keys = (bundle << bits | contexts & (2**bits - 1)) << bits | words & (
        2**bits - 1
    )
    sort_keys = sort_keys << index_bits | np.arange(len(words), dtype=np.uint64)
    sort_keys.sort()
    return (sort_keys & (2**index_bits - 1)).view(np.int64)


def _sum_factors(
    factors: Broadcast[TableHead], depth: int, root_backoff: float, texts: pa.Array
) -> pa.Array:
    """Sum the broadcast factors for each text and build lookup requests for the rest.

    A text's own end token supplies the backoff for its first word, whose context is an end token.
    """
    tokens, lengths = _tokenize(texts)
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    sum_by_text = partial(np.bincount, minlength=len(texts))
    positions, ngrams = np.arange(len(tokens)), tokens
    lifts = []
    backoffs = []
    hit_counts = []
    node_counts = []
    request_keys = []
    request_rows = []
    for lag in range(depth + 1):
        if lag:
            ngrams = ngrams ^ rotate_hashes(
                tokens.take(positions - lag, mode="wrap"), lag
            )
        hits, (lift, backoff), tail_candidates = factors.value.find(ngrams)
        hit_rows = text_indices[positions[hits]]
        is_node = ~np.isnan(backoff)
        lifts.append(sum_by_text(hit_rows, lift))
        backoffs.append(sum_by_text(hit_rows[is_node], backoff[is_node]))
        hit_counts.append(sum_by_text(hit_rows))
        node_counts.append(sum_by_text(hit_rows[is_node]))
        request_keys.append(ngrams[tail_candidates])
        request_rows.append(text_indices[positions[tail_candidates]])
        # An n-gram can have factors only if its suffix (without the oldest token) does.
        active = np.concatenate([hits, tail_candidates])
        positions = positions[active]
        ngrams = ngrams[active]
    return to_struct_array(
        n_tokens=lengths,
        n_known=hit_counts[0],
        base_score=lengths * root_backoff + lifts[0],
        score=lengths * root_backoff + sum(lifts) + sum(backoffs),
        depths=sum(node_counts),
        **build_lookup_requests(
            np.concatenate(request_keys), np.concatenate(request_rows), len(texts)
        ),
    )


def _estimate_max_words(docs: DataFrame) -> int:
    """Estimate the maximum word count, assuming at least two bytes per word including its space."""
    (total_bytes,) = docs.agg(F.sum(octet_length(col("text").cast("string")))).first()
    return (total_bytes or 0) // 2


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count of each text.

    Callers treat the hashes as a circular array, in which the last text precedes the first.
    """
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    return np.insert(hashes, offsets[1:], _END), np.diff(offsets) + 1


def _hash_tokens(texts: pa.Array) -> np.ndarray:
    return _tokenize(texts)[0]


def _key() -> Column:
    return extend_ngram_hash_column(col("context"), col("word"))
