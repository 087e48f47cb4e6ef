"""Select the documents most similar to a target dataset using importance resampling.

Based on Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance
Resampling" (2023). The corpus and target are each modelled as a bag of hashed n-grams. A document's
weight is its log-likelihood ratio, summed from per-bucket log ratios. Taking the highest weights
after adding Gumbel noise samples without replacement in proportion to the likelihood ratios.

Texts are scanned twice and never shuffled. Weights and noise are integers in thousandths of a nat,
so sums are exact and the sample is independent of partitioning.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    substring,
)

from tallyrail.llm.arrays import to_struct_array, sums_by_segment
from tallyrail.llm.ngram_buckets import NgramHasher
from tallyrail.llm.quickselect import rank_smallest_k
from tallyrail.llm.staging import hint_build_side, staged
from tallyrail.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    iter_chunk_slices,
    sanitized_text,
)
from tallyrail.sources.scratch import ScratchSpace

_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class SamplingConfig:
    """Sample a fraction (``share``) of documents with ``least_words`` or more words, rounded down."""

    share: float = 0.05
    least_words: int = 20
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.share <= 1:
            raise ValueError("share must be between 0 and 1")

    def size(self, n_eligible: int) -> int:
        """Return the sample size for ``n_eligible`` documents."""
        return math.floor(Fraction(str(self.share)) * n_eligible)

    def noise(self) -> Column:
        """Return deterministic Gumbel noise derived only from the seed and ``doc_id``."""
        digest = sha2(concat(lit(f"{self.seed}:"), col("doc_id").cast("string")), 256)
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
        return floor(-_UNITS_PER_NAT * ln(-ln(uniform)))


@dataclass(frozen=True)
class Importance:
    """Importance model holding the target-to-corpus log-likelihood ratio of each feature bucket."""

    ngrams: NgramHasher
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, ngrams: NgramHasher = NgramHasher()
    ) -> "Importance":
        """Fit the model on the ``text`` feature counts of both tables, with add-one smoothing.

        Null and empty texts have no features, and duplicate rows are counted each time. A table
        with no features yields a uniform distribution. Other columns are ignored.
        """
        corpus_counts, target_counts = (
            _bucket_counts(df, ngrams) + 1.0 for df in (docs, target)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        log_ratios = [
            math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios.tolist()
        ]
        return cls(ngrams, np.array(log_ratios, np.int32))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features`` and log importance ``weight`` per row."""
        schema = "n_words bigint, n_features bigint, weight bigint"
        stats = apply_text_udf(docs.sparkSession, self._weigh, schema).alias("weighed")
        return docs.select(col("doc_id").cast("bigint"), stats).select(
            "doc_id", "weighed.*"
        )

    def _weigh(self, texts: pa.Array) -> pa.Array:
        words = self.ngrams.words(texts)
        feature_counts, log_ratios = np.zeros((2, len(words.codes)), np.int64)
        for buckets, is_valid in self.ngrams.features(words):
            feature_counts += is_valid
            log_ratios += self.gains[buckets] * is_valid
        return to_struct_array(
            n_words=words.counts,
            n_features=sums_by_segment(feature_counts, words.bounds),
            weight=sums_by_segment(log_ratios, words.bounds),
        )


def resample(
    docs: DataFrame, importance: Importance, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return each row's ``Importance.weigh`` columns, noisy ``score``, and ``rank`` if sampled.

    Ranks are 1-based by descending score, with ties broken by lowest id. Null and empty texts have
    weight 0, and long texts are not truncated. Duplicate rows are separate candidates that tie and
    get consecutive ranks. Rows with a null id have a null score and are never sampled. Empty input
    gives empty output. Other columns are ignored.
    """
    with ScratchSpace(docs.sparkSession):
        extra_cols = {
            "score": col("weight") + config.noise(),
            "row": monotonically_increasing_id(),
        }
        scored = staged(importance.weigh(docs).withColumns(extra_cols))
        eligible = scored.filter(col("n_words") >= config.least_words).dropna(
            subset="doc_id"
        )
        keys = staged(eligible.select((-col("score")).alias("lack"), "doc_id", "row"))
        sampled = rank_smallest_k(keys, keys.columns, config.size(keys.count())).select(
            "row", "rank"
        )
        return staged(scored.join(sampled, "row", "left").drop("row"), lasting=True)


def select_sampled_documents(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids sampled by ``resample``, preserving all columns."""
    ids = (
        resampled.dropna(subset="rank")
        .select(col("doc_id").alias("drawn_id"))
        .distinct()
    )
    ids = staged(ids, lasting=True)
    return docs.join(
        hint_build_side(ids), docs["doc_id"] == ids["drawn_id"], "left_semi"
    )


def _bucket_counts(docs: DataFrame, ngrams: NgramHasher) -> np.ndarray:
    texts = docs.select(sanitized_text().alias("text"))
    counts = np.zeros(ngrams.buckets, np.int64)
    partial_counts = map_batches(
        texts, partial(_count_buckets, ngrams), "bucket bigint, count bigint"
    )
    with ScratchSpace(docs.sparkSession):
        totals = staged(
            partial_counts.groupBy("bucket").agg(F.sum("count").alias("count"))
        ).toArrow()
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _count_buckets(ngrams: NgramHasher, batches: Batches) -> Batches:
    counts = np.zeros(ngrams.buckets, np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            for buckets, is_valid in ngrams.features(
                ngrams.words(batch["text"][chunk])
            ):
                counts += np.bincount(buckets[is_valid], minlength=ngrams.buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
    )
