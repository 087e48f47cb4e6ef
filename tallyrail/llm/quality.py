"""Quality filtering: two hard rules, then an isolation forest over each text's rule statistics.

Texts are scanned once and only their statistics are retained. The forest is fitted on a bounded
sample, as is standard for isolation forests. Its threshold is calibrated on all labelled rows.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, floor, greatest, lit, xxhash64

from tallyrail.llm.arrays import to_struct_array, sums_by_segment
from tallyrail.llm.isolation_forest import IsolationForest
from tallyrail.llm.staging import hint_build_side, staged
from tallyrail.llm.tasks import apply_text_udf
from tallyrail.llm.words import WORD_PATTERN, EncodedWords, windows
from tallyrail.sources.scratch import ScratchSpace

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
    "n_marked_words",
    "n_plain_words",
)

_SCORE_STEPS = 1000

# Prevents small counts from inflating a ratio, such as one duplicate line out of three.
_MIN_DENOMINATOR = 10


@dataclass(frozen=True)
class QualityRules:
    """Settings for the hard rules, the isolation forest and threshold calibration.

    The forest is fitted on at most ``trees * tree_rows`` documents. Trees are small because
    low-quality documents form clusters and would mask each other in a larger sample. Calibration
    minimizes total cost, where rejecting a good document costs ``loss_cost`` and keeping a bad one
    costs 1. Unless the labels bound the threshold on both sides, the minimum-cost threshold closest
    to ``prior_threshold`` is used.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    trees: int = 400
    tree_rows: int = 32
    loss_cost: float = 2.0
    prior_threshold: float = 0.65
    seed: int = 0


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``base_failed``, ``anomaly_score`` and ``kept`` per row.

    ``base_failed`` flags a hard rule violation: too few words, or too many words in repeated
    trigrams. Other rows are kept if their score is below ``threshold``, which is also returned as a
    column. ``labels`` contains ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Null, empty and blank texts have no words and fail. Long texts are not truncated, and the forest
    uses only ratios. Identical texts get identical results. Duplicate rows and rows with a null id
    are evaluated normally. Null labels are ignored, and conflicting labels resolve to bad. Empty
    input gives empty output. Other columns are ignored.
    """
    return _score_and_classify(docs, labels, rules).drop("text_hash")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    rejected = (
        _score_and_classify(docs, labels, rules)
        .where("NOT kept")
        .select("doc_id", "text_hash")
    )
    same_id = docs["doc_id"].eqNullSafe(rejected["doc_id"])
    same_text = xxhash64(docs["text"]) == rejected["text_hash"]
    return docs.join(hint_build_side(rejected), same_id & same_text, "left_anti")


def rule_statistics(texts: pa.Array) -> pa.Array:
    """Compute the ``STATISTICS`` for each text.

    Only lines containing a word are counted. A word is *upper* if it has uppercase letters and no
    lowercase ones, *marked* if it ends in a non-alphanumeric character, and *plain* if it looks
    like ordinary prose.
    """
    words = EncodedWords.of(texts)
    n_lines, n_distinct_lines = _count_lines(texts)

    def count_matching_words(pattern: str) -> np.ndarray:
        return words.total(pc.match_substring_regex(words.vocabulary, pattern))

    return to_struct_array(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.vocabulary)),
        n_symbols=words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_upper_words=words.total(pc.utf8_is_upper(words.vocabulary)),
        n_letterless_words=words.counts - count_matching_words(r"\pL"),
        n_marked_words=count_matching_words(r"[^\pL\pM\pN]$"),
        n_plain_words=count_matching_words(
            r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*[\"')’”]?[.,;:!?]?$"
        ),
    )


def calibrate_threshold(
    scored: DataFrame, labels: DataFrame, rules: QualityRules
) -> float:
    """Return the threshold that minimizes misclassification cost on all labelled rows.

    Ties resolve to the middle candidate if the labels bound the threshold on both sides, and to the
    one closest to ``rules.prior_threshold`` otherwise.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.min("quality").cast("int") > 0).alias("good")
    )
    score_bin = floor(col("anomaly_score") * _SCORE_STEPS).alias("step")
    labelled = scored.select("doc_id", score_bin).join(doc_labels.dropna(), "doc_id")
    counts = np.zeros((2, _SCORE_STEPS + 1))
    for is_good, bin_index, n_rows in (
        labelled.groupBy("good", "step").count().collect()
    ):
        counts[int(is_good), bin_index] = n_rows
    bad_kept, good_kept = counts.cumsum(axis=1)
    cost = bad_kept + rules.loss_cost * (good_kept[-1] - good_kept)
    candidates = (np.flatnonzero(cost == cost.min()) + 1) / _SCORE_STEPS
    is_bounded = min(cost[0], cost[-1]) > cost.min()
    return float(
        candidates[
            (
                len(candidates) // 2
                if is_bounded
                else abs(candidates - rules.prior_threshold).argmin()
            )
        ]
    )


def _score_and_classify(
    docs: DataFrame, labels: DataFrame | None, rules: QualityRules
) -> DataFrame:
    spark = docs.sparkSession
    n_words = col("n_words")
    counts = apply_text_udf(
        spark, rule_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.most_repeat_percent * n_words
    with ScratchSpace(spark):
        doc_stats = staged(
            docs.select(
                "doc_id", xxhash64("text").alias("text_hash"), counts.alias("counts")
            )
            .select("doc_id", "text_hash", "counts.*")
            .withColumn("base_failed", (n_words < rules.least_words) | too_repetitive)
        )
        forest = _fit_forest(doc_stats.where("NOT base_failed"), rules)

        @arrow_udf("double")
        def anomaly_score(features: pa.Array) -> pa.Array:
            return pa.array(
                forest.scores(features.flatten().to_numpy().reshape(len(features), -1))
            )

        score = anomaly_score(array(*_features()))
        scored = staged(doc_stats.withColumn("anomaly_score", score), lasting=True)
    threshold = rules.prior_threshold
    if labels is not None:
        threshold = calibrate_threshold(scored.where("NOT base_failed"), labels, rules)
    is_kept = ~col("base_failed") & (col("anomaly_score") < threshold)
    return scored.withColumns({"kept": is_kept, "threshold": lit(threshold)})


def _fit_forest(doc_stats: DataFrame, rules: QualityRules) -> IsolationForest:
    """Fit the forest on the distinct texts with the lowest hashes, so duplicates count once."""
    sample_size = rules.trees * rules.tree_rows
    distinct = staged(doc_stats.select("text_hash", *STATISTICS).distinct())
    # Hashes are uniform, so prefilter to about twice the sample size to avoid a full sort.
    fraction = 2 * sample_size / max(distinct.count(), 1)
    candidates = distinct.where(
        col("text_hash") <= min(int(fraction * 2**64), 2**64 - 1) - 2**63
    )
    sample = (
        candidates.orderBy("text_hash")
        .limit(sample_size)
        .select(*_features())
        .toArrow()
    )
    matrix = np.column_stack([column.to_numpy() for column in sample.columns])
    return IsolationForest.fit(matrix, rules.trees, rules.tree_rows, rules.seed)


def _features() -> list[Column]:
    """Build length-normalized feature columns as ratios between 0 and 1."""
    ratios = [
        ("n_words", "word_chars"),
        ("n_symbols", "word_chars"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
        ("n_upper_words", "n_words"),
        ("n_letterless_words", "n_words"),
        ("n_marked_words", "n_words"),
        ("n_plain_words", "n_words"),
    ]
    return [
        col(numer) / greatest(denom, lit(_MIN_DENOMINATOR)) for numer, denom in ratios
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return total and distinct line counts per text, ignoring lines without a word."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_line_text_indices = pd.unique(text_indices << 32 | line_codes) >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_line_text_indices, minlength=len(texts)
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    ngram_hashes = windows(words.hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.owners[: len(ngram_hashes)] == words.owners[REPEAT_WINDOW - 1 :]
    )
    text_ngram_keys = ngram_hashes[starts] + words.owners[starts].astype(np.uint64)
    starts = starts[pd.Index(text_ngram_keys).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return sums_by_segment(is_repeated, words.bounds)
