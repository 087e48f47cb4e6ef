"""Deduplicate passages across documents using a depth-limited suffix sort.

Based on Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Whether a
window is a duplicate depends only on the first bytes of its suffix, so suffixes are sorted only to
that depth and no corpus-wide suffix array is needed:

1. Assign each window a partition key, ``route``, shared by all its copies (see ``segments``).
2. Sort by route in Spark, as the most significant digit. Tasks then radix sort the bytes (see
   ``suffix_sort``), and the remaining groups are exactly the windows shared between documents.
3. In each group, mark all windows except those with the lowest ``doc_id`` as duplicates. Merge the
   duplicates into spans and remove them.

Hashes are used only for partitioning. Windows are compared byte for byte.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyrail.llm.arrays import lengths_to_offsets, to_byte_buffer, run_offsets
from tallyrail.llm.segments import SEGMENT_SCHEMA, deal
from tallyrail.llm.staging import hint_build_side, staged
from tallyrail.llm.suffix_sort import find_shared_windows
from tallyrail.llm.tasks import Batches, map_batches, sanitized_text
from tallyrail.sources.scratch import ScratchSpace

# Caps the hot anchor list sent to tasks. Anchors beyond the cap have a smaller share of segments.
MAX_HOT_ANCHORS = 100_000

_HOT_ANCHOR_SAMPLE_SEGMENTS = 20
_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"
_SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passage deduplication settings. ``length`` is the minimum duplicate length in bytes.

    The other settings affect only performance. The search runs in ``waves`` passes, each of which
    reads the texts and shuffles a subset of the windows. More passes reduce peak disk usage.
    ``crowd`` is the approximate number of distinct segments at which an anchor becomes a hot key.
    """

    length: int = 50
    waves: int = 4
    crowd: int = 20_000

    def __post_init__(self):
        if min(self.length, self.waves, self.crowd) < 1:
            raise ValueError("length, waves and crowd must be positive")


def remove_repeats(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Add ``removed`` and ``kept_bytes`` columns, preserving all other columns.

    A UTF-8 byte is removed if it falls in a window that also occurs in a row with a lower
    ``doc_id``, even if it is removed there too. ``removed`` lists the maximal spans of such bytes
    in order, as ``start`` and exclusive ``end``. ``kept_bytes`` concatenates the remaining bytes
    and may contain partial characters. ``docs`` is scanned several times, so materialize it first.

    Null text is treated as empty, texts shorter than a window are unchanged, and long texts are
    not truncated. Passages are not deduplicated within a text or between rows with the same id.
    Rows with a null id are excluded from matching and left intact. Empty input gives empty output.
    Existing ``removed`` and ``kept_bytes`` columns are overwritten.
    """
    spans = find_repeated_spans(docs, config)
    n_values = spans.agg(F.sum(2 + size("removed"))).first()[0] or 0
    base = docs.drop("removed", "kept_bytes")
    join_condition = (base["doc_id"] == spans["doc_id"]) & (
        xxhash64(base["text"]) == spans["text_hash"]
    )
    removed = coalesce(spans["removed"], array().cast(_SPAN_ARRAY_TYPE)).alias(
        "removed"
    )
    with_spans = base.join(
        hint_build_side(spans, n_values), join_condition, "left"
    ).select(base["*"], removed)

    # Only send texts with spans to remove to the Python UDF.
    content = sanitized_text().cast("binary")
    deduplicated = arrow_udf(_remove_spans, "binary")(
        when(size("removed") > 0, content), "removed"
    )
    return with_spans.withColumn("kept_bytes", coalesce(deduplicated, content))


def drop_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Replace ``text`` with the deduplicated text from ``remove_repeats``, adding no columns.

    Partial characters at span boundaries become U+FFFD. Null text stays null.
    """
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    text = when(
        col("text").isNotNull(), make_valid_utf8(col("kept_bytes").cast("string"))
    )
    row = col("row").withField("text", text).alias("row")
    return remove_repeats(packed, config).select(row).select("row.*")


def find_repeated_spans(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the ``removed`` spans for each ``doc_id`` and ``text_hash`` with duplicate passages."""
    texts = docs.dropna(subset="doc_id").select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        sanitized_text().alias("text"),
    )
    with ScratchSpace(docs.sparkSession):
        hot_anchors = _find_hot_anchors(texts, config)
        spans_by_wave = []
        for wave in range(config.waves):
            segments = _build_segments(
                texts, config.length, hot_anchors, wave, config.waves
            )
            by_route = segments.repartition("route").sortWithinPartitions(
                "route", "doc_id"
            )
            spans = map_batches(
                by_route, partial(_mark_duplicate_spans, config.length), _SPAN_SCHEMA
            )
            spans_by_wave.append(staged(spans))
        return staged(
            _merge_spans(reduce(DataFrame.union, spans_by_wave)), lasting=True
        )


def _build_segments(
    texts: DataFrame, length: int, hot_anchors: np.ndarray, wave: int, n_waves: int
) -> DataFrame:
    # Sorting also makes segment assignment deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(*_TEXT_KEY_COLUMNS)
    return map_batches(
        sorted_texts, partial(deal, length, hot_anchors, wave, n_waves), SEGMENT_SCHEMA
    )


def _find_hot_anchors(texts: DataFrame, config: PassageDedupConfig) -> np.ndarray:
    """Estimate hot anchors from a sample. The selection does not affect deduplication results."""
    fraction = min(1.0, _HOT_ANCHOR_SAMPLE_SEGMENTS / config.crowd)
    sample = _build_segments(
        texts.sample(fraction, seed=0), config.length, np.uint64([]), 0, 1
    )
    sizes = sample.groupBy("route").agg(
        count_distinct(xxhash64("segment")).alias("size")
    )
    hot_anchors = staged(sizes.filter(col("size") >= config.crowd * fraction))
    top_anchors = (
        hot_anchors.orderBy(desc("size"), "route").limit(MAX_HOT_ANCHORS).toArrow()
    )
    return top_anchors["route"].to_numpy().view(np.uint64)


def _mark_duplicate_spans(length: int, batches: Batches) -> Batches:
    """Yield the spans of duplicate windows. Input segments must be sorted by route and id.

    A route may continue in the next batch. Its segments are carried over unless all their windows
    are duplicates, so memory scales with a route's distinct windows rather than its total windows.
    """
    pending, n_carried = [], 0
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) > 2 * n_carried:
            segments = pa.concat_batches(pending)
            spans, is_fully_duplicated = _find_duplicate_windows(segments, length)
            yield spans
            routes = segments["route"].to_numpy()
            pending = [segments.filter((routes == routes[-1]) & ~is_fully_duplicated)]
            n_carried = len(pending[0])
    if len(pending) > 1:
        yield _find_duplicate_windows(pa.concat_batches(pending), length)[0]


def _find_duplicate_windows(
    segments: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return spans of windows shared with a lower id, and a mask of fully duplicated segments."""
    data, byte_offsets = to_byte_buffer(segments["segment"])
    window_counts = np.diff(byte_offsets) - length + 1
    window_offsets = lengths_to_offsets(window_counts)
    window_rows = np.repeat(np.arange(len(window_counts)), window_counts)
    byte_positions = np.arange(len(window_rows)) + window_rows * (length - 1)
    doc_ids = segments["doc_id"].to_numpy()[window_rows]

    route_offsets = window_offsets[run_offsets(segments["route"].to_numpy())]
    suffixes, group_offsets = find_shared_windows(
        data, byte_positions, doc_ids, route_offsets, length
    )
    min_doc_ids = np.repeat(
        doc_ids[suffixes[group_offsets[:-1]]], np.diff(group_offsets)
    )
    duplicates = np.sort(suffixes[doc_ids[suffixes] > min_doc_ids])

    # Merge consecutive duplicate windows within each segment.
    run_bounds = run_offsets(
        duplicates + window_rows[duplicates] - np.arange(len(duplicates))
    )
    run_starts = duplicates[run_bounds[:-1]]
    run_lengths = np.diff(run_bounds)
    run_rows = window_rows[run_starts]
    segment_starts = segments["starts"].take(run_rows)
    run_indices = np.repeat(
        np.arange(len(run_starts)), segment_starts.value_lengths().to_numpy()
    )
    span_starts = (
        segment_starts.flatten().to_numpy()
        + (run_starts - window_offsets[run_rows])[run_indices]
    )
    spans = {
        name: segments[name].take(run_rows[run_indices]) for name in _TEXT_KEY_COLUMNS
    }
    spans["start"] = span_starts.astype(np.int32)
    spans["end"] = (span_starts + run_lengths[run_indices] + length - 1).astype(
        np.int32
    )
    is_fully_duplicated = np.zeros(len(window_counts), bool)
    is_fully_duplicated[run_rows[run_lengths == window_counts[run_rows]]] = True
    return pa.record_batch(spans), is_fully_duplicated


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's adjacent or overlapping spans. A text has at most one span per byte."""
    distinct = spans.groupBy(*_TEXT_KEY_COLUMNS, "start").agg(F.max("end").alias("end"))
    window_spec = Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = (
        distinct.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(running_window))
        .groupBy(*_TEXT_KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"))
    )
    removed = sort_array(collect_list(struct("start", "end"))).alias("removed")
    return merged.groupBy(*_TEXT_KEY_COLUMNS).agg(removed)


def _remove_spans(contents: pa.Array, removed: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(removed.value_lengths().to_numpy()).tolist()
    starts, ends = (field.to_numpy().tolist() for field in removed.flatten().flatten())
    kept_bytes = []
    for content, low, high in zip(contents.to_pylist(), offsets, offsets[1:]):
        kept_ranges = zip([0, *ends[low:high]], [*starts[low:high], None])
        kept_bytes.append(
            content and b"".join(content[start:end] for start, end in kept_ranges)
        )
    return pa.array(kept_bytes, pa.binary())
