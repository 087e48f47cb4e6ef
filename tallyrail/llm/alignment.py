"""Token alignment between two tokenizers, A and B, applied to the same texts.

Cross-tokenizer distillation needs to know which tokens cover the same bytes, and initializing
embeddings for a new vocabulary needs to know which ids usually do. Tokens are byte ranges.
Coalescing the ranges from both tokenizers produces *groups* that cover the same bytes, and the
overlapping token pairs within a group are its *links*.

Alignment runs map-side. Only id pair counts and a few metrics per document are shuffled, and both
are partially aggregated within each task first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    monotonically_increasing_id,
    shiftright,
    size,
)

from tallyrail.llm import staging
from tallyrail.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_list_array,
    to_struct_array,
    slice_by_size,
    to_string_array,
    sums_by_segment,
)
from tallyrail.llm.intervals import coalesce
from tallyrail.llm.staging import staged
from tallyrail.llm.tasks import apply_chunked_text_udf
from tallyrail.llm.tokens import WordCache
from tallyrail.llm.vocabularies import Vocabulary, split_phrases
from tallyrail.plans.groups import join_lookup
from tallyrail.sources.scratch import ScratchSpace

# Output fields supported by ``align``, with their Spark SQL types.
FIELDS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_firsts": "array<int>",
    "b_firsts": "array<int>",
    "a_places": "array<int>",
    "b_places": "array<int>",
    "links": "array<bigint>",
    "groups": "string",
}

# An alignment is many times larger than its text, so limit worker memory by aligning only this much
# text at a time, plus at most one document.
_CHUNK_BYTES = 256 << 10

# Coalesce ranges for this much text at a time so the working set fits in the CPU cache.
_SLICE_BYTES = 32 << 10

# Delimiters in ``groups``: between ids of one tokenizer, between A and B, and between groups.
_SEPARATORS = ",|;"


class TokenizerPair:
    """Two tokenizers with a per-worker cache of recently encoded phrases."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b

    @cached_property
    def encode(self) -> WordCache:
        """Cached encoder that maps distinct phrases to structs of ``a`` and ``b`` token id lists."""
        # A bound method would create a reference cycle, which workers retain long after the job ends.
        return WordCache(partial(_encode_both, self.a, self.b))

    @cached_property
    def numerals(self) -> pa.Array:
        """Lookup table of token ids as decimal strings, with one entry per id and trailing separator."""
        ids = range(max(len(self.a.sizes), len(self.b.sizes)))
        return pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS]
        )


def align(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    fields: Sequence[str] = tuple(FIELDS),
    ends_only: bool = True,
) -> DataFrame:
    """Return ``doc_id`` and the requested alignment ``fields`` for each row of ``docs``.

    * ``a_ids`` and ``b_ids`` encode the text with a leading space; ``n_a``, ``n_b`` are their lengths.
    * ``a_firsts`` and ``b_firsts`` are the token positions at which the ``n_groups`` groups start.
    * ``groups`` serializes the ids of each group, for example ``17,4|930;52|8,8``.
    * ``a_places`` and ``b_places`` are the token positions of each link. ``links`` packs both ids,
      with A's in the upper 32 bits. With ``ends_only``, tokens are linked if they end at the same
      offset, where both models predict the same next byte. Otherwise all overlapping tokens are linked.

    A text yields no tokens if it is null, empty, or not encoded losslessly by both tokenizers.
    Texts are never truncated. Duplicate rows and rows with a null id are aligned like any other,
    and empty input produces empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    align_fn = partial(
        _align_texts, spark.sparkContext.broadcast(tokenizers), tuple(fields), ends_only
    )
    schema = ", ".join(f"{name} {FIELDS[name]}" for name in fields)
    alignment = apply_chunked_text_udf(spark, align_fn, schema)
    aligned_docs = docs.select(col("doc_id").cast("bigint"), alignment.alias("aligned"))
    return aligned_docs.select("doc_id", "aligned.*")


def count_links(aligned: DataFrame) -> DataFrame:
    """Return each distinct ``link`` in ``links`` with its ``a_id``, ``b_id`` and ``count``.

    ``is_best`` flags the most frequent link for each B id, including ties.
    """
    counts = aligned.select(explode("links").alias("link")).groupBy("link").count()
    link = col("link")
    unpacked = counts.select(
        link,
        shiftright(link, 32).cast("int").alias("a_id"),
        link.bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"),
        "count",
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return unpacked.withColumn("is_best", col("count") == max_count)


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with statistics on their frequency across all rows.

    ``n_links`` counts the row's links, ``n_best`` counts those that ``count_links`` flags as best, and
    ``count_sum`` sums their counts. All are 0 for a row without links. Duplicate rows count separately.
    """
    with ScratchSpace(aligned.sparkSession):
        new_columns = {
            "n_links": size("links").cast("bigint"),
            "_row": monotonically_increasing_id(),
        }
        docs = staged(aligned.drop("n_best", "count_sum").withColumns(new_columns))
        counts = staged(count_links(docs).select("link", "count", "is_best"))
        links = docs.select("_row", explode("links").alias("link"))
        # If two tokens end at the same offset, one is a suffix of the other, so such links have low cardinality.
        if counts.count() * len(counts.columns) <= staging.BROADCAST_VALUES:
            links_with_counts = links.join(broadcast(counts), "link")
        else:
            links_with_counts = join_lookup(links, counts, ["link"], "inner")
        support = links_with_counts.groupBy("_row").agg(
            count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum")
        )
        joined = docs.drop("links").join(support, "_row", "left").drop("_row")
        return staged(joined.fillna(0, ["n_best", "count_sum"]), lasting=True)


@dataclass(frozen=True)
class _Side:
    """One tokenizer's flattened token ids for a sequence of phrases, with per-phrase offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, ids_per_phrase: pa.ListArray, vocabulary: Vocabulary) -> "_Side":
        offsets = lengths_to_offsets(ids_per_phrase.value_lengths().to_numpy())
        return cls(ids_per_phrase.flatten().to_numpy(), offsets, vocabulary.sizes)

    def stretch(self, phrases: slice) -> tuple[int, np.ndarray]:
        """Return the starting token position and the token ids for a slice of phrases."""
        start = int(self.bounds[phrases.start])
        return start, self.ids[start : self.bounds[phrases.stop]].astype(np.int64)


def _align_texts(
    tokenizers: Broadcast[TokenizerPair],
    fields: tuple[str, ...],
    ends_only: bool,
    texts: pa.Array,
) -> Iterator[pa.Array]:
    for chunk in _tokenize(tokenizers.value, texts):
        yield _align_chunk(tokenizers.value, fields, ends_only, *chunk)


def _align_chunk(
    tokenizers: TokenizerPair,
    fields: tuple[str, ...],
    ends_only: bool,
    a: _Side,
    b: _Side,
    phrase_sizes: np.ndarray,
    text_offsets: np.ndarray,
) -> pa.Array:
    a_offsets = a.bounds[text_offsets]
    b_offsets = b.bounds[text_offsets]

    # Tokens never cross a phrase boundary, so phrase slices can be coalesced independently. Each
    # slice appends its values to the requested fields and shifts the offsets of subsequent texts.
    buffers = {name: [np.zeros(0, np.uint8)] for name in fields}
    group_offsets, link_offsets, serialized_offsets = np.zeros(
        (3, len(text_offsets)), np.int64
    )
    for phrases in slice_by_size(phrase_sizes, _SLICE_BYTES):
        (a_start, a_ids), (b_start, b_ids) = a.stretch(phrases), b.stretch(phrases)
        alignment = coalesce(a.sizes[a_ids], b.sizes[b_ids])
        link_indices = (
            np.flatnonzero(alignment.end_together) if ends_only else slice(None)
        )
        a_positions = alignment.a_places[link_indices]
        b_positions = alignment.b_places[link_indices]
        a_local_offsets = np.clip(a_offsets - a_start, 0, len(a_ids))
        group_offsets += np.searchsorted(alignment.a_firsts, a_local_offsets)
        link_offsets += np.searchsorted(a_positions, a_local_offsets)
        for name, positions, start in (
            ("a_firsts", alignment.a_firsts, a_start),
            ("b_firsts", alignment.b_firsts, b_start),
            ("a_places", a_positions, a_start),
            ("b_places", b_positions, b_start),
        ):
            if name in buffers:
                buffers[name].append((positions + start).astype(np.int32))
        if "links" in buffers:
            buffers["links"].append(a_ids[a_positions] << 32 | b_ids[b_positions])
        if "groups" in buffers:
            indices = _grouped_numeral_indices(
                a_ids, b_ids, alignment.a_firsts, alignment.b_firsts
            )
            serialized, byte_offsets = to_byte_buffer(tokenizers.numerals.take(indices))
            serialized_offsets += byte_offsets[
                a_local_offsets + np.clip(b_offsets - b_start, 0, len(b_ids))
            ]
            buffers["groups"].append(serialized)

    def pop_concatenated(name: str) -> np.ndarray:
        return np.concatenate(buffers.pop(name))

    def to_relative_positions(
        name: str, offsets: np.ndarray, token_offsets: np.ndarray
    ) -> pa.Array:
        positions = pop_concatenated(name) - np.repeat(
            token_offsets[:-1].astype(np.int32), np.diff(offsets)
        )
        return to_list_array(positions, offsets)

    column_builders = {
        "n_a": lambda: np.diff(a_offsets),
        "n_b": lambda: np.diff(b_offsets),
        "n_groups": lambda: np.diff(group_offsets),
        "a_ids": lambda: to_list_array(a.ids.astype(np.int32), a_offsets),
        "b_ids": lambda: to_list_array(b.ids.astype(np.int32), b_offsets),
        "a_firsts": lambda: to_relative_positions("a_firsts", group_offsets, a_offsets),
        "b_firsts": lambda: to_relative_positions("b_firsts", group_offsets, b_offsets),
        "a_places": lambda: to_relative_positions("a_places", link_offsets, a_offsets),
        "b_places": lambda: to_relative_positions("b_places", link_offsets, b_offsets),
        "links": lambda: to_list_array(
            pop_concatenated("links").astype(np.int64, copy=False), link_offsets
        ),
        "groups": lambda: pc.ascii_rtrim(
            to_string_array(pop_concatenated("groups"), serialized_offsets), ";"
        ),
    }
    return to_struct_array(**{name: column_builders[name]() for name in fields})


def _tokenize(
    tokenizers: TokenizerPair, texts: pa.Array
) -> Iterator[tuple[_Side, _Side, np.ndarray, np.ndarray]]:
    """Yield A tokens, B tokens, phrase sizes and text offsets, treating lossily encoded texts as empty.

    Distinct phrases are encoded once for all texts, then expanded one chunk at a time.
    """
    phrases, text_offsets = split_phrases(texts)
    phrases = phrases.dictionary_encode()
    a_ids, b_ids = tokenizers.encode(phrases.dictionary).flatten()
    is_lossy = (a_ids.value_lengths().to_numpy() == 0) | (
        b_ids.value_lengths().to_numpy() == 0
    )
    sizes = pc.binary_length(phrases.dictionary).to_numpy()
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
        offsets = text_offsets[chunk.start : chunk.stop + 1]
        indices = phrases.indices.to_numpy()[offsets[0] : offsets[-1]]
        counts = np.diff(offsets)
        is_valid_text = sums_by_segment(is_lossy[indices], offsets - offsets[0]) == 0
        indices = indices[np.repeat(is_valid_text, counts)]
        a = _Side.of(a_ids.take(indices), tokenizers.a)
        b = _Side.of(b_ids.take(indices), tokenizers.b)
        yield a, b, sizes[indices], lengths_to_offsets(counts * is_valid_text)


def _encode_both(a: Vocabulary, b: Vocabulary, phrases: pa.Array) -> pa.Array:
    return to_struct_array(a=a.encode(phrases), b=b.encode(phrases))


def _grouped_numeral_indices(
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    a_group_starts: np.ndarray,
    b_group_starts: np.ndarray,
) -> np.ndarray:
    """Return indices into ``TokenizerPair.numerals`` for all ids, ordered by group, then tokenizer."""
    counts = np.column_stack(
        [
            np.diff(a_group_starts, append=len(a_ids)),
            np.diff(b_group_starts, append=len(b_ids)),
        ]
    ).ravel()
    ends = np.cumsum(counts)
    is_b = np.repeat(np.tile([False, True], len(a_group_starts)), counts)
    indices = np.empty(len(is_b), np.int64)
    indices[np.flatnonzero(~is_b)], indices[np.flatnonzero(is_b)] = a_ids, b_ids
    indices *= len(_SEPARATORS)
    indices[ends[0::2] - 1] += _SEPARATORS.index("|")
    indices[ends[1::2] - 1] += _SEPARATORS.index(";")
    return indices
