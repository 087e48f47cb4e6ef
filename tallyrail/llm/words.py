"""Vectorized word tokenization and n-gram hashing with NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    shiftleft,
    shiftrightunsigned,
)
from xxhash import xxh3_64_intdigest

from tallyrail.llm.arrays import lengths_to_offsets, to_byte_buffer, sums_by_segment

SPACE_CHARACTERS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


@dataclass(frozen=True)
class EncodedWords:
    """The words in a batch of texts, flattened and dictionary-encoded with a per-batch vocabulary.

    Text ``i`` has the words ``codes[bounds[i] : bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> EncodedWords:
        """Tokenize texts, which must not be null. ``lower`` lowercases ASCII letters only."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        counts = sums_by_segment(
            is_word, lengths_to_offsets(tokens.value_lengths().to_numpy())
        )
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum values over each text's words, given one number or flag per vocabulary entry."""
        return sums_by_segment(
            vocab_values.to_numpy(zero_copy_only=False)[self.codes], self.bounds
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and each text's word offsets. Texts must not be null.

    This skips building a vocabulary, so it is cheaper when only hashes are needed. The hashes
    differ from those of ``EncodedWords``. Words of up to 16 bytes are read directly from the
    buffer as at most two 64-bit integers.
    """
    data, offsets = to_byte_buffer(texts)
    # A leading space separates each text; eight trailing spaces keep 8-byte reads in bounds.
    chunks = [b"", *np.split(data, offsets[1:-1]), b" " * 7]
    padded = b" ".join(chunks)
    data = np.frombuffer(padded, np.uint8)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    edges = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]

    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    excess_bits = (np.maximum(8 - lengths, 0) * 8).view(np.uint64)
    hashes = _mix_bits(
        (uint64_view[starts] << excess_bits) + lengths.view(np.uint64) * _INCREMENT
    )
    long_idx = np.flatnonzero(lengths > 8)
    hashes[long_idx] = _mix_bits(
        hashes[long_idx] ^ uint64_view[starts[long_idx] + lengths[long_idx] - 8]
    )
    fallback_idx = long_idx[lengths[long_idx] > 16]
    spans = zip(starts[fallback_idx].tolist(), lengths[fallback_idx].tolist())
    hashes[fallback_idx] = [
        xxh3_64_intdigest(padded[start : start + size]) for start, size in spans
    ]
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def rotate_hashes(hashes: np.ndarray, shift: int) -> np.ndarray:
    """Rotate hashes left, giving a word's contribution to an n-gram when ``shift`` words follow."""
    return (hashes << np.uint64(shift % 64)) | (hashes >> np.uint64(-shift % 64))


def extend_ngram_hash(ngram_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Return the n-gram hash after appending one word. The empty n-gram has hash 0."""
    return rotate_hashes(ngram_hash, 1) ^ word_hash


def extend_ngram_hash_column(ngram_hash: Column, word_hash: Column) -> Column:
    """Compute ``extend_ngram_hash`` on columns, which store the same bits as signed integers."""
    return (
        shiftleft(ngram_hash, 1)
        .bitwiseOR(shiftrightunsigned(ngram_hash, 63))
        .bitwiseXOR(word_hash)
    )


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every n-gram of ``width`` consecutive words, in order."""
    count = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, width):
        ngram_hashes = extend_ngram_hash(ngram_hashes, hashes[offset : offset + count])
    return ngram_hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer in place."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values
