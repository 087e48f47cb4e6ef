"""Hashed word n-grams of many texts at once, inside a task.

An n-gram's bucket comes from the CRC-32 of its words joined by spaces. A CRC is linear, so that of
a longer run follows from those of its parts, and no n-gram is ever spelled out.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyrail.llm.arrays import to_byte_buffer, positions_in_segments, to_string_array
from tallyrail.llm.words import EncodedWords

# ASCII letters are lowered, and all other ASCII characters but the digits part words.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class NgramHasher:
    """Features are the runs of one to ``longest`` words, hashed into so many ``buckets``."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.buckets <= 1 << 22:
            raise ValueError(
                "longest must be positive, and buckets between 1 and 2**22"
            )

    def words(self, texts: pa.Array) -> EncodedWords:
        """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lowered."""
        data, bounds = to_byte_buffer(texts)
        return EncodedWords.of(
            to_string_array(data.tobytes().translate(_NORMALIZATION_TABLE), bounds)
        )

    def features(self, words: EncodedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, the bucket of the run that ends at each word, and whether one does."""
        spelled = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        alone = np.fromiter(map(zlib.crc32, spelled), np.uint32, len(spelled))
        sizes = pc.binary_length(words.vocabulary).to_numpy()
        space = np.full(len(alone), zlib.crc32(b" "), np.uint32)
        after_space = (_CrcShift(sizes).of(space) ^ alone)[words.codes]

        shift = _CrcShift(sizes + 1, words.codes)
        runs = alone[words.codes]
        places = positions_in_segments(words.bounds)
        for earlier in range(self.longest):
            if earlier:
                runs = shift.of(np.roll(runs, 1)) ^ after_space
            yield runs % np.uint32(self.buckets), places >= earlier


class _CrcShift:
    """What the CRC of a text adds to that of the text with ``sizes[codes]`` more bytes."""

    def __init__(self, sizes: np.ndarray, codes: np.ndarray | slice = slice(None)):
        distinct = np.unique(sizes)
        self._tables = np.array(
            list(map(_crc_shift_table, distinct.tolist())), np.uint32
        ).ravel()
        self._starts = (np.searchsorted(distinct, sizes) * 4 * 256)[codes]

    def of(self, crcs: np.ndarray) -> np.ndarray:
        shifted = np.zeros(len(crcs), np.uint32)
        for place, byte in enumerate(
            crcs.astype("<u4").view(np.uint8).reshape(-1, 4).T
        ):
            shifted ^= self._tables[place * 256 :][self._starts + byte]
        return shifted


@lru_cache(maxsize=1024)
def _crc_shift_table(size: int) -> np.ndarray:
    """The share of each value of each of a CRC's four bytes, after ``size`` more bytes."""
    zeros = bytes(size)
    of_bits = np.uint32(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    has_bit = (
        np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32) & 1
    )
    return np.bitwise_xor.reduce(of_bits.reshape(4, 1, 8) * has_bit, axis=2)
