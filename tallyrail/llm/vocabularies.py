"""Lossless tokenizers whose tokens map to a text's exact bytes, so their output can be compared.

Both implementations prepend a space to the text. Neither merges across the space before a word, so
a text can be split there into *phrases* that tokenize the same way regardless of context.
"""

import json
import re
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyrail.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_list_array,
    to_string_array,
    sums_by_segment,
)
from tallyrail.llm.tokens import encode_in_windows, encode_in_batches, load_tokenizer

_PHRASES_PER_RUN = 64
_SPACE = ord(" ")
_SPACE_MARK = "▁"

# UTF-8 lead bytes that can start a control or whitespace character.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def split_phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and split before each later single space that starts a word.

    Returns the flattened phrases and each text's offsets into them.
    """
    data, text_offsets = to_byte_buffer(pc.binary_replace_slice(texts, 0, 0, " "))
    is_split = _get_split_mask(data)
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return to_string_array(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _get_split_mask(data: np.ndarray) -> np.ndarray:
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (
        (data[1:-1] == _SPACE)
        & (data[:-2] != _SPACE)
        & ~_WHITESPACE_LEAD_BYTE_MASK[data[2:]]
    )
    return is_split


class Vocabulary(ABC):
    """A BPE tokenizer with a mapping from each token id to its bytes."""

    def __init__(self, token_bytes: list[bytes]):
        self.spellings = pa.array(token_bytes, pa.binary())
        data, offsets = to_byte_buffer(self.spellings)
        self.sizes = np.diff(offsets).astype(np.int32)
        self._characters = sums_by_segment(data & 0xC0 != 0x80, offsets)
        self._id_type = np.min_scalar_type(len(token_bytes))

    def encode(self, phrases: pa.Array) -> pa.ListArray:
        """Return each phrase's token ids, or an empty list if the phrase does not round-trip."""
        # Encode adjacent phrases together if they can be split again, saving most tokenizer calls.
        data, offsets = to_byte_buffer(phrases)
        is_group_end = ~_get_split_mask(data)[offsets]
        is_group_end[::_PHRASES_PER_RUN] = is_group_end[-1] = True
        ids = (
            self._encode_exactly(to_string_array(data, offsets[is_group_end]))
            .flatten()
            .to_numpy()
        )
        token_offsets = lengths_to_offsets(self.sizes[ids])
        if token_offsets[-1] != offsets[-1]:
            return self._encode_exactly(phrases)
        return to_list_array(ids, np.searchsorted(token_offsets, offsets))

    @abstractmethod
    def _after_space(self, texts: list[str]) -> list[list[int]]:
        """Encode each text with a leading space, treating special token names as plain text."""

    def _encode_exactly(self, phrases: pa.Array) -> pa.ListArray:
        texts = pc.binary_replace_slice(phrases, 0, 1, "")
        ids = encode_in_batches(
            texts, self._after_space, self._encode_long, self._id_type
        )
        counts = ids.value_lengths().to_numpy()
        decoded = pc.binary_join(
            to_list_array(
                self.spellings.take(ids.flatten()), lengths_to_offsets(counts)
            ),
            b"",
        )
        is_exact = pc.equal(decoded, phrases.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )
        return to_list_array(
            ids.filter(is_exact).flatten(), lengths_to_offsets(counts * is_exact)
        )

    def _encode_long(self, text: str) -> np.ndarray:
        def encode_with_offsets(window: str) -> tuple[np.ndarray, np.ndarray]:
            ids = np.array(self._after_space([window])[0], self._id_type)
            return ids, lengths_to_offsets(self._characters[ids])[:-1] - 1

        return encode_in_windows(text, encode_with_offsets)


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE tokenizer, loaded on the driver from a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        if (
            (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
            or not pre_tokenizer.get("use_regex", True)
            or config["normalizer"]
            or model.get("dropout")
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        # Printable bytes map to themselves, and the rest to code points starting at U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 0x100)
        )
        token_bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token, token_id in model["vocab"].items():
            token_bytes[token_id] = token.translate(unicode_to_byte).encode(
                "latin-1", "replace"
            )
        super().__init__(token_bytes)

    def _after_space(self, texts: list[str]) -> list[list[int]]:
        prefixed_texts = [f" {text}" for text in texts]
        encodings = self._tokenizer.encode_batch_fast(
            prefixed_texts, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(
            json.dumps(json.loads(self._definition) | {"added_tokens": []})
        )


class PieceVocabulary(Vocabulary):
    """A SentencePiece BPE model that prepends a space and applies no other normalization."""

    def __init__(self, model_file: str):
        self._model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        pieces = [
            self._model.id_to_piece(token_id) for token_id in range(len(self._model))
        ]
        if any(re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces):
            raise ValueError(f"{model_file} has pieces that span several words")
        super().__init__(
            [
                (
                    bytes.fromhex(piece[3:5])
                    if self._model.is_byte(token_id)
                    else piece.replace(_SPACE_MARK, " ").encode()
                )
                for token_id, piece in enumerate(pieces)
            ]
        )

    def _after_space(self, texts: list[str]) -> list[list[int]]:
        return [self._model.encode(text) for text in texts]
