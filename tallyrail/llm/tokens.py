"""Token ids from a tokenizer of the ``tokenizers`` library, inside tasks."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyrail.llm.arrays import lengths_to_offsets, to_list_array, slice_by_size
from tallyrail.llm.words import EncodedWords

# A worker remembers the ids of the words that it met last, in about this much memory.
MEMORY_BYTES = 64 << 20

_BYTES_PER_CALL = 16 << 10
_WORDS_PER_RUN = 64

# A tokenizer takes some 200 bytes of memory per character, so a longer text is given in windows.
# Two windows are compared in a stretch that lies a margin away from the edges of both.
_WINDOW_CHARACTERS = 64 << 10
_MARGIN = 256

# A plain word is one piece of letters, and perhaps a second of marks.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARK = "[!#$%&*,.:;?]"
_PLAIN_WORD = f"^{_LETTER}+{_MARK}*$"

# The split pattern of word-level BPE vocabularies. No match of it includes white space.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# First steps of a pre-tokenizer that cut at all white space and drop it.
_SPACE_DROPPING_STEPS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
)

# Normalizers that treat each word by itself.
_WORD_BY_WORD_STEPS = (
    *(
        {"type": name}
        for name in ("Lowercase", "NFC", "NFD", "NFKC", "NFKD", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class WordCache:
    """A costly function of distinct words, which is called only for those that are not in memory.

    When memory is full, the half that has waited longest goes.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._words = pa.array([], pa.string())
        self._values: list[pa.Array] = []
        self._ages = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        asked_as = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        rows = np.full(len(words), -1)
        used = np.flatnonzero(asked_as >= 0)
        rows[asked_as[used]] = used
        new = words.filter(rows < 0)
        rows[rows < 0] = len(self._ages) + np.arange(len(new))

        values = pa.concat_arrays([*self._values, self._function(new)])
        known = pa.concat_arrays([self._words, new])
        ages = np.append(self._ages + 1, np.zeros(len(new), np.int32))
        found = values.take(rows)
        ages[rows] = 0
        if known.nbytes + values.nbytes > MEMORY_BYTES:
            recent = np.argsort(ages, kind="stable")[: len(ages) // 2]
            known = known.take(recent)
            values = values.take(recent)
            ages = ages[recent]
        self._words, self._values, self._ages = known, [values], ages
        return found


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that neither cuts nor pads."""
    # A task has one core, so threads of the tokenizer's own would only take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_in_batches(
    texts: pa.Array,
    encode: Callable[[list[str]], list[list[int]]],
    encode_long: Callable[[str], np.ndarray],
    id_type: np.dtype,
) -> pa.ListArray:
    """The ids of each text, from calls that each get a few short texts or a single long one."""
    kind = pa.list_(pa.from_numpy_dtype(id_type))
    parts = [pa.array([], kind)]
    for part in slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL):
        some = texts[part].to_pylist()
        last = [encode_long(some.pop())] if len(some[-1]) > _WINDOW_CHARACTERS else []
        parts += [
            pa.array(encode(some), kind),
            *[to_list_array(ids, [0, len(ids)]) for ids in last],
        ]
    return pa.concat_arrays(parts)


def encode_in_windows(
    text: str, encode: Callable[[str], tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """The BPE ids of a long text, where ``encode`` gives a window's ids and where each starts.

    Tokens are the BPE of their text exactly if every two neighbours are the BPE of theirs. So the
    tokens of two windows can be joined where they agree. In a text like ``aaaa`` that depends on
    where the second begins, so several beginnings are tried. If none fits, the text is taken whole.
    """

    def window(first: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        ids, starts = encode(text[first : first + size])
        return ids, starts + first

    def around(seam: int, ids: np.ndarray, starts: np.ndarray) -> list[list[int]]:
        stretch = slice(*np.searchsorted(starts, [seam, seam + _MARGIN]))
        return [ids[stretch].tolist(), starts[stretch].tolist()]

    parts, first = [], 0
    ids, starts = window(first, _WINDOW_CHARACTERS)
    while first + _WINDOW_CHARACTERS < len(text):
        seam = first + _WINDOW_CHARACTERS - 2 * _MARGIN
        wanted = around(seam, ids, starts)
        parts.append(ids[starts < seam])
        for first in range(seam - 2 * _MARGIN, seam - _MARGIN):
            if around(seam, *window(first, 4 * _MARGIN)) == wanted:
                break
        ids, starts = window(first, _WINDOW_CHARACTERS)
        if around(seam, ids, starts) != wanted:
            return encode(text)[0]
        ids, starts = ids[starts >= seam], starts[starts >= seam]
    return np.concatenate([*parts, ids])


class Encoder:
    """Turns whole texts into ids, adding no special tokens. Broadcast it, so that workers keep it.

    The file is read once, where the job starts. If the tokenizer never looks across white space, a
    text's ids are those of its words in turn, and a word is tokenized only when it is new.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.id_type = np.min_scalar_type(max(vocabulary.values()))
        self.by_words = _supports_per_word_encoding(definition)
        self._ends_piece = (
            _get_piece_end_mask(definition, vocabulary) if self.by_words else None
        )
        self._is_bpe = definition["model"].get("type") == "BPE"
        self._recall = WordCache(self._tokenize_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, none of which is null."""
        if not self.by_words:
            return self._tokenize(texts)
        words = EncodedWords.of(texts)
        per_word = self._recall(words.vocabulary.cast(pa.string())).take(words.codes)
        word_bounds = lengths_to_offsets(per_word.value_lengths().to_numpy())
        return to_list_array(per_word.flatten(), word_bounds[words.bounds])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._definition)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        def encode(some: list[str]) -> list[list[int]]:
            encoded = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            return [each.ids for each in encoded]

        def with_starts(text: str) -> tuple[np.ndarray, np.ndarray]:
            encoded = self._tokenizer.encode(text, add_special_tokens=False)
            starts = np.array([start for start, _ in encoded.offsets], np.int64)
            return np.array(encoded.ids, self.id_type), starts

        def encode_long(text: str) -> np.ndarray:
            return (
                encode_in_windows(text, with_starts)
                if self._is_bpe
                else with_starts(text)[0]
            )

        return encode_in_batches(texts, encode, encode_long, self.id_type)

    def _tokenize_plain(self, words: pa.Array) -> pa.ListArray:
        """Tokenize plain words in runs, which saves most calls, and part them at end marks."""
        if self._ends_piece is None:
            return self._tokenize(words)
        runs = to_list_array(
            words, np.append(np.arange(0, len(words), _WORDS_PER_RUN), len(words))
        )
        ids = self._tokenize(pc.binary_join(runs, " ")).flatten().to_numpy()
        piece_bounds = np.append(0, np.flatnonzero(self._ends_piece[ids]) + 1)
        has_marks = pc.match_substring_regex(words, f"{_MARK}$").to_numpy(
            zero_copy_only=False
        )
        word_bounds = lengths_to_offsets(1 + has_marks)
        if word_bounds[-1] != len(piece_bounds) - 1:
            return self._tokenize(words)
        return to_list_array(ids, piece_bounds[word_bounds])

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = words.filter(is_plain)
        other = words.filter(~is_plain)
        ids = pa.concat_arrays([self._tokenize_plain(plain), self._tokenize(other)])
        places = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        return ids.take(places)


def _get_piece_end_mask(
    definition: dict, vocabulary: dict[str, int]
) -> np.ndarray | None:
    """Which ids end a piece, if the model marks that and no plain word hides an added token."""
    suffix = definition["model"].get("end_of_word_suffix")
    first, *later = _get_pipeline_steps(definition["pre_tokenizer"], "pretokenizers")
    added = [each["content"] for each in definition["added_tokens"]]
    if (
        not suffix
        or first["type"] == "WhitespaceSplit"
        or any(step.get("use_regex", True) for step in later)
        or any(re.fullmatch(f"{_LETTER}*{_MARK}*", token) for token in added)
    ):
        return None
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = (
        True
    )
    return ends


def _supports_per_word_encoding(definition: dict) -> bool:
    normalizers = _get_pipeline_steps(definition["normalizer"], "normalizers")
    first, *later = _get_pipeline_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        all(step in _WORD_BY_WORD_STEPS for step in normalizers)
        and first in _SPACE_DROPPING_STEPS
        and all(step["type"] == "ByteLevel" for step in later)
        and all(
            each["content"].split() == [each["content"]]
            for each in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


def _get_pipeline_steps(part: dict | None, sequence_field: str) -> list[dict]:
    return [] if part is None else part.get(sequence_field, [part])
