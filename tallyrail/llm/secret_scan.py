"""Detect credentials in text using a keyword prefilter, anchored regexes and embedded checksums.

Aho-Corasick automata match the keywords of all rules in one pass, however many there are. A rule's
regex is evaluated only at offsets where one of its keywords starts. No shuffle is required.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyrail.llm.tasks import apply_text_udf

# Translation tables that normalize text before keyword matching: one lowercases it, the other maps
# every lowercase hex digit to "0". The latter lets a run of digits serve as a keyword.
LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
HEX_TO_ZERO_TABLE = bytes.maketrans(b"123456789abcdef", b"0" * 15)

# Every offset in a long run of digits is a keyword hit, so scan in chunks to bound memory use.
_CHUNK_SIZE = 64 << 10

# Alphabets of the checksummed encodings, and the Bech32 checksum generator (BIP 173).
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_tail(token: str) -> bool:
    """Check that the last six characters are the base-62 CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def has_luhn_digit(number: str) -> bool:
    """Check that a card number ends in a valid Luhn check digit."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_base58_check(key: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def has_bech32_check(key: str) -> bool:
    """Check that a Bech32 string ends in a valid checksum."""
    prefix, _, data = key.lower().rpartition("1")
    values = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
    ]
    checksum = 1
    for value in [*values, *map(BECH32.index, data)]:
        top_bits = checksum >> 25
        checksum = ((checksum & 0x1FFFFFF) << 5) ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (top_bits >> bit & 1)
    return checksum == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ASCII ``keywords`` after both are
    normalized with the ``blur`` translation table. The secret is capture group ``group``. It is
    reported if it has at least ``least_length`` characters and passes ``checksum``; a rejected
    match still consumes its text. The span covers only the secret, or the entire match if
    ``whole_match`` is set.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...]
    blur: bytes = LOWERCASE_TABLE
    group: int = 0
    least_length: int = 1
    checksum: Callable[[str], bool] | None = None
    whole_match: bool = False


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        group=2,
        least_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", ("AKIA",), least_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}", ("0" * 16,), HEX_TO_ZERO_TABLE),
)

CHECKSUM_RULES = (
    SecretRule(
        "github_token",
        r"\bgh[oprsu]_[A-Za-z0-9]{36}\b",
        ("gho_", "ghp_", "ghr_", "ghs_", "ghu_"),
        checksum=has_crc32_tail,
    ),
    SecretRule(
        "npm_token", r"\bnpm_[A-Za-z0-9]{36}\b", ("npm_",), checksum=has_crc32_tail
    ),
    SecretRule(
        "age_key",
        rf"\bAGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        ("AGE-SECRET-KEY-1",),
        checksum=has_bech32_check,
    ),
    SecretRule(
        "wallet_key",
        rf"\b[xyz]prv[{BASE58}]{{107}}\b",
        ("xprv", "yprv", "zprv"),
        checksum=has_base58_check,
    ),
    SecretRule(
        "card_number",
        r"\b(?:3[47]\d{13}|[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4})\b",
        ("0" * 15, "0000 0000 0000", "0000-0000-0000"),
        HEX_TO_ZERO_TABLE,
        checksum=has_luhn_digit,
    ),
)

RULES = GENERIC_RULES + CHECKSUM_RULES


class SecretSpan(NamedTuple):
    """A secret's code point range, end exclusive. ``verified`` means it passed a checksum."""

    kind: str
    start: int
    end: int
    verified: bool


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column of detected spans, sorted by start offset and then by rule order.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Null or
    empty text yields no spans, and long text is never truncated. All rows are preserved, including
    duplicates and rows without an id, and empty input yields empty output. An existing ``secrets``
    column is overwritten.
    """
    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, verified: boolean>>"
    )
    return docs.withColumn(
        "secrets",
        apply_text_udf(docs.sparkSession, partial(_scan_texts, rules), return_type),
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each secret with ``[kind]``, merging overlapping spans. Null text becomes empty."""
    return docs.withColumn(
        "text",
        apply_text_udf(docs.sparkSession, partial(_redact_texts, rules), "string"),
    )


class SecretScanner:
    """Scanner that compiles the rules once for reuse across texts."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._longest = max(
            (len(word) for rule in rules for word in rule.keywords), default=0
        )
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.blur]
            for keyword in rule.keywords:
                normalized = keyword.encode("ascii").translate(rule.blur).decode()
                automaton.add_word(
                    normalized,
                    [*automaton.get(normalized, []), (rule_idx, len(normalized))],
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, text: str) -> list[SecretSpan]:
        """Return the secret spans in ``text``, ordered as in ``find_secrets``."""
        # Encode one byte per code point so offsets in the normalized text match the original.
        ascii_bytes = text.encode("ascii", "replace")
        findings = []
        consumed_until = [0] * len(self._rules)
        for start, rule_idx in self._hits(ascii_bytes):
            rule, pattern = self._rules[rule_idx]
            if start < consumed_until[rule_idx] or not (
                match := pattern.match(text, start)
            ):
                continue
            consumed_until[rule_idx], secret = match.end(), match[rule.group]
            if len(secret) >= rule.least_length and (
                not rule.checksum or rule.checksum(secret)
            ):
                offsets = match.span(0 if rule.whole_match else rule.group)
                span = SecretSpan(rule.kind, *offsets, rule.checksum is not None)
                findings.append((span.start, rule_idx, span))
        return [span for *_, span in sorted(findings)]

    def _hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        """Yield sorted (start offset, rule index) keyword hits, buffering one chunk at a time."""
        for chunk_start in range(0, len(ascii_bytes), _CHUNK_SIZE):
            chunk = ascii_bytes[chunk_start : chunk_start + _CHUNK_SIZE + self._longest]
            yield from sorted(
                (chunk_start + last_idx + 1 - length, rule_idx)
                for translation, automaton in self._automata.items()
                for last_idx, entries in automaton.iter(
                    chunk.translate(translation).decode("ascii")
                )
                for rule_idx, length in entries
                if last_idx + 1 - length < _CHUNK_SIZE
            )


def _scan_texts(rules: Sequence[SecretRule], texts: pa.Array) -> pa.Array:
    span_type = pa.struct(
        list(zip(SecretSpan._fields, [pa.string(), pa.int64(), pa.int64(), pa.bool_()]))
    )
    return pa.array(
        list(map(SecretScanner(rules).scan, texts.to_pylist())), pa.list_(span_type)
    )


def _redact_texts(rules: Sequence[SecretRule], texts: pa.Array) -> pa.Array:
    scanner, redacted = SecretScanner(rules), []
    for text in texts.to_pylist():
        parts, cursor = [], 0
        for span in scanner.scan(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind}]"]
            cursor = max(cursor, span.end)
        redacted.append("".join([*parts, text[cursor:]]))
    return pa.array(redacted, pa.string())
