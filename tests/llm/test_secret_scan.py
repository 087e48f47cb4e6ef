"""Test secret detection against reference regular expressions. All credentials are fake."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrail.llm import secret_scan
from tallyrail.llm.queries import secret_spans
from tallyrail.llm.secret_scan import (
    BASE58,
    BASE62,
    GENERIC_RULES,
    RULES,
    SecretScanner,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *("token", "PassWord", "passwd", "SECRET", "api_key", "apikey", "ſecret", "toKen"),
    *("=", ": ", " ", "'", '"', "\n", "é", "😀", "İ", "-"),
    *("AKIA", "akia", "ABCDEFG", "0123456", "deadbeef", "f", "xyzxyz"),
]


def generic_spans(text: str) -> list[tuple]:
    matches = [
        *[
            ("assign", 12, m.span(2))
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
        ],
        *[("access", 18, m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text)],
        *[("hex", 16, m.span()) for m in re.finditer("[0-9a-f]+", text)],
    ]
    spans = [
        (kind, start, end)
        for kind, min_length, (start, end) in matches
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(value: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(alphabet[value // base**n % base] for n in reversed(range(width)))


def make_crc_token(prefix: str) -> str:
    body = "MadeUpForTheTest" + "x" * 14
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(9) + b"made up for the test".ljust(65)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), BASE58, 111)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert [
        span[:3] for span in SecretScanner(GENERIC_RULES).scan(text)
    ] == generic_spans(text)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github_token", make_crc_token("ghp_")),
        ("npm_token", make_crc_token("npm_")),
        ("wallet_key", wallet_key()),
        ("card_number", "4111 1111 1111 1111"),
        ("card_number", "378282246310005"),
    ],
)
def test_match_requires_valid_checksum(kind, secret):
    scanner = SecretScanner(RULES)
    assert scanner.scan(f"é😀 {secret}.") == [(kind, 3, 3 + len(secret), True)]
    assert scanner.scan(f"é😀 {secret[:-1]}{'2' if secret[-1] != '2' else '3'}.") == []


def test_bech32_checksums():
    assert secret_scan.has_bech32_check("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not secret_scan.has_bech32_check(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxx"
    )


def test_secret_spans_handles_edge_cases_long_texts_and_duplicates(spark, tmp_path):
    overlapping_text = "😀 token = 'deadbeefdeadbeef' 4111-1111-1111-1111"
    long_text = "word " * 1_000_000 + "AKIAMADEUPMADEUP00"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, overlapping_text),
        (20, overlapping_text),
        (None, overlapping_text),
        (21, long_text),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "secrets", "spans")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def expected_row(doc_id, counts, base_spans="", extra_spans=""):
        digest = hashlib.sha256(base_spans.encode()).hexdigest()
        return (
            doc_id,
            *counts,
            digest,
            base_spans + extra_spans,
            int(bool(extra_spans)),
        )

    overlapping_findings = (1, 0, 1), "assign:2:27,hex:11:27", ",card_number:29:48"
    assert collect_tuples(secret_spans(spark, str(tmp_path))) == [
        expected_row(None, *overlapping_findings),
        *[expected_row(doc_id, (0, 0, 0)) for doc_id in range(len(EDGE_CASE_TEXTS))],
        *[expected_row(20, *overlapping_findings)] * 2,
        expected_row(21, (0, 1, 0), "access:5000000:5000018"),
    ]


def test_secret_spans_reports_full_match_but_applies_min_length_to_value(
    spark, tmp_path
):
    text = "password = 'elevenchars' 0123456789abcdefapi_key: twelve_chars"
    make_documents_df(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "hex:25:42,assign:41:62"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert collect_tuples(secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest, spans, 0)
    ]


def test_redaction_covers_overlapping_spans(spark):
    docs = make_documents_df(
        spark, [(1, "a secret: deadbeefdeadbeef+MORE b"), (2, "clean"), (3, None)]
    )
    redacted = collect_tuples(secret_scan.redact_secrets(docs), "doc_id", "text")
    assert redacted == [(1, "a secret: [assign] b"), (2, "clean"), (3, "")]


def test_find_secrets_handles_empty_input(spark):
    assert collect_dicts(secret_scan.find_secrets(make_documents_df(spark, []))) == []


def test_long_hex_string_and_keyword_match_across_chunk_boundaries():
    # The fake password's keyword starts just before the end of the scanner's first chunk.
    text = " " * (2**16 - 3) + "password=ZZZZZZZZZZZZ " + "0f" * 100_000
    spans = [span[:3] for span in SecretScanner(RULES).scan(text)]
    assert spans == [("assign", 2**16 + 6, 2**16 + 18), ("hex", 2**16 + 19, len(text))]
