"""Tests for amount, timestamp and ID functions and strict JSON parsing."""

import json
import uuid
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyrail.functions.ids import stable_uuid
from tallyrail.functions.json_members import members
from tallyrail.functions.money import exact_sum, format_amount, try_cast_to_long
from tallyrail.functions.text import WHITE_SPACE, is_blank, strip_whitespace
from tallyrail.functions.times import (
    DAY,
    floor_time,
    timestamp_literal,
    parse_rfc3339,
    utc,
    utc_day,
)
from tallyrail.operators.events import screen
from tallyrail.operators.normalize import convert_amounts
from tallyrail.sources.tables import TOPIC_RECORDS
from tests.support import (
    INT64_MAX,
    INT64_MIN,
    START,
    as_json,
    make_event,
    make_df,
    collect_by_key,
    record,
    collect_tuples,
)


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [{"value": value} for value in values])
    return collect_by_key(
        df.withColumn("result", expression(col("value"))), "value", "result"
    )


def test_amount_text_is_converted_exactly_or_rejected(spark):
    expected = {
        **dict.fromkeys(
            ["25.00", "25", "25.", "+25", "\t25\N{NO-BREAK SPACE}", "0" * 60 + "25"],
            2500,
        ),
        **dict.fromkeys([".5", "0.5"], 50),
        "-0.05": -5,
        "92233720368547758.07": INT64_MAX,
        **dict.fromkeys(["", " \n", None], "AMOUNT_EMPTY"),
        **dict.fromkeys(["1.2.3", "3.."], "AMOUNT_FORMAT"),
        **dict.fromkeys(["1.005", "x.abc"], "AMOUNT_PRECISION"),
        **dict.fromkeys(
            ["abc", "1e2", "1,000.00", "1.x", ".", "-", "--5", "1.-5"], "AMOUNT_INVALID"
        ),
        **dict.fromkeys(["+.5", "\N{DEVANAGARI DIGIT FOUR}", "NaN"], "AMOUNT_INVALID"),
        **dict.fromkeys(
            ["92233720368547758.08", "-92233720368547758.08"], "AMOUNT_INVALID"
        ),
    }
    amounts_df = make_df(
        spark, "amount_text string", [{"amount_text": text} for text in expected]
    )
    actual = collect_by_key(
        convert_amounts(amounts_df), "amount_text", "amount_minor", "reason"
    )
    assert actual == {
        text: (None, result) if isinstance(result, str) else (result, None)
        for text, result in expected.items()
    }


def test_amounts_are_formatted_with_two_decimal_places(spark):
    expected = {
        0: "0.00",
        7: "0.07",
        -1230: "-12.30",
        INT64_MIN: "-92233720368547758.08",
    }
    assert evaluate(spark, "bigint", expected, format_amount) == expected


def test_exact_sum_tolerates_intermediate_int64_overflow(spark):
    def sum_amounts(*amounts):
        df = make_df(spark, "amount bigint", [{"amount": amount} for amount in amounts])
        return df.agg(try_cast_to_long(exact_sum("amount"))).first()[0]

    assert sum_amounts(INT64_MAX, INT64_MAX, -INT64_MAX) == INT64_MAX
    assert sum_amounts(INT64_MAX, 1) is None
    assert sum_amounts() == 0


def test_strip_whitespace_and_is_blank_match_the_same_characters(spark):
    characters = [chr(code) for code in range(0x3100)]
    for predicate in (is_blank, lambda text: strip_whitespace(text) == ""):
        actual = evaluate(spark, "string", characters, predicate)
        assert {character for character in actual if actual[character]} == set(
            WHITE_SPACE
        )


def test_only_rfc3339_timestamps_are_parsed(splitting_spark):
    expected = {
        "2025-02-10T09:00:00Z": START,
        "2025-02-10T14:30:00+05:30": START,
        "2025-02-09T09:01:00-23:59": START,
        "2025-02-10T09:00:00.1234569Z": START + timedelta(microseconds=123456),
        **dict.fromkeys(["2025-02-10", "2025-02-10T09:00:00", "2025-02-10 09:00:00Z"]),
        **dict.fromkeys(
            ["2025-02-30T09:00:00Z", "2025-02-10T24:00:00Z", "2025-02-10T09:00:00Z\n"]
        ),
    }
    assert evaluate(splitting_spark, "string", expected, parse_rfc3339) == expected


def test_days_and_windows_use_utc_before_and_after_epoch(splitting_spark):
    post_epoch = utc("2025-02-10 23:59:59.999999")
    pre_epoch = utc("1969-12-31 00:00:01")
    days = evaluate(splitting_spark, "timestamp", [post_epoch, pre_epoch], utc_day)
    assert days == {post_epoch: date(2025, 2, 10), pre_epoch: date(1969, 12, 31)}
    window_starts = evaluate(
        splitting_spark,
        "timestamp",
        [post_epoch, pre_epoch],
        lambda ts: floor_time(ts, DAY, DAY / 2),
    )
    assert window_starts == {
        post_epoch: utc("2025-02-10 12:00"),
        pre_epoch: utc("1969-12-30 12:00"),
    }


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        timestamp_literal(datetime(2025, 2, 10))


def test_stable_uuid_is_valid_v8_without_delimiter_collisions(spark):
    pairs_df = make_df(
        spark, "a string, b string", [{"a": "x:", "b": "y"}, {"a": "x", "b": ":y"}]
    )
    rows = collect_tuples(
        pairs_df.select(
            *[stable_uuid(kind, "a", "b").alias(kind) for kind in ("p", "q")]
        )
    )
    ids = {value for row in rows for value in row}
    assert len(ids) == 4
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).version == 8
        for value in ids
    )


def test_events_are_decoded_strictly(spark):
    # The invalid payloads below are intentional.
    valid = make_event("p1")
    payloads_by_verdict = {
        "VALID": [
            f"\n {valid} \n",
            make_event(
                "p1", extra={"deep": [1, {}]}, metadata={"a b`,: >": "x", "": None}
            ),
            make_event(
                "p1", metadata={}, currency=" ", amount_minor=INT64_MIN, source=None
            ),
        ],
        "MALFORMED": [
            "{}",
            " null ",
            make_event(""),
            make_event("p1", account_id=None),
            as_json(Payment_ID=1),
        ],
        "UNPARSEABLE": [
            *[
                None,
                "",
                valid[:-1],
                valid.replace('"', "'"),
                f"[{valid}]",
                '"text"',
                "7",
            ],
            *[
                f"{valid} x",
                valid * 2,
                f"{valid}}}",
                f"{valid},1",
                f"{valid}]",
                f"{valid},{valid}",
            ],
            *[
                make_event("p1", amount_minor=invalid)
                for invalid in ("5", 5.0, 1e30, INT64_MAX + 1, True)
            ],
            *[
                make_event("p1", metadata=invalid)
                for invalid in ({"a": 1}, {"a: STRING, b": {}}, [], "x")
            ],
            *[
                make_event("p1", created_at=invalid)
                for invalid in ("2025-02-10", 1739178000)
            ],
            make_event(12),
            make_event("p1", state=["VALIDATED"]),
        ],
    }
    expected = {
        payload: verdict
        for verdict in payloads_by_verdict
        for payload in payloads_by_verdict[verdict]
    }
    records_df = make_df(
        spark, TOPIC_RECORDS, [record(1, payload) for payload in expected]
    )
    assert collect_by_key(screen(records_df), "payload", "verdict") == expected


def test_event_without_amount_or_timestamp_gets_defaults(spark):
    minimal_record = record(
        1, as_json(payment_id="p1", account_id="alpha", currency="INR")
    )
    screened_df = screen(make_df(spark, TOPIC_RECORDS, [minimal_record]))
    assert collect_tuples(screened_df, "verdict", "amount_minor", "created_at") == [
        ("VALID", 0, START)
    ]


def test_decoding_handles_large_payloads_deep_nesting_and_duplicate_keys(spark):
    def make_event_with(extra_json):
        return f"{make_event('p1')[:-1]},{extra_json}}}"

    unparseable = ("UNPARSEABLE", None, None, None)
    cases = [
        (make_event_with('"x":1,"x":{"a":1,"a":2}'), ("VALID", "p1", 5000, None)),
        (
            make_event("p1", metadata={"n" * 60_000: "v", "k": "é"}),
            ("VALID", "p1", 5000, "é"),
        ),
        (
            make_event("p1", metadata={"note": "n" * 21_000_000}),
            ("VALID", "p1", 5000, None),
        ),
        (make_event_with(f'"x":{"9" * 5000}'), ("VALID", "p1", 5000, None)),
        (
            make_event_with(f'"x":{"[" * 50_000}{"]" * 50_000}'),
            ("VALID", "p1", 5000, None),
        ),
        (
            make_event_with('"amount_minor":7,"amount_minor":null'),
            ("VALID", "p1", 7, None),
        ),
        (
            make_event_with('"metadata":{"k":"a","k":"b","k":null}'),
            ("VALID", "p1", 5000, "b"),
        ),
        (make_event_with(r'"payment_\u0069d":"p2"'), ("VALID", "p2", 5000, None)),
        (make_event_with('"currency":""'), ("MALFORMED", None, None, None)),
        (make_event_with('"amount_minor":"7","amount_minor":7'), unparseable),
        (make_event_with(f'"amount_minor":{INT64_MAX + 1}'), unparseable),
        (
            make_event_with('"created_at":"2025-02-30T00:00:00Z","created_at":null'),
            unparseable,
        ),
        (make_event_with('"metadata":{"k":1,"k":"b"}'), unparseable),
        (make_event_with('"x":1,"x":[1,]'), unparseable),
    ]
    records_df = make_df(
        spark,
        TOPIC_RECORDS,
        [record(n, payload) for n, (payload, _) in enumerate(cases)],
    )
    screened_df = screen(records_df).withColumn("k", col("metadata")["k"])
    actual = collect_by_key(
        screened_df, "record_id", "verdict", "payment_id", "amount_minor", "k"
    )
    assert list(actual.values()) == [expected for _, expected in cases]


@settings(max_examples=3000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"{}[],: 10-", '"a"', '"a":', r'"\""', "null", "1e2", "[]"])
    )
)
def test_json_member_parser_matches_json_loads(tokens):
    text = '{"a":' + "".join(tokens) + "}"
    try:
        expected = json.loads(text)
    except ValueError:
        expected = None
    parsed = members(text)
    assert (
        parsed and {name: json.loads(text[span]) for name, span in parsed}
    ) == expected
