"""Tests that single-pass materialized decoding returns the same rows as the two-branch plan."""

import pytest
from pyspark.sql.functions import udf

from tallyrail.operators.events import screen, materialize_validated_events
from tallyrail.plans import decoding
from tallyrail.plans.decoding import materialize_decoded
from tallyrail.sources.tables import TOPIC_RECORDS
from tests.support import assert_same_rows, make_event, make_df, record, collect_tuples

# Synthetic payloads, intentionally malformed apart from VALID_PAYLOAD.
VALID_PAYLOAD = make_event("p1")
NEVER_REJECTED_PAYLOADS = [
    VALID_PAYLOAD,
    "{}",
    " null ",
    None,
    "",
    VALID_PAYLOAD[:-9],
    VALID_PAYLOAD.replace('"', "'"),
    f"{VALID_PAYLOAD} x",
]
REJECTED_PAYLOADS = [
    f'{VALID_PAYLOAD[:-1]},"amount_minor":7}}',
    f' {{\n\t "x":1,"x":2,{VALID_PAYLOAD[1:]}\r\n',
    f'{VALID_PAYLOAD[:-1]},"x":{"[" * 5000}{"]" * 5000}}}',
    f'{VALID_PAYLOAD[:-1]},"currency":""}}',
    f"{VALID_PAYLOAD[:-1]},}}",
    VALID_PAYLOAD * 2,
]


def make_records_df(spark, payloads):
    return make_df(
        spark, TOPIC_RECORDS, [record(n, text) for n, text in enumerate(payloads)] * 2
    )


def test_rejected_rows_are_merged_back_with_duplicates(spark):
    records_df = make_records_df(spark, REJECTED_PAYLOADS + NEVER_REJECTED_PAYLOADS)
    expected_df = screen(records_df)
    actual_df = materialize_validated_events(records_df, expected_df.columns)
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    amounts = collect_tuples(
        actual_df.dropna(subset="payment_id"), "record_id", "amount_minor"
    )
    assert amounts == sorted([(0, 7), (1, 5000), (2, 5000), (6, 5000)] * 2)


@pytest.mark.parametrize("payloads", [NEVER_REJECTED_PAYLOADS, []])
def test_clearly_malformed_payloads_skip_fallback_parser(spark, monkeypatch, payloads):
    monkeypatch.delattr(decoding, "second_look")
    assert materialize_validated_events(
        make_records_df(spark, payloads), ["verdict"]
    ).count() == 2 * len(payloads)


def test_input_is_evaluated_once_and_decoded_field_can_overwrite_column(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def make_payload(row_id):
        udf_calls.add(1)
        return (
            f'{{"id":0,"id":{-row_id}}}' if row_id % 10 == 0 else f'{{"id":{-row_id}}}'
        )

    input_df = spark.range(50).withColumn("text", make_payload("id"))
    decoded_df = materialize_decoded(
        input_df, "text", {"id": "bigint"}, ["id", "well_formed"]
    )
    assert collect_tuples(decoded_df) == [(row_id, True) for row_id in range(-49, 1)]
    assert udf_calls.value == 50
