"""Tests for payment state transitions, ledger posting, lookups, restores and exports."""

from itertools import product

import pyarrow.parquet as pq

from tallyrail.jobs import ledger, lifecycle, payments
from tallyrail.model import STATES
from tallyrail.operators.lifecycle import check_requests, find_log_violations
from tallyrail.sources import tables
from tallyrail.sources.tables import (
    LEDGER_ENTRIES,
    PAYMENTS,
    STATE_TRANSITIONS,
    TOPIC_RECORDS,
    TRANSITION_REQUESTS,
)
from tests.support import (
    START,
    at,
    snapshot_store,
    make_event,
    make_df,
    collect_by_key,
    make_dead_letter,
    make_store,
    payment,
    record,
    request,
    stopped_before_commit,
    collect_tuples,
)


def make_ledger_entry(entry_id, payment_id, direction):
    key_fields = {
        "entry_id": entry_id,
        "payment_id": payment_id,
        "direction": direction,
    }
    return key_fields | {
        "account": "alpha",
        "amount_minor": 1,
        "currency": "INR",
        "created_at": START,
    }


def test_exactly_ten_transitions_are_legal(spark):
    transitions = [">".join(pair) for pair in product([*STATES, "UNKNOWN"], repeat=2)]
    requests = [
        request(request_id, "p1", transition)
        for request_id, transition in enumerate(transitions)
    ]
    is_legal = collect_by_key(
        check_requests(make_df(spark, TRANSITION_REQUESTS, requests)),
        "request_id",
        "legal",
    )
    assert {
        transitions[request_id] for request_id in is_legal if is_legal[request_id]
    } == {
        *[
            "RECEIVED>VALIDATED",
            "VALIDATED>AUTHORIZED",
            "VALIDATED>CAPTURED",
            "AUTHORIZED>CAPTURED",
        ],
        *["CAPTURED>SETTLED", "SETTLED>RECONCILED"],
        *[
            "RECEIVED>FAILED",
            "VALIDATED>FAILED",
            "AUTHORIZED>FAILED",
            "CAPTURED>FAILED",
        ],
    }


def test_chained_transitions_are_applied_and_logged_exactly_once(
    either_spark, tmp_path
):
    cases = [
        ("VALIDATED>FAILED", "STALE"),
        ("RECEIVED>VALIDATED", "APPLIED"),
        ("VALIDATED>AUTHORIZED", "APPLIED"),
        ("VALIDATED>CAPTURED", "STALE"),
        ("AUTHORIZED>SETTLED", "ILLEGAL"),
        ("AUTHORIZED>CAPTURED", "APPLIED"),
        ("CAPTURED>SETTLED", "APPLIED"),
        ("SETTLED>RECONCILED", "APPLIED"),
    ]
    chain = [
        request(request_id, "p1", transition, 5)
        for request_id, (transition, _) in enumerate(cases)
    ]
    out_of_order = [
        request(8, "p2", "CAPTURED>SETTLED"),
        request(9, "p2", "VALIDATED>CAPTURED", 1),
    ]
    store = make_store(
        either_spark,
        tmp_path,
        payments=[payment("p1", state="RECEIVED"), payment("p2")],
        transition_requests=[*reversed(chain), *chain, *out_of_order],
    )
    with stopped_before_commit():
        lifecycle.apply_transitions(store, store.read(TRANSITION_REQUESTS))
    lifecycle.apply_transitions(store, store.read(TRANSITION_REQUESTS))

    outcomes = collect_by_key(
        store.read(tables.TRANSITION_OUTCOMES), "request_id", "outcome"
    )
    assert list(outcomes.values()) == [
        *(outcome for _, outcome in cases),
        "STALE",
        "APPLIED",
    ]
    assert collect_tuples(store.read(tables.REFUSED_TRANSITIONS), "request_id") == [
        (0,),
        (3,),
        (4,),
        (8,),
    ]
    assert collect_by_key(
        store.read(PAYMENTS), "payment_id", "state", "updated_at"
    ) == {
        "p1": ("RECONCILED", at(5)),
        "p2": ("CAPTURED", at(1)),
    }
    assert collect_tuples(store.read(tables.CAPTURES), "payment_id") == [("p2",)]
    assert store.read(STATE_TRANSITIONS).count() == 6
    assert find_log_violations(
        store.read(STATE_TRANSITIONS), store.read(PAYMENTS)
    ).isEmpty()

    committed_snapshot = snapshot_store(store)
    lifecycle.apply_transitions(store, store.read(TRANSITION_REQUESTS))
    assert snapshot_store(store) == committed_snapshot


def test_posting_adds_only_missing_legs(store_of):
    payment_rows = [payment("new"), payment("half"), payment("zero", amount_minor=0)]
    store = store_of(
        payments=payment_rows, ledger_entries=[make_ledger_entry(1, "half", "DEBIT")]
    )
    for _ in range(2):
        ledger.post_ledger(store)
    assert collect_tuples(
        store.read(LEDGER_ENTRIES), "payment_id", "direction", "amount_minor"
    ) == [
        ("half", "CREDIT", 5000),
        ("half", "DEBIT", 1),
        ("new", "CREDIT", 5000),
        ("new", "DEBIT", 5000),
    ]
    assert collect_tuples(store.read(tables.UNPOSTABLE_PAYMENTS), "payment_id") == [
        ("zero",)
    ]


def test_capture_requires_both_legs_and_fails_dead_lettered_payments(store_of):
    failed_id = "00000000-0000-4000-8000-000000000001"
    store = store_of(
        payments=[payment("both"), payment("half"), payment(failed_id)],
        ledger_entries=[
            make_ledger_entry(1, "both", "DEBIT"),
            make_ledger_entry(2, "both", "CREDIT"),
            make_ledger_entry(3, "half", "DEBIT"),
        ],
        topic_records=[make_dead_letter(1, "", error=f"could not store {failed_id}")],
    )
    for seconds in (1, 2):
        lifecycle.capture_payments(store, store.read(TOPIC_RECORDS), at(seconds))
    assert collect_by_key(
        store.read(PAYMENTS), "payment_id", "state", "updated_at"
    ) == {
        "both": ("CAPTURED", at(1)),
        "half": ("VALIDATED", START),
        failed_id: ("FAILED", at(1)),
    }
    assert collect_tuples(store.read(STATE_TRANSITIONS), "to_state") == [
        ("CAPTURED",),
        ("FAILED",),
    ]


def test_restore_deduplicates_by_payment_id_and_idempotency_key(spark, store_of):
    payloads = [
        make_event("known", amount_minor=1),
        make_event("lost", metadata={"a": "b"}),
        make_event("twin", idempotency_key="key-lost"),
        make_event("thief", idempotency_key="key-known"),
    ]
    records = [record(record_id, payload) for record_id, payload in enumerate(payloads)]
    store = store_of(payments=[payment("known")], topic_records=records + records)
    for _ in range(2):
        payments.restore_payments(store, store.read(TOPIC_RECORDS))
    expected_df = make_df(
        spark, PAYMENTS, [payment("known"), payment("lost", metadata={"a": "b"})]
    )
    assert collect_tuples(store.read(PAYMENTS)) == collect_tuples(expected_df)


def test_each_status_request_is_answered_once(store_of):
    lookup_keys = [("P1", None), (None, "key-p1"), ("other", "key-p1"), ("", "")]
    status_requests = [
        {"request_id": request_id, "payment_id": payment_id, "idempotency_key": key}
        for request_id, (payment_id, key) in enumerate(lookup_keys)
    ]
    store = store_of(payments=[payment("p1")], status_requests=status_requests)
    for _ in range(2):
        payments.answer_status_requests(store, store.read(tables.STATUS_REQUESTS))
    responses = collect_by_key(
        store.read(tables.STATUS_ANSWERS), "request_id", "outcome"
    )
    assert responses == {0: "FOUND", 1: "FOUND", 2: "NOT_FOUND", 3: "NO_KEY"}


def test_export_redacts_instruments_and_overwrites_only_affected_partitions(
    spark, tmp_path
):
    metadata = {"card_number": "token-1", "upi_id": None, "channel": "web"}
    initial_rows = [
        payment("p1", metadata=metadata),
        payment("p2"),
        payment("p3", 86400),
    ]
    updated_rows = [payment("p1", metadata=metadata, state="FAILED")]
    export_dir = tmp_path / "export"
    payments.export_redacted(
        make_df(spark, PAYMENTS, initial_rows), str(export_dir), ["upi_id"]
    )
    payments.export_redacted(make_df(spark, PAYMENTS, updated_rows), str(export_dir))

    exported_df = spark.read.parquet(str(export_dir))
    assert collect_by_key(
        exported_df, "payment_id", "state", "metadata", "dropped"
    ) == {
        "p1": ("FAILED", [("channel", "web")], 2),
        "p3": ("VALIDATED", None, 0),
    }
    assert sorted(path.name for path in export_dir.iterdir()) == [
        "day=2025-02-10",
        "day=2025-02-11",
    ]
    for path in export_dir.rglob("*.parquet"):
        assert "token-1" not in str(pq.ParquetFile(path).read().to_pylist())
