"""Tests for settlement, reconciliation and the end-to-end submission-to-payout pipeline."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyrail.jobs.end_to_end import intake_to_payout
from tallyrail.jobs.settlement import (
    settle_with_carry_forward,
    reconcile_payouts,
    settle,
)
from tallyrail.model import Topic
from tallyrail.operators import ledger, lifecycle, outbox, payouts, settlement
from tallyrail.operators.settlement import Schedule
from tallyrail.sources import tables
from tallyrail.sources.tables import (
    LEDGER_ENTRIES,
    OUTBOX,
    PAYMENTS,
    SETTLEMENT_BATCHES,
    STATE_TRANSITIONS,
)
from tests.odd_tables import EdgeCaseTables
from tests.support import (
    INT64_MAX,
    START,
    at,
    bank_line,
    batch,
    snapshot_store,
    collect_by_key,
    outbox_row,
    payment,
    stopped_before_commit,
    collect_tuples,
)

DUE_AT = at(hours=1, minutes=5)


def make_captured_payment(payment_id, seconds=0, **overrides):
    return payment(payment_id, seconds, state="CAPTURED", **overrides)


def test_settle_creates_one_batch_per_account_and_currency_idempotently(store_of):
    store = store_of(
        payments=[
            *[
                make_captured_payment(f"a{i}", amount_minor=amount)
                for i, amount in enumerate([7, -2])
            ],
            make_captured_payment("dollars", currency="USD"),
            make_captured_payment("other", 3599.999999, account_id="beta"),
            make_captured_payment("next hour", 3600),
            payment("not captured"),
            *[
                make_captured_payment(
                    f"huge{suffix}", account_id="gamma", amount_minor=INT64_MAX
                )
                for suffix in "12"
            ],
        ]
    )
    initial_snapshot = snapshot_store(store)
    with stopped_before_commit():
        settle(store, DUE_AT)
    assert snapshot_store(store) == initial_snapshot

    settle(store, DUE_AT)
    batches_df = store.read(SETTLEMENT_BATCHES)
    assert collect_tuples(
        batches_df, "account_id", "currency", "total_minor", "txn_count", "status"
    ) == [
        ("alpha", "INR", 5, 2, "PENDING"),
        ("alpha", "USD", 5000, 1, "PENDING"),
        ("beta", "INR", 5000, 1, "PENDING"),
    ]
    settled_ids = collect_tuples(
        store.read(PAYMENTS).filter("state = 'SETTLED'"), "payment_id"
    )
    assert settled_ids == [("a0",), ("a1",), ("dollars",), ("other",)]
    assert (
        collect_tuples(
            store.read(STATE_TRANSITIONS).join(batches_df, "batch_id"), "payment_id"
        )
        == settled_ids
    )
    rejected_groups = collect_tuples(
        store.read(tables.REFUSED_GROUPS), "account_id", "reason"
    )
    assert rejected_groups == [("gamma", "TOTAL_OVERFLOW")]

    settled_snapshot = snapshot_store(store)
    settle(store, DUE_AT + timedelta(minutes=1))
    assert snapshot_store(store) == settled_snapshot


def test_settle_enqueues_settled_event_and_payout_for_batch_total(store_of):
    store = store_of(
        payments=[
            make_captured_payment("p1", amount_minor=9000),
            make_captured_payment("p2", amount_minor=999),
        ]
    )
    settle(store, DUE_AT - timedelta(microseconds=1))
    assert store.read(OUTBOX).isEmpty()

    settle(store, DUE_AT)
    [(batch_id,)] = collect_tuples(store.read(SETTLEMENT_BATCHES), "batch_id")
    payloads = collect_by_key(
        outbox.filter_pending(store.read(OUTBOX)), "topic", "payload"
    )
    common_fields = {
        "batch_id": batch_id,
        "account_id": "alpha",
        "currency": "INR",
        "total_minor": 9999,
    }
    assert json.loads(payloads[Topic.SETTLED]) == common_fields | {
        "window_start": "2025-02-10T09:00:00.000000Z",
        "window_end": "2025-02-10T10:00:00.000000Z",
        "txn_count": 2,
    }
    payout = json.loads(payloads[Topic.PAYOUTS])
    assert payout.pop("payout_id") != batch_id
    assert payout == common_fields | {"requested_at": "2025-02-10T10:05:00.000000Z"}


def test_late_payment_is_carried_forward_without_reopening_batch(store_of):
    store = store_of(
        payments=[make_captured_payment("missed")], settlement_batches=[batch("b1")]
    )
    settle(store, at(hours=3))
    assert store.added(SETTLEMENT_BATCHES).isEmpty()

    for _ in range(2):
        settle_with_carry_forward(store, at(hours=3))
    [(batch_id, window_start)] = collect_tuples(
        store.added(SETTLEMENT_BATCHES), "batch_id", "window_start"
    )
    assert window_start == at(hours=1)
    assert collect_tuples(store.read(STATE_TRANSITIONS), "payment_id", "batch_id") == [
        ("missed", batch_id)
    ]
    assert collect_tuples(store.read(PAYMENTS), "state") == [("SETTLED",)]


def test_schedule_rejects_zero_window_size():
    with pytest.raises(ValueError, match="positive size"):
        Schedule(size=timedelta(0))


def test_reconcile_transitions_batches_and_payments_exactly_once(store_of):
    store = store_of(
        settlement_batches=[
            batch("sent"),
            batch("overlapping", -60, 60, status="PAYOUT_SENT"),
            batch("unsent", 3600, 7200),
            batch("short", 7200, 10800, status="PAYOUT_SENT"),
        ],
        outbox=[
            outbox_row(1, aggregate_id="sent", topic=Topic.PAYOUTS, published_at=START)
        ],
        bank_confirmations=[
            *[
                bank_line(n, batch_id)
                for n, batch_id in enumerate(["sent", "overlapping", "unsent", "?"])
            ],
            bank_line(4, "short", amount_minor=1),
        ],
        payments=[payment("p1", state="SETTLED"), payment("p2", 3600, state="SETTLED")],
    )
    confirmations_df = store.read(tables.BANK_CONFIRMATIONS)
    reconcile_payouts(store, confirmations_df, DUE_AT)
    assert collect_by_key(store.read(SETTLEMENT_BATCHES), "batch_id", "status") == {
        "sent": "RECONCILED",
        "overlapping": "RECONCILED",
        "unsent": "PENDING",
        "short": "PAYOUT_SENT",
    }
    states = collect_by_key(store.read(PAYMENTS), "payment_id", "state")
    assert states == {"p1": "RECONCILED", "p2": "SETTLED"}
    assert collect_tuples(store.read(STATE_TRANSITIONS), "payment_id") == [("p1",)]
    faults = collect_by_key(
        store.read(tables.BANK_EXCEPTIONS), "confirmation_id", "fault"
    )
    assert faults == {3: "UNKNOWN_BATCH", 4: "WRONG_AMOUNT"}

    reconciled_snapshot = snapshot_store(store)
    reconcile_payouts(store, confirmations_df, DUE_AT)
    assert snapshot_store(store) == reconciled_snapshot


def test_pipeline_passes_all_audits_after_crash_at_each_stage(store_of, topics):
    edge_case_tables = EdgeCaseTables(seed=3).tables()
    store = store_of(
        submissions=edge_case_tables["submissions"],
        accounts=edge_case_tables["accounts"],
    )

    def run_pipeline():
        intake_to_payout(store, topics, store.read(tables.SUBMISSIONS), at(days=60))

    for stage in ("intake", "relay", "consumers", "settlement", "relay"):
        with stopped_before_commit(stage):
            run_pipeline()
    run_pipeline()

    payments_df, entries_df, batches_df = map(
        store.read, (PAYMENTS, LEDGER_ENTRIES, SETTLEMENT_BATCHES)
    )
    payment_count = len(collect_by_key(payments_df, "idempotency_key", "payment_id"))
    assert payment_count > 10
    assert store.read(tables.FRAUD_SCORES).count() == payment_count
    assert store.read(tables.NOTIFICATIONS).count() == payment_count
    assert (
        ledger.check_payment_balances(entries_df).filter("balanced").count()
        == payment_count
    )
    assert topics.read().count() == payment_count + 2 * batches_df.count()
    settled_count = payments_df.filter("state = 'SETTLED'").count()
    assert batches_df.agg(F.sum("txn_count")).first()[0] == settled_count > 10
    for violations_df in (
        outbox.find_delivery_violations(payments_df, store.read(OUTBOX), topics.read()),
        outbox.find_out_of_order_events(store.read(OUTBOX), topics.read()),
        ledger.find_posting_mismatches(payments_df, entries_df),
        lifecycle.find_log_violations(store.read(STATE_TRANSITIONS), payments_df),
        settlement.find_total_mismatches(payments_df, batches_df),
        payouts.find_payout_violations(batches_df, topics.read()),
    ):
        assert collect_tuples(violations_df) == []
