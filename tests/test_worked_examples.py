"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from tallyrail.jobs.end_to_end import recover_backlog
from tallyrail.jobs.intake import submit_payments
from tallyrail.jobs.payments import trace_payments
from tallyrail.model import Topic
from tallyrail.queries.catalog import QUERIES
from tallyrail.sources import tables
from tests.support import (
    INT64_MAX,
    START,
    make_account,
    as_json,
    at,
    bank_line,
    batch,
    snapshot_store,
    make_event,
    collect_by_key,
    make_dead_letter,
    outbox_row,
    payment,
    record,
    submission,
    collect_tuples,
)

DAY_SECONDS = 86400
HOUR_MICROS = 3_600_000_000


@pytest.fixture
def query(spark, store_of):
    """Return a function that runs a named query on the given tables and any from earlier calls."""

    def run_query(name, settings=None, **table_rows):
        return QUERIES[name].run(
            spark, store_of(**table_rows).root.path, **settings or {}
        )

    return run_query


def make_ledger_entries(payment_id, seconds=0, **debit_overrides):
    leg = {"payment_id": payment_id, "amount_minor": 5000, "currency": "INR"}
    leg |= {"created_at": at(seconds)}
    return [
        leg | {"direction": "DEBIT", "account": "alpha"} | debit_overrides,
        leg | {"direction": "CREDIT", "account": "clearing_account"},
    ]


def with_row_numbers(column, rows):
    return [row | {column: row_number} for row_number, row in enumerate(rows)]


def test_velocity_count_is_not_reset_by_exact_minute_gap_or_late_event(query):
    event_times = [0, 60, 5, 120, 180.000001, *[181] * 10]
    records = [
        record(n, make_event(f"p{n:02}", seconds))
        for n, seconds in enumerate(event_times)
    ]
    scores_df = query("fraud_consumer", topic_records=records)
    actual = list(
        collect_by_key(scores_df, "payment_id", "velocity_count", "risk_level").values()
    )
    assert actual == [
        *[(count, "LOW") for count in (1, 2, 3, 4, *range(1, 11))],
        (11, "HIGH"),
    ]


def test_aggregates_captured_payments_within_period(query):
    def make_captured_payment(payment_id, seconds, **overrides):
        return payment(payment_id, seconds, state="CAPTURED", **overrides)

    rows = [
        make_captured_payment("b", 0),
        make_captured_payment("B", 9, amount_minor=-1),
        make_captured_payment("end", 10),
        payment("no"),
    ]
    rows += [
        make_captured_payment(payment_id, 1, currency="XTS", amount_minor=INT64_MAX)
        for payment_id in "yx"
    ]
    totals_df = query("aggregate_captured", {"period": (START, at(10))}, payments=rows)
    assert collect_tuples(totals_df) == [
        ("alpha", "INR", 4999, 2, "B,b"),
        ("alpha", "XTS", None, 2, "x,y"),
    ]


def test_batch_call_summary_pagination_and_intake_metrics(query):
    submissions = [
        submission(1, 0, call_id=7, idempotency_key="key-old"),
        submission(2, 0, call_id=7, idempotency_key="key-older"),
        submission(3, 299, call_id=7, idempotency_key="key-old"),
        submission(4, 300, call_id=7, idempotency_key="key-old"),
        submission(5, 0, call_id=8, amount_minor=0),
        submission(6, 3600),
        submission(7, 0, source="card"),
    ]
    seed_tables = {
        "accounts": [make_account()],
        "payments": [payment("old"), payment("older")],
    }
    summary_df = query("batch_submit_summary", submissions=submissions, **seed_tables)
    assert collect_tuples(summary_df) == [
        (7, 0, 3, 1, "old,older,old"),
        (8, 0, 0, 1, ""),
    ]
    pages_df = query("batch_call_pages", {"page_size": 2})
    assert collect_tuples(pages_df) == [(7, 1, "old,older"), (7, 2, "old")]
    assert collect_tuples(query("intake_metrics")) == [
        (START, "CARD", 5, 0, 3, 1, 0, 1, 5 / 3600, 0.2, 0.6),
        (START, "OTHER", 1, 0, 0, 0, 1, 0, 1 / 3600, 0, 0),
        (at(3600), "CARD", 1, 1, 0, 0, 0, 0, 1 / 3600, 0, 0),
    ]


def test_most_specific_limit_applies_and_rejection_does_not_reserve_idempotency_key(
    store_of,
):
    limits = [("alpha", "INR", 900), (None, "INR", 500), (None, None, 100)]
    submissions = [
        submission(1, currency="INR", amount_minor=900),
        submission(2, currency="INR", amount_minor=501, account_id="beta"),
        submission(3, currency="inr", amount_minor=101),
        submission(4, currency="inr", amount_minor=100, idempotency_key="key-3"),
    ]
    store = store_of(
        submissions=submissions,
        accounts=[make_account(), make_account("beta")],
        amount_limits=[dict(zip(tables.AMOUNT_LIMITS.columns, row)) for row in limits],
    )
    submit_payments(store, store.read(tables.SUBMISSIONS))
    assert collect_tuples(
        store.read(tables.REJECTED_SUBMISSIONS), "seq", "reason", "limit_minor"
    ) == [
        (2, "AMOUNT_OVER_LIMIT", 500),
        (3, "AMOUNT_OVER_LIMIT", 100),
    ]
    assert collect_tuples(store.read(tables.PAYMENTS), "submission_seq") == [(1,), (4,)]


def test_payment_with_very_long_metadata_key_is_paid_out(query):
    long_key_submission = submission(
        2, metadata={"card_number": "token-1", "n" * 60_000: "v"}
    )
    batches_df = query(
        "intake_to_payout",
        submissions=[submission(1), long_key_submission],
        accounts=[make_account()],
    )
    assert collect_tuples(batches_df, "total_minor", "txn_count") == [(5000, 2)]


def test_lookup_is_case_insensitive_for_payment_ids_but_not_idempotency_keys(query):
    lookup_keys = [("P1", "KEY-p1"), ("", "key-p1"), (" p1", None), (None, "")]
    requests = [
        {"payment_id": payment_id, "idempotency_key": key}
        for payment_id, key in lookup_keys
    ]
    requests = with_row_numbers("request_id", requests)
    results_df = query(
        "lookup_payments", status_requests=requests, payments=[payment("p1")]
    )
    assert collect_tuples(
        results_df, "request_id", "key_kind", "found", "metadata_entries"
    ) == [
        (0, "IDEMPOTENCY_KEY", False, None),
        (0, "PAYMENT_ID", True, 0),
        (1, "IDEMPOTENCY_KEY", True, 0),
        (2, "PAYMENT_ID", False, None),
    ]


def test_review_queue_is_oldest_first_and_excludes_reviewed_payments(query):
    burst_payments = [payment(f"p{n:02}", n) for n in range(1, 13)]
    burst_payments.append(payment("large", 13, amount_minor=1_000_001))
    undecided_review = {"review_id": 1, "payment_id": "p12", "reviewed_at": START}
    queue_df = query(
        "review_queue", payments=burst_payments, fraud_reviews=[undecided_review]
    )
    assert collect_tuples(
        queue_df, "queue_position", "payment_id", "score", "risk_level"
    ) == [
        (1, "p11", 0.5, "HIGH"),
        (2, "large", 0.9, "CRITICAL"),
    ]


def test_dead_letters_are_counted_with_ids_masked(query):
    errors = [f"no {digit * 8}-0000-0000-0000-{digit * 12}" for digit in "aF"]
    dead_letters = [
        make_dead_letter(n, "same", error=error, failed_at=at(n))
        for n, error in enumerate(errors)
    ]
    summary_df = query(
        "dlq_summary",
        topic_records=[*dead_letters * 2, make_dead_letter(5, "x", error=None)],
    )
    assert collect_tuples(summary_df) == [
        ("", "", "UNREADABLE", 1, 0, None, None),
        ("ledger-consumer", Topic.RECEIVED, "no <id>", 2, 1, START, at(1)),
    ]


def test_outbox_row_is_pending_from_creation_until_published(query):
    rows = [
        outbox_row(1, published_at=at(7200)),
        outbox_row(2, created_at=at(1), published_at=at(3601)),
        outbox_row(3, published_at=at(-1)),
    ]
    lag_df = query(
        "outbox_lag", {"first_check": START, "last_check": at(7200)}, outbox=rows
    )
    assert collect_by_key(lag_df, "checked_at", "backlog", "lag_micros") == {
        START: (1, 0),
        at(3600): (2, HOUR_MICROS),
        at(7200): (0, None),
    }


def test_stranded_payments_report_earliest_missed_batch(query):
    payment_times = {"missed": 0, "before all": -61, "not yet passed": 3600}
    rows = [
        payment(payment_id, seconds, state="CAPTURED")
        for payment_id, seconds in payment_times.items()
    ]
    batches = [batch("a"), batch("b", -60, 60)]
    stranded_df = query("stranded_payments", payments=rows, settlement_batches=batches)
    assert collect_by_key(stranded_df, "payment_id", "cause", "batch_id") == {
        "missed": ("MISSED_BATCH", "b"),
        "before all": ("NO_BATCH", None),
    }


def test_bank_lines_match_oldest_open_batch_at_most_once(query):
    batches = [
        batch("b"),
        batch("a", 0, 7200),
        batch("named"),
        batch("done", status="RECONCILED"),
    ]
    confirmation_times = [3599, 7200, 7200, 9000]
    bank_lines = [
        *[bank_line(n, "", seconds) for n, seconds in enumerate(confirmation_times)],
        bank_line(9, "named"),
    ]
    matches_df = query(
        "match_bank_lines",
        settlement_batches=batches,
        bank_confirmations=bank_lines * 2,
    )
    assert collect_tuples(matches_df) == [
        (0, None, None),
        (1, "b", HOUR_MICROS),
        (2, "a", 0),
        (3, None, None),
    ]


def test_balances_and_clearing_position_carry_forward_across_days(query):
    entries = with_row_numbers(
        "entry_id",
        [
            *make_ledger_entries("january", -20 * DAY_SECONDS),
            *make_ledger_entries("p1"),
            *make_ledger_entries("p2", 2 * DAY_SECONDS),
        ],
    )
    balances_df = query("daily_balances", ledger_entries=entries).filter(
        "account = 'alpha'"
    )
    balances_by_day = collect_by_key(
        balances_df, "day", "opening_minor", "debit_minor", "closing_minor"
    )
    assert [balances_by_day[date(2025, 2, day)] for day in (1, 10, 11, 12, 28)] == [
        (-5000, 0, -5000),
        (-5000, 5000, -10000),
        (-10000, 0, -10000),
        (-10000, 5000, -15000),
        (-15000, 0, -15000),
    ]
    position_df = query(
        "clearing_position",
        settlement_batches=[batch("b", total_minor=7000)],
        bank_confirmations=[bank_line(1, "b", DAY_SECONDS)] * 2,
    )
    assert collect_by_key(
        position_df, "day", "unbatched_minor", "unconfirmed_minor"
    ) == {
        date(2025, 1, 21): (5000, 0),
        date(2025, 2, 10): (3000, 7000),
        date(2025, 2, 11): (3000, 2000),
        date(2025, 2, 12): (8000, 2000),
    }


def test_rail_with_only_old_payments_still_has_forecast(query):
    forecast_df = query(
        "volume_forecast", payments=[payment("p1", -28 * DAY_SECONDS)]
    ).filter("forecast > 0")
    assert collect_tuples(forecast_df, "hour_start", "forecast") == [
        (at(14 * DAY_SECONDS), pytest.approx(1 / 63))
    ]


def test_delivery_audit_detects_all_fault_types(query):
    published_rows = [outbox_row(n, published_at=START) for n in (0, 2, 4, 6)]
    outbox_rows = [
        *published_rows,
        outbox_row(9, aggregate_id="p2"),
        outbox_row(3),
        outbox_row(5),
    ]
    records = [
        record(n, make_event(payment_id))
        for n, payment_id in enumerate(["p0", "p5", "p6", "p6"])
    ]
    payments = [payment(f"p{n}") for n in range(7)]
    faults_df = query(
        "delivery_audit", payments=payments, outbox=outbox_rows, topic_records=records
    )
    assert collect_by_key(faults_df, "payment_id", "fault") == {
        "p1": "NO_OUTBOX_ROW",
        "p2": "MANY_OUTBOX_ROWS",
        "p3": "PENDING",
        "p4": "LOST",
        "p5": "UNSTAMPED",
        "p6": "REDELIVERED",
    }


def test_topic_order_audit_detects_out_of_order_event(query):
    outbox_rows = [outbox_row(1), outbox_row(2), outbox_row(3, partition_key="beta")]
    records = [
        record(n, make_event(payment_id))
        for n, payment_id in enumerate(["p3", "p2", "p1"])
    ]
    out_of_order_df = query(
        "topic_order_audit", outbox=outbox_rows, topic_records=records
    )
    assert collect_tuples(out_of_order_df) == [(1, Topic.RECEIVED, "alpha", 2, 1)]


def test_ledger_reconciliation_detects_all_fault_types(query):
    entries = [
        *make_ledger_entries("fine"),
        *make_ledger_entries("UNKNOWN_PAYMENT"),
        *make_ledger_entries("MISSING_LEG")[:1],
        *make_ledger_entries("UNEXPECTED_LEG"),
        *make_ledger_entries("WRONG_AMOUNT", amount_minor=1),
        *make_ledger_entries("WRONG_CURRENCY", currency="inr"),
        *make_ledger_entries("WRONG_ACCOUNT", account="beta"),
    ]
    payment_ids = {row["payment_id"] for row in entries}
    payments = [
        payment(
            payment_id, state="FAILED" if payment_id == "UNEXPECTED_LEG" else "CAPTURED"
        )
        for payment_id in payment_ids - {"UNKNOWN_PAYMENT"}
    ]
    faults_df = query(
        "ledger_reconciliation",
        payments=payments,
        ledger_entries=with_row_numbers("entry_id", entries),
    )
    assert collect_tuples(faults_df) == sorted(
        (payment_id, payment_id) for payment_id in payment_ids - {"fine"}
    )


def test_state_log_audit_detects_all_fault_types(query):
    transitions = {
        "fine": ["RECEIVED>VALIDATED"],
        "NO_LOG": [],
        "UNKNOWN_PAYMENT": ["RECEIVED>VALIDATED"],
        "ILLEGAL_STEP": ["CAPTURED>VALIDATED"],
        "BROKEN_CHAIN": ["RECEIVED>VALIDATED"] * 2,
        "STATE_MISMATCH": ["RECEIVED>FAILED"],
    }
    log_rows = [
        dict(
            zip(("from_state", "to_state"), transition.split(">")),
            payment_id=payment_id,
            created_at=START,
        )
        for payment_id in transitions
        for transition in transitions[payment_id]
    ]
    payments = [
        payment(payment_id)
        for payment_id in transitions
        if payment_id != "UNKNOWN_PAYMENT"
    ]
    log_rows = with_row_numbers("transition_id", log_rows)
    faults_df = query("state_log_audit", payments=payments, state_transitions=log_rows)
    assert collect_tuples(faults_df) == sorted(
        (payment_id, payment_id) for payment_id in transitions if payment_id != "fine"
    )


def test_payout_audit_and_bank_exceptions_detect_all_fault_types(query):
    payouts = [("a", "fine", 5000), ("a", "fine", 5000), ("b", "UNKNOWN_BATCH", 1)]
    payouts += [
        ("c", "ISSUED_TWICE", 5000),
        ("d", "ISSUED_TWICE", 5000),
        ("e", "WRONG_TOTAL", 1),
    ]
    records = [
        record(
            n,
            as_json(payout_id=payout_id, batch_id=batch_id, total_minor=total),
            Topic.PAYOUTS,
        )
        for n, (payout_id, batch_id, total) in enumerate(payouts)
    ]
    faulty_batch_ids = ["ISSUED_TWICE", "NO_PAYOUT", "WRONG_TOTAL"]
    batches = [
        batch(batch_id, n) for n, batch_id in enumerate(["fine", *faulty_batch_ids])
    ]
    faults_df = query(
        "payout_event_audit", settlement_batches=batches, topic_records=records
    )
    assert collect_by_key(faults_df, "batch_id", "fault") == {
        batch_id: batch_id for batch_id in [*faulty_batch_ids, "UNKNOWN_BATCH"]
    }

    bank_lines = [
        bank_line(n, batch_id)
        for n, batch_id in enumerate(["fine", "fine", "", "other"])
    ]
    bank_lines += [
        bank_line(4, "fine", currency=None),
        bank_line(5, "fine", amount_minor=1),
    ]
    exceptions_df = query("bank_exceptions", bank_confirmations=bank_lines)
    assert collect_by_key(exceptions_df, "confirmation_id", "fault") == {
        1: "PAID_TWICE",
        2: "NO_REFERENCE",
        3: "UNKNOWN_BATCH",
        4: "WRONG_CURRENCY",
        5: "WRONG_AMOUNT",
    }


def test_audits_detect_batch_total_mismatches_and_event_drift(query):
    batches = [batch("fine"), batch("count", 0, 1, txn_count=2), batch("empty", 1, 2)]
    payments = [payment("p1", state="SETTLED")]
    mismatches_df = query(
        "batch_total_audit", settlement_batches=batches, payments=payments
    )
    assert collect_tuples(mismatches_df) == [
        ("count", 2, 1, 5000, 5000),
        ("empty", 1, 0, 5000, 0),
    ]

    drifted_event = make_event("p1", account_id="beta", amount_minor=7, currency="inr")
    records = [
        record(*args)
        for args in enumerate([make_event("p1"), drifted_event, make_event("p2")])
    ]
    assert collect_tuples(query("event_drift_audit", topic_records=records)) == [
        (1, "ACCOUNT", "p1", "beta", "alpha"),
        (1, "AMOUNT", "p1", "7", "5000"),
        (1, "CURRENCY", "p1", "inr", "INR"),
        (2, "UNKNOWN_PAYMENT", "p2", None, None),
    ]


def test_payment_journey_records_each_stage_once_and_updates_on_rerun(store_of):
    payout = outbox_row(5, aggregate_id="a", topic=Topic.PAYOUTS, published_at=at(5))
    store = store_of(
        payments=[payment("p1", state="SETTLED"), payment("p2")],
        outbox=[outbox_row(1, published_at=at(1)), payout],
        topic_records=[record(n, make_event("p1"), appended_at=at(n)) for n in (9, 2)],
        ledger_entries=with_row_numbers(
            "entry_id",
            [
                *make_ledger_entries("p1", 3, created_at=at(4)),
                make_ledger_entries("p2")[0],
            ],
        ),
        settlement_batches=[batch("b"), batch("a", 0, 60)],
        bank_confirmations=[bank_line(1, "a", 6), bank_line(2, "a", 0, amount_minor=1)],
    )
    records_df = store.read(tables.TOPIC_RECORDS)
    bank_lines_df = store.read(tables.BANK_CONFIRMATIONS)
    for available_lines_df in (bank_lines_df.limit(0), bank_lines_df):
        trace_payments(store, records_df, available_lines_df)
    assert collect_tuples(store.read(tables.PAYMENT_JOURNEYS)) == [
        ("p1", "SETTLED", START, at(1), at(2), at(4), "a", at(5), at(6), 6_000_000),
        ("p2", "VALIDATED", START, *[None] * 7),
    ]


def test_recovery_pays_delivered_lost_pending_and_unqueued_payments_once(
    store_of, topics
):
    # Exported record 2 has the same ID as a lost outbox row. Record 3 is malformed.
    store = store_of(
        payments=[payment(f"p{n}") for n in range(1, 5)],
        outbox=[*[outbox_row(n, published_at=START) for n in (1, 2)], outbox_row(3)],
        topic_records=[record(2, make_event("p1")), record(3, "{")],
    )

    def recover_and_snapshot():
        recover_backlog(
            store, topics, store.read(tables.TOPIC_RECORDS), at(DAY_SECONDS)
        )
        return snapshot_store(store), collect_tuples(topics.read())

    assert recover_and_snapshot() == recover_and_snapshot()
    assert collect_tuples(store.read(tables.SETTLEMENT_BATCHES), "total_minor") == [
        (20_000,)
    ]
    assert store.read(tables.LEDGER_ENTRIES).count() == 8
    assert dict(collect_tuples(topics.read().groupBy("topic").count())) == {
        Topic.RECEIVED: 3,
        Topic.DEAD_LETTERS: 1,
        Topic.SETTLED: 1,
        Topic.PAYOUTS: 1,
    }
