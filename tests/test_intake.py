"""Tests for loading, normalizing, validating, deduplicating and booking submissions."""

import hashlib
import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr

from tallyrail.jobs.intake import (
    quarantine_amounts,
    quarantine_submissions,
    submit_payments,
)
from tallyrail.jobs.landing import load_submission_files
from tallyrail.operators import idempotency, intake, normalize, validate
from tallyrail.operators.events import RECEIVED_FIELDS
from tallyrail.operators.intake import IntakePolicy
from tallyrail.plans import hot_keys
from tallyrail.sources import tables
from tallyrail.sources.tables import (
    ACCOUNTS,
    ACKNOWLEDGEMENTS,
    OUTBOX,
    PAYMENTS,
    SUBMISSIONS,
)
from tests.odd_tables import EdgeCaseTables
from tests.support import (
    INT64_MAX,
    START,
    make_account,
    as_json,
    at,
    snapshot_store,
    make_df,
    collect_by_key,
    payment,
    explain_plan,
    stopped_before_commit,
    submission,
    collect_tuples,
)


def decide(spark, submissions, payments=(), policy=IntakePolicy()):
    accounts_df = make_df(spark, ACCOUNTS, [make_account()])
    payments_df = make_df(spark, PAYMENTS, list(payments))
    return intake.assign_outcomes(
        make_df(spark, SUBMISSIONS, submissions), accounts_df, payments_df, policy
    )


def test_submission_writes_payment_outbox_event_transition_and_ack(store_of):
    store = store_of(submissions=[submission(1, metadata={"channel": "web"})])
    submit_payments(store, store.read(SUBMISSIONS), IntakePolicy(rules=list))

    [(payment_id, *ack)] = collect_tuples(
        store.read(ACKNOWLEDGEMENTS), "payment_id", "state", "received_at"
    )
    assert ack == ["RECEIVED", START]
    payments = collect_tuples(
        store.read(PAYMENTS), "payment_id", "state", "amount_minor", "created_at"
    )
    assert payments == [(payment_id, "VALIDATED", 2500, START)]
    outbox_rows = collect_tuples(
        store.read(OUTBOX), "aggregate_id", "topic", "partition_key", "published_at"
    )
    assert outbox_rows == [(payment_id, "payments.received", "alpha", None)]
    transitions = collect_tuples(
        store.read(tables.STATE_TRANSITIONS), "payment_id", "from_state", "to_state"
    )
    assert transitions == [(payment_id, "RECEIVED", "VALIDATED")]


def test_events_match_payments_and_rejects_match_submissions(store_of):
    edge_cases = EdgeCaseTables(seed=2).tables()
    store = store_of(
        submissions=edge_cases["submissions"], accounts=edge_cases["accounts"]
    )
    submit_payments(store, store.read(SUBMISSIONS))
    submissions_by_seq = {row["seq"]: row for row in edge_cases["submissions"]}
    acks = collect_by_key(store.read(ACKNOWLEDGEMENTS), "seq", "outcome", "payment_id")
    accepted_seqs = [seq for seq in sorted(acks) if acks[seq][0] == "ACCEPTED"]
    payments_by_id = {
        row["payment_id"]: row for row in store.read(PAYMENTS).toArrow().to_pylist()
    }
    events = [
        json.loads(payload)
        for _, payload in collect_tuples(store.read(OUTBOX), "outbox_id", "payload")
    ]

    assert set(acks) == set(submissions_by_seq)
    assert [event["payment_id"] for event in events] == [
        acks[seq][1] for seq in accepted_seqs
    ]
    assert len({event.pop("event_id") for event in events}) == len(payments_by_id) > 10
    for seq, event in zip(accepted_seqs, events):
        row = payments_by_id[event["payment_id"]]
        expected = {
            name: row[name]
            for name in row
            if name in RECEIVED_FIELDS and row[name] != ""
        }
        expected |= {
            "event_type": "payment.received",
            "metadata": dict(row["metadata"]),
        }
        assert (
            event | {"created_at": datetime.fromisoformat(event["created_at"])}
            == expected
        )
        submitted_metadata = {
            pair
            for pair in submissions_by_seq[seq]["metadata"].items()
            if pair[1] is not None
        }
        assert submitted_metadata <= set(row["metadata"])

    rejected_seqs = [seq for seq in acks if acks[seq][1] is None]
    originals = collect_tuples(
        store.read(SUBMISSIONS).filter(col("seq").isin(rejected_seqs))
    )
    rejects = collect_tuples(store.read(tables.REJECTED_SUBMISSIONS))
    assert rejects == [(*row, acks[row[0]][0], None) for row in originals]


def test_submit_payments_is_atomic_and_idempotent(store_of):
    duplicates = [submission(seq, idempotency_key="one") for seq in range(1, 21)]
    store = store_of(
        submissions=[*duplicates, submission(21, currency="")],
        accounts=[make_account()],
    )
    initial_snapshot = snapshot_store(store)
    with stopped_before_commit():
        submit_payments(store, store.read(SUBMISSIONS))
    assert snapshot_store(store) == initial_snapshot

    submit_payments(store, store.read(SUBMISSIONS))
    committed_snapshot = snapshot_store(store)
    counts = [
        len(committed_snapshot[name])
        for name in ("payments", "outbox", "acknowledgements")
    ]
    assert counts == [1, 1, 21]
    submit_payments(store, store.read(SUBMISSIONS))
    assert snapshot_store(store) == committed_snapshot


def test_idempotency_key_belongs_to_existing_payment_or_first_valid_submission(spark):
    retries = [
        submission(seq, time, idempotency_key="k")
        for seq, time in enumerate([200, 0, 300])
    ]
    corrected = [submission(3, currency=""), submission(4, 1, idempotency_key="key-3")]
    already_booked = [submission(5, 299, idempotency_key="key-old", amount_minor=1)]
    outcomes_df = decide(spark, retries + corrected + already_booked, [payment("old")])
    assert collect_by_key(
        outcomes_df, "seq", "outcome", "holder_seq", "booked_payment_id"
    ) == {
        0: ("DEDUPLICATED", 1, None),
        1: ("ACCEPTED", 1, None),
        2: ("KEY_CONFLICT", 1, None),
        3: ("CURRENCY_REQUIRED", None, None),
        4: ("ACCEPTED", 4, None),
        5: ("DEDUPLICATED", None, "old"),
    }


def test_missing_idempotency_key_is_derived_from_content_hash(spark):
    keyless = submission(1, idempotency_key=None, external_txn_id=None)
    digest = hashlib.sha256(b"CARD||alpha|2500|USD").hexdigest()
    assert collect_tuples(decide(spark, [keyless]), "idempotency_key") == [
        (f"derived:{digest}",)
    ]


def test_policy_can_disable_metadata_overrides_and_drop_entries(spark):
    metadata = {"card_number": "token-1", "amount": "0.01", "currency": "EUR"}
    policy = IntakePolicy(metadata_wins=False, dropped_entries=("card_number",))
    submissions = [
        submission(1, metadata=metadata),
        submission(2, metadata=metadata, currency=""),
    ]
    outcomes_df = decide(spark, submissions, policy=policy)
    accepted_df = intake.get_accepted_payments(outcomes_df, policy)
    [(amount, currency, accepted_metadata)] = collect_tuples(
        accepted_df, "amount_minor", "currency", "metadata"
    )
    assert (amount, currency, dict(accepted_metadata)["amount"]) == (
        2500,
        "USD",
        "25.00",
    )
    [(rejected_metadata,)] = collect_tuples(
        intake.get_rejected_submissions(outcomes_df), "metadata"
    )
    assert "card_number" not in dict(accepted_metadata) | dict(rejected_metadata)


def test_policy_supports_custom_normalizers_and_rules(spark):
    policy = IntakePolicy(
        normalizers={
            ("WALLET", 2): normalize.make_normalizer(
                amount="total", external_txn_id="ref"
            )
        },
        rules=lambda: [
            *validate.standard_rules(),
            ("TOO_LARGE", col("amount_minor") > 999),
        ],
    )
    wallet = {"source": "WALLET", "schema_version": 2}
    submissions = [
        submission(1, metadata={"total": "9.99", "ref": "r1"}, **wallet),
        submission(2, metadata={"total": "10"}, **wallet),
        submission(3, **wallet),
        submission(4),
    ]
    assert collect_by_key(
        decide(spark, submissions, policy=policy), "seq", "outcome", "external_txn_id"
    ) == {
        1: ("ACCEPTED", "r1"),
        2: ("TOO_LARGE", ""),
        3: ("AMOUNT_EMPTY", None),
        4: ("NO_NORMALIZER", None),
    }


def test_quarantining_rejects_is_idempotent(store_of):
    submissions = [
        submission(1),
        submission(2, source="CASH"),
        submission(3, metadata={"amount": "1.234"}),
    ]
    store = store_of(submissions=submissions)
    submissions_df = store.read(SUBMISSIONS)
    amounts_df = submissions_df.selectExpr(
        "seq", "metadata['amount'] AS amount_text"
    ).dropna()
    for _ in range(2):
        quarantine_submissions(
            store, submissions_df, normalize.normalize(submissions_df)
        )
        quarantine_amounts(store, normalize.convert_amounts(amounts_df))
    assert collect_tuples(
        store.read(tables.REJECTED_SUBMISSIONS), "seq", "source", "reason"
    ) == [
        (2, "CASH", "UNSUPPORTED_SOURCE"),
        (3, "CARD", "AMOUNT_PRECISION"),
    ]
    assert collect_tuples(store.read(tables.QUARANTINED_AMOUNTS)) == [
        (3, "1.234", "AMOUNT_PRECISION")
    ]


def test_claims_expire_and_duplicates_do_not_extend_ttl(either_spark):
    times = [0, 0, 200, 299.999999, 400, 600, 699, 700, 700]
    submissions = [
        submission(seq, time, idempotency_key="k") for seq, time in enumerate(times)
    ]
    claims_df = idempotency.claim_keys(make_df(either_spark, SUBMISSIONS, submissions))
    winner_seqs = [0, 0, 0, 0, 4, 4, 4, 7, 7]
    assert collect_by_key(claims_df, "seq", "claimed", "winner_seq", "claimed_at") == {
        seq: (seq == winner_seq, winner_seq, at(times[winner_seq]))
        for seq, winner_seq in enumerate(winner_seqs)
    }


def test_claim_keys_handles_many_successive_claims_on_one_key(spark):
    submissions_df = spark.range(60_000).selectExpr(
        "id AS seq",
        "'k' AS idempotency_key",
        "timestamp_seconds(id * 120) AS submitted_at",
    )
    claims_df = idempotency.claim_keys(submissions_df)
    assert collect_tuples(
        claims_df.groupBy(expr("winner_seq = seq - seq % 3")).count()
    ) == [(True, 60_000)]


def test_claim_keys_avoids_collect_list_above_hot_key_limit(
    splitting_spark, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MOST_HOT_KEYS", 1)
    submissions = [
        submission(seq, seq * 100, idempotency_key=f"k{seq % 2}") for seq in range(16)
    ]
    claims_df = idempotency.claim_keys(
        make_df(splitting_spark, SUBMISSIONS, submissions)
    )
    assert "collect_list" not in explain_plan(claims_df)
    assert collect_by_key(claims_df, "seq", "claimed") == {
        seq: seq % 4 < 2 for seq in range(16)
    }


def test_claim_keys_requires_positive_ttl(spark):
    with pytest.raises(ValueError, match="positive"):
        idempotency.claim_keys(make_df(spark, SUBMISSIONS, []), timedelta(0))


def test_landing_file_lines_are_loaded_intact_or_quarantined(store_of, tmp_path):
    metadata = {"note": 'two\nlines "quoted" \N{SNOWMAN}'}
    valid_line = as_json(
        **submission(
            1, 0.000001, amount_minor=INT64_MAX, currency="", metadata=metadata
        )
    )
    # These lines are intentionally malformed.
    malformed_lines = [
        valid_line[:-1],
        as_json(**submission(2, amount_minor="5")),
        as_json(seq=3),
        "[]",
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.json").write_text(
        "\n".join([valid_line, *malformed_lines, valid_line])
    )
    store = store_of()
    for _ in range(2):
        load_submission_files(store, str(tmp_path / "landing"))
    columns = ["submitted_at", "amount_minor", "currency", "call_id", "metadata"]
    assert collect_tuples(store.read(SUBMISSIONS), *columns) == [
        (at(0.000001), INT64_MAX, "", None, list(metadata.items()))
    ]
    assert collect_tuples(store.read(tables.QUARANTINED_LINES), "line") == sorted(
        zip(malformed_lines)
    )
