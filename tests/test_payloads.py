"""Round-trip tests for JSON queries: decoded payloads must match their edge-case source rows."""

import json
import uuid
from datetime import datetime

import pytest

from tallyrail.model import Topic
from tallyrail.queries import intake, outbox, settlement
from tests.odd_tables import EdgeCaseTables
from tests.support import make_store, run_sql

TIMESTAMP_FIELDS = ("created_at", "window_start", "window_end", "requested_at")


@pytest.fixture(scope="module")
def odd():
    return EdgeCaseTables(seed=5).tables()


@pytest.fixture(scope="module")
def data_dir(spark, odd, tmp_path_factory):
    return make_store(spark, tmp_path_factory.mktemp("payloads"), **odd).root.path


def decode_payload(row: dict) -> dict:
    fields = json.loads(row["payload"])
    return fields | {
        name: datetime.fromisoformat(fields[name])
        for name in TIMESTAMP_FIELDS
        if name in fields
    }


def expected_event(payment: dict) -> dict:
    omitted_fields = [
        "updated_at",
        *(n for n in ("external_txn_id", "metadata") if not payment[n]),
    ]
    fields = {
        name: value for name, value in payment.items() if name not in omitted_fields
    }
    return fields | {"event_type": "payment.received", "schema_version": 1}


def test_received_events_match_payments(splitting_spark, odd, data_dir):
    rows = outbox.received_events(splitting_spark, data_dir).toArrow().to_pylist()
    events = {row["aggregate_id"]: decode_payload(row) for row in rows}
    assert len({uuid.UUID(event.pop("event_id")) for event in events.values()}) == len(
        rows
    )
    assert events == {
        payment["payment_id"]: expected_event(payment) for payment in odd["payments"]
    }


def test_backfilled_events_match_payments_missing_from_outbox(
    splitting_spark, odd, data_dir
):
    queued_ids = {
        row["aggregate_id"] for row in odd["outbox"] if row["topic"] == Topic.RECEIVED
    }
    missing_payments = [
        payment
        for payment in odd["payments"]
        if payment["payment_id"] not in queued_ids
    ]
    backfill_df = outbox.backfill_received_events(splitting_spark, data_dir).orderBy(
        "payment_id"
    )
    for row, payment in zip(
        backfill_df.toArrow().to_pylist(), missing_payments, strict=True
    ):
        event = decode_payload(row)
        assert event == expected_event(payment) | {"event_id": event["event_id"]}
        assert (row["partition_key"], row["created_at"]) == (
            event["account_id"],
            event["created_at"],
        )
        assert row["has_external_id"] == ("external_txn_id" in event)
        assert row["has_metadata"] == ("metadata" in event)


def test_booked_payments_and_events_match_accepted_submissions(
    splitting_spark, data_dir
):
    accepted = run_sql(
        data_dir,
        f"""WITH {intake.DECIDED}
        SELECT idempotency_key, payment_id, source, external_txn_id, account_id, amount_minor,
            currency, 'VALIDATED' AS state, submitted_at AS created_at
        FROM decided WHERE outcome = 'ACCEPTED' ORDER BY payment_id""",
    )
    booked_df = intake.book_with_outbox(splitting_spark, data_dir).orderBy("payment_id")
    assert accepted.num_rows
    for row, expected in zip(
        booked_df.toArrow().to_pylist(), accepted.to_pylist(), strict=True
    ):
        for actual in (row, {"external_txn_id": ""} | decode_payload(row)):
            assert {name: actual[name] for name in expected} == expected
        assert (row["topic"], row["partition_key"]) == (
            Topic.RECEIVED,
            row["account_id"],
        )


def test_settlement_events_match_batches(splitting_spark, data_dir):
    batches = run_sql(data_dir, settlement.SETTLEMENT_RUN_SQL).to_pylist()
    rows = settlement.settlement_events(splitting_spark, data_dir).toArrow().to_pylist()
    events = {(row["aggregate_id"], row["topic"]): decode_payload(row) for row in rows}
    assert len(rows) == 2 * len(batches) > 0
    for batch in batches:
        settled_event, payout_event = (
            events[batch["batch_id"], topic] for topic in (Topic.SETTLED, Topic.PAYOUTS)
        )
        shared_fields = {
            name: batch[name]
            for name in ("batch_id", "account_id", "currency", "total_minor")
        }
        assert (
            settled_event | {"status": "PENDING", "created_at": batch["created_at"]}
            == batch
        )
        assert uuid.UUID(payout_event.pop("payout_id")) != uuid.UUID(batch["batch_id"])
        assert payout_event == shared_fields | {"requested_at": batch["created_at"]}
