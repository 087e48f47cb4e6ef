"""Queries for looking up, restoring, auditing and exporting booked payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    greatest,
    lit,
    map_keys,
    size,
    sort_array,
    when,
)

from tallyrail.jobs import payments as jobs
from tallyrail.operators import payments
from tallyrail.queries import fragments
from tallyrail.queries.common import SandboxStore, read
from tallyrail.sources.scratch import ScratchSpace
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    BANK_CONFIRMATIONS,
    PAYMENT_JOURNEYS,
    PAYMENTS,
    REDACTED_PAYMENTS,
    STATUS_ANSWERS,
    STATUS_REQUESTS,
    TOPIC_RECORDS,
)

_BY_KEY = """(
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, payment_id) = 1)"""


def lookup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the full payment for each requested ID and idempotency key, with a found flag."""
    store = Store.existing(spark, data_dir)
    results = payments.find_payments(
        store.read(STATUS_REQUESTS), jobs.PaymentIndex(store)
    )
    columns = [
        name for name in PAYMENTS.columns if name not in ("metadata", "submission_seq")
    ]
    entry_count = when(col("found"), greatest(size("metadata"), lit(0)))
    return results.select(
        "request_id",
        "key_kind",
        "found",
        *columns,
        entry_count.alias("metadata_entries"),
    )


_PAYMENT_ROW = """p.payment_id IS NOT NULL AS found, p.payment_id, p.idempotency_key, source,
    external_txn_id, account_id, amount_minor, currency, state, schema_version, created_at,
    updated_at, if(found, coalesce(cardinality(metadata), 0)::INT, NULL) AS metadata_entries"""

LOOKUP_PAYMENTS_SQL = f"""
SELECT request_id, 'PAYMENT_ID' AS key_kind, {_PAYMENT_ROW}
FROM status_requests r LEFT JOIN payments p ON p.payment_id = lower(r.payment_id)
WHERE r.payment_id <> ''
UNION ALL
SELECT request_id, 'IDEMPOTENCY_KEY', {_PAYMENT_ROW}
FROM status_requests r LEFT JOIN {_BY_KEY} p ON p.idempotency_key = r.idempotency_key
WHERE r.idempotency_key <> ''
"""


def payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each status request by payment ID or idempotency key and return the responses."""
    store = SandboxStore.of(spark, data_dir).store
    jobs.answer_status_requests(store, store.read(STATUS_REQUESTS))
    return store.added(STATUS_ANSWERS)


PAYMENT_STATUS_SQL = f"""
SELECT request_id,
    CASE WHEN found IS NULL THEN 'NO_KEY' WHEN found THEN 'FOUND' ELSE 'NOT_FOUND' END AS outcome,
    a.payment_id, state, updated_at
FROM status_requests LEFT JOIN ({LOOKUP_PAYMENTS_SQL}) a USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY key_kind = 'IDEMPOTENCY_KEY') = 1
"""


def book_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing payments from published events, skipping booked IDs and idempotency keys."""
    store = SandboxStore.of(spark, data_dir).store
    return jobs.restore_payments(store, store.read(TOPIC_RECORDS))


BOOK_TRANSACTIONS_SQL = f"""
WITH {fragments.VALIDATED_CTES},
announced AS (
    SELECT payment_id, record_id, coalesce(idempotency_key, '') AS idempotency_key, account_id,
        amount_minor, currency, payment_id IN (SELECT payment_id FROM payments) AS known
    FROM first_events)
SELECT * EXCLUDE (known), CASE WHEN known THEN 'ID_BOOKED'
    WHEN idempotency_key IN (SELECT idempotency_key FROM payments) THEN 'KEY_BOOKED'
    WHEN row_number() OVER (PARTITION BY known, idempotency_key ORDER BY record_id) > 1
        THEN 'KEY_REPEATED'
    ELSE 'BOOKED' END AS outcome
FROM announced
"""


def audit_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rail transactions booked more than once under different idempotency keys."""
    return payments.find_duplicate_bookings(read(spark, data_dir, PAYMENTS))


DOUBLE_BOOKING_AUDIT_SQL = """
SELECT payment_id, first(payment_id) OVER copies AS original_payment_id, account_id, amount_minor,
    currency, epoch_us(created_at) - epoch_us(first(created_at) OVER copies) AS gap_micros
FROM payments WHERE external_txn_id <> ''
WINDOW copies AS (PARTITION BY source, external_txn_id, account_id, amount_minor, currency
    ORDER BY created_at, payment_id)
QUALIFY payment_id <> original_payment_id
"""


def find_duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: the same instrument and amount within five minutes."""
    return payments.find_repeat_charges(read(spark, data_dir, PAYMENTS))


REPEAT_CHARGES_SQL = f"""
SELECT payment_id, lag(payment_id) OVER charges AS previous_payment_id, account_id, amount_minor,
    currency, epoch_us(created_at) - epoch_us(lag(created_at) OVER charges) AS gap_micros
FROM (SELECT *, {fragments.INSTRUMENT_EXPR} AS instrument FROM payments)
WHERE state <> 'FAILED' AND instrument IS NOT NULL
WINDOW charges AS (
    PARTITION BY account_id, instrument, amount_minor, currency ORDER BY created_at, payment_id)
QUALIFY gap_micros < 300000000
"""


def sample_payments_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of payments, stratified by rail and state."""
    return payments.sample_for_audit(read(spark, data_dir, PAYMENTS))


AUDIT_SAMPLE_SQL = """
SELECT payment_id, source, state, amount_minor, currency,
    count(*) OVER (PARTITION BY source, state) AS stratum_size,
    stratum_size / ceil(stratum_size / 50) AS weight
FROM payments
QUALIFY row_number() OVER (PARTITION BY source, state ORDER BY sha256('audit:' || payment_id))
    <= ceil(stratum_size / 50)
"""


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts and total amounts by current state, rail and currency."""
    return payments.count_by_state(read(spark, data_dir, PAYMENTS))


STATE_COUNTS_SQL = """
SELECT state, source, currency, count(*) AS payment_count,
    TRY_CAST(sum(amount_minor) AS BIGINT) AS total_minor, min(updated_at) AS oldest_change_at
FROM payments GROUP BY ALL
"""


def export_redacted_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    entry_names: Sequence[str] = jobs.SENSITIVE_ENTRIES,
) -> DataFrame:
    """Export payments by day without card numbers or UPI IDs, then read the export back."""
    output_path = ScratchSpace(spark).new_path()
    jobs.export_redacted(read(spark, data_dir, PAYMENTS), output_path, entry_names)
    exported = spark.read.schema(REDACTED_PAYMENTS.schema).parquet(output_path)
    retained_keys = array_join(sort_array(map_keys("metadata")), ",").alias(
        "kept_names"
    )
    return exported.select(
        "payment_id",
        "day",
        "account_id",
        "amount_minor",
        "currency",
        "state",
        retained_keys,
        "dropped",
    )


EXPORT_REDACTED_PAYMENTS_SQL = """
SELECT payment_id, created_at::DATE AS day, account_id, amount_minor, currency, state,
    if(len(kept) = 0, '', array_to_string(list_sort(kept), ',')) AS kept_names,
    coalesce(cardinality(metadata) - len(kept), 0)::INT AS dropped
FROM (
    SELECT *, [name FOR name IN map_keys(metadata) IF name NOT IN ('card_number', 'upi_id')] AS kept
    FROM payments)
"""


def payment_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each payment's stage timestamps, from booking to bank confirmation."""
    store = SandboxStore.of(spark, data_dir).store
    jobs.trace_payments(
        store, store.read(TOPIC_RECORDS), store.read(BANK_CONFIRMATIONS)
    )
    return store.read(PAYMENT_JOURNEYS)


PAYMENT_JOURNEYS_SQL = f"""
WITH {fragments.VALIDATED_CTES},
batched AS (
    SELECT payment_id, batch_id, b.currency, total_minor
    FROM payments p JOIN settlement_batches b USING (account_id, currency)
    WHERE state IN ('SETTLED', 'RECONCILED')
        AND p.created_at >= window_start AND p.created_at < window_end
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY window_start, batch_id) = 1),
first_legs AS (
    SELECT payment_id, direction, min(created_at) AS created_at FROM ledger_entries
    WHERE direction IN ('DEBIT', 'CREDIT') GROUP BY ALL)
SELECT *, epoch_us(confirmed_at) - epoch_us(booked_at) AS total_micros FROM (
    SELECT payment_id, state, created_at AS booked_at,
        (SELECT min(published_at) FROM outbox
         WHERE topic = 'payments.received' AND aggregate_id = p.payment_id) AS published_at,
        (SELECT min(appended_at) FROM valid_events e WHERE e.payment_id = p.payment_id)
            AS delivered_at,
        (SELECT if(count(*) = 2, max(l.created_at), NULL) FROM first_legs l
         WHERE l.payment_id = p.payment_id) AS posted_at,
        batch_id,
        (SELECT min(o.published_at) FROM outbox o
         WHERE topic = 'payouts.requested' AND aggregate_id = b.batch_id) AS payout_sent_at,
        (SELECT min(confirmed_at) FROM bank_confirmations c WHERE c.batch_id = b.batch_id
            AND c.currency = b.currency AND c.amount_minor = b.total_minor) AS confirmed_at
    FROM payments p LEFT JOIN batched b USING (payment_id))
"""
