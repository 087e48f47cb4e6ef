"""Queries for reconciling settlement batches with payout requests and bank confirmations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyrail.jobs import settlement as jobs
from tallyrail.operators import payouts
from tallyrail.queries import fragments
from tallyrail.queries.common import MONTH_END, SandboxStore
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    BANK_CONFIRMATIONS,
    LEDGER_ENTRIES,
    PAYOUT_STATUSES,
    SETTLEMENT_BATCHES,
    TOPIC_RECORDS,
)
from tallyrail.streaming import payouts as streams

_LINES = "(SELECT DISTINCT * FROM bank_confirmations)"
_CONFIRMS = "c.batch_id = b.batch_id AND c.currency = b.currency AND c.amount_minor = b.total_minor"
_REQUESTS = fragments.decoded_topic_subquery(
    "payouts.requested",
    payout_id="string",
    batch_id="string",
    currency="string",
    total_minor="bigint",
)


def reconcile_payouts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MONTH_END
) -> DataFrame:
    """Advance batches to PAYOUT_SENT and RECONCILED, and update their payments' states."""
    store = SandboxStore.of(spark, data_dir).store
    return jobs.reconcile_payouts(store, store.read(BANK_CONFIRMATIONS), as_of)


RECONCILE_PAYOUTS_SQL = f"""
WITH facts AS (
    SELECT *,
        (SELECT min(confirmed_at) FROM bank_confirmations c WHERE {_CONFIRMS}) AS confirmed_at,
        if(status = 'PENDING' AND batch_id IN (
            SELECT aggregate_id FROM outbox
            WHERE topic = 'payouts.requested' AND published_at IS NOT NULL),
            'PAYOUT_SENT', status) AS halfway
    FROM settlement_batches b)
SELECT batch_id, status AS old_status,
    if(halfway = 'PAYOUT_SENT' AND confirmed_at IS NOT NULL, 'RECONCILED', halfway) AS new_status,
    confirmed_at,
    (SELECT count(*) FROM payments p
     WHERE halfway = 'PAYOUT_SENT' AND confirmed_at IS NOT NULL AND state = 'SETTLED'
        AND p.account_id = f.account_id AND p.currency = f.currency
        AND p.created_at >= window_start AND p.created_at < window_end) AS payments_moved
FROM facts f
"""


def stream_payout_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payout and bank confirmation streams, flagging payouts unconfirmed after two days."""
    sandbox = SandboxStore.of(spark, data_dir)
    records, confirmations = map(
        sandbox.source.stream, (TOPIC_RECORDS, BANK_CONFIRMATIONS)
    )
    streams.stream_payout_matching(
        sandbox.runner, records, confirmations
    ).awaitTermination()
    streams.flag_overdue_payouts(sandbox.store)
    return sandbox.store.read(PAYOUT_STATUSES)


STREAM_PAYOUT_MATCHING_SQL = f"""
SELECT payout_id, b.batch_id, b.currency, total_minor, appended_at AS sent_at,
    count(confirmation_id) AS line_count,
    CASE WHEN bool_or({_CONFIRMS}) THEN 'CONFIRMED' WHEN line_count > 0 THEN 'MISMATCH'
        ELSE 'OVERDUE' END AS status,
    min(c.confirmed_at) FILTER ({_CONFIRMS}) AS confirmed_at
FROM (
    SELECT * FROM {_REQUESTS} WHERE (payout_id || batch_id || currency || total_minor) IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY payout_id)) b
LEFT JOIN {_LINES} c ON c.batch_id = b.batch_id
    AND c.confirmed_at BETWEEN appended_at AND appended_at + INTERVAL 48 HOURS
GROUP BY payout_id, b.batch_id, b.currency, total_minor, appended_at
"""


def bank_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank confirmations that fail reconciliation, with the reason for each."""
    store = Store.existing(spark, data_dir)
    return payouts.bank_exceptions(
        store.read(BANK_CONFIRMATIONS), store.read(SETTLEMENT_BATCHES)
    )


BANK_EXCEPTIONS_SQL = f"""
SELECT confirmation_id, CASE
        WHEN coalesce(c.batch_id, '') = '' THEN 'NO_REFERENCE'
        WHEN b.batch_id IS NULL THEN 'UNKNOWN_BATCH'
        WHEN c.currency IS DISTINCT FROM b.currency THEN 'WRONG_CURRENCY'
        WHEN amount_minor IS DISTINCT FROM total_minor THEN 'WRONG_AMOUNT'
        WHEN row_number() OVER (PARTITION BY c.batch_id, c.currency, amount_minor
            ORDER BY confirmed_at, confirmation_id) > 1 THEN 'PAID_TWICE' END AS fault,
    c.batch_id, amount_minor, total_minor AS expected_minor
FROM {_LINES} c LEFT JOIN settlement_batches b ON b.batch_id = nullif(c.batch_id, '')
QUALIFY fault IS NOT NULL
"""


def match_bank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bank confirmations that have no batch ID one-to-one with open batches."""
    store = Store.existing(spark, data_dir)
    confirmations = store.read(BANK_CONFIRMATIONS)
    batches = store.read(SETTLEMENT_BATCHES)
    return payouts.match_unreferenced(confirmations, batches)


MATCH_BANK_LINES_SQL = f"""
WITH RECURSIVE
lines AS (
    SELECT confirmation_id, confirmed_at, (account_id, currency, amount_minor) AS kind,
        row_number() OVER (PARTITION BY kind ORDER BY confirmed_at, confirmation_id) AS turn
    FROM {_LINES} WHERE coalesce(batch_id, '') = ''),
queue AS (
    SELECT batch_id, created_at, (account_id, currency, total_minor) AS kind,
        row_number() OVER (PARTITION BY kind ORDER BY created_at, batch_id) AS place
    FROM settlement_batches ANTI JOIN bank_confirmations USING (batch_id)
    WHERE status <> 'RECONCILED'),
chosen AS (
    SELECT DISTINCT kind, 0::BIGINT AS turn, 0::BIGINT AS taken, NULL::BIGINT AS confirmation_id,
        NULL::VARCHAR AS batch_id, NULL::BIGINT AS wait_micros
    FROM lines
    UNION ALL
    SELECT l.kind, l.turn, coalesce(q.place, taken), l.confirmation_id, q.batch_id,
        epoch_us(confirmed_at) - epoch_us(created_at)
    FROM chosen c JOIN lines l ON l.kind IS NOT DISTINCT FROM c.kind AND l.turn = c.turn + 1
    LEFT JOIN queue q ON q.kind = l.kind AND q.place = taken + 1 AND created_at <= confirmed_at)
SELECT confirmation_id, batch_id, wait_micros FROM chosen WHERE turn > 0
"""


def payout_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that do not have exactly one payout request for their full total."""
    store = Store.existing(spark, data_dir)
    return payouts.find_payout_violations(
        store.read(SETTLEMENT_BATCHES), store.read(TOPIC_RECORDS)
    )


PAYOUT_EVENT_AUDIT_SQL = f"""
SELECT batch_id, CASE
        WHEN b.total_minor IS NULL THEN 'UNKNOWN_BATCH'
        WHEN count(payout_id) = 0 THEN 'NO_PAYOUT'
        WHEN count(DISTINCT payout_id) > 1 THEN 'ISSUED_TWICE'
        WHEN bool_or(r.total_minor <> b.total_minor) THEN 'WRONG_TOTAL' END AS fault,
    count(DISTINCT payout_id) AS payouts, b.total_minor
FROM settlement_batches b FULL JOIN (
    SELECT * FROM {_REQUESTS} WHERE (payout_id || batch_id || total_minor) IS NOT NULL) r
    USING (batch_id)
GROUP BY batch_id, b.total_minor HAVING fault IS NOT NULL
"""


def payout_aging(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MONTH_END
) -> DataFrame:
    """Aggregate settled amounts awaiting bank confirmation by currency, status and age."""
    store = Store.existing(spark, data_dir)
    return payouts.build_aging_report(
        store.read(SETTLEMENT_BATCHES), store.read(BANK_CONFIRMATIONS), as_of
    )


PAYOUT_AGING_SQL = f"""
SELECT currency, status, (epoch_us(as_of) - epoch_us(created_at)) // 604800000000 AS age_weeks,
    count(*) AS batch_count, count(DISTINCT account_id) AS account_count,
    TRY_CAST(sum(total_minor) AS BIGINT) AS outstanding_minor
FROM (SELECT *, TIMESTAMPTZ '2025-03-01 00:00:00Z' AS as_of FROM settlement_batches) b
WHERE created_at <= as_of AND status <> 'RECONCILED'
    AND NOT EXISTS (FROM bank_confirmations c WHERE {_CONFIRMS} AND confirmed_at <= as_of)
GROUP BY ALL
"""


def clearing_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily clearing positions per currency: credited, batched and confirmed amounts."""
    store = Store.existing(spark, data_dir)
    tables = (LEDGER_ENTRIES, SETTLEMENT_BATCHES, BANK_CONFIRMATIONS)
    return payouts.clearing_position(*map(store.read, tables))


CLEARING_POSITION_SQL = f"""
WITH flows AS (
    SELECT currency, created_at::DATE AS day, amount_minor AS credited, 0 AS batched, 0 AS paid
    FROM ledger_entries WHERE account = 'clearing_account' AND direction = 'CREDIT'
    UNION ALL SELECT currency, created_at::DATE, 0, total_minor, 0 FROM settlement_batches
    UNION ALL SELECT currency, confirmed_at::DATE, 0, 0, amount_minor FROM {_LINES}
    WHERE currency IS NOT NULL AND amount_minor IS NOT NULL)
SELECT currency, day, TRY_CAST(sum(credited) AS BIGINT) AS credited_minor,
    TRY_CAST(sum(batched) AS BIGINT) AS batched_minor,
    TRY_CAST(sum(paid) AS BIGINT) AS confirmed_minor,
    TRY_CAST(sum(sum(credited) - sum(batched)) OVER so_far AS BIGINT) AS unbatched_minor,
    TRY_CAST(sum(sum(batched) - sum(paid)) OVER so_far AS BIGINT) AS unconfirmed_minor
FROM flows GROUP BY currency, day WINDOW so_far AS (PARTITION BY currency ORDER BY day)
"""
