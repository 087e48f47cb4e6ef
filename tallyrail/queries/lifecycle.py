"""Payment state transition and audit log queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallyrail.jobs import lifecycle as jobs
from tallyrail.operators import lifecycle
from tallyrail.queries import fragments
from tallyrail.queries.common import FIRST_DAY, LAST_DAY, MONTH_END, SandboxStore, read
from tallyrail.queries.payments import PAYMENT_STATUS_SQL
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    LEDGER_ENTRIES,
    LIVE_ANSWERS,
    OUTBOX,
    PAYMENTS,
    STATE_TRANSITIONS,
    STATUS_REQUESTS,
    TOPIC_RECORDS,
    TRANSITION_OUTCOMES,
    TRANSITION_REQUESTS,
)
from tallyrail.streaming import lifecycle as streams

_LEGAL = """coalesce(CASE from_state
    WHEN 'RECEIVED' THEN to_state IN ('VALIDATED', 'FAILED')
    WHEN 'VALIDATED' THEN to_state IN ('AUTHORIZED', 'CAPTURED', 'FAILED')
    WHEN 'AUTHORIZED' THEN to_state IN ('CAPTURED', 'FAILED')
    WHEN 'CAPTURED' THEN to_state IN ('SETTLED', 'FAILED')
    WHEN 'SETTLED' THEN to_state = 'RECONCILED' END, false)"""

_POSTED = """(
    SELECT payment_id FROM ledger_entries WHERE direction = 'DEBIT'
    INTERSECT SELECT payment_id FROM ledger_entries WHERE direction = 'CREDIT')"""

_IN_LOG_ORDER = (
    "WINDOW log AS (PARTITION BY payment_id ORDER BY created_at, transition_id)"
)


def check_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the payment state machine allows each requested transition."""
    return lifecycle.check_requests(read(spark, data_dir, TRANSITION_REQUESTS))


CHECK_TRANSITIONS_SQL = f"""
SELECT DISTINCT request_id, from_state, to_state, {_LEGAL} AS legal FROM transition_requests
"""


def apply_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply legal transitions to payments in the expected state and return all outcomes."""
    outcomes = _run_transitions(spark, data_dir).added(TRANSITION_OUTCOMES)
    return outcomes.select("request_id", "payment_id", "outcome", "state_after")


def _transition_replay_sql(order: str) -> str:
    return f"""RECURSIVE
asked AS (
    SELECT *, {_LEGAL} AS legal,
        row_number() OVER (PARTITION BY payment_id ORDER BY {order}) AS turn
    FROM (SELECT DISTINCT * FROM transition_requests)),
played AS (
    SELECT payment_id, 0::BIGINT AS turn, false AS applied, state, updated_at FROM payments
    UNION ALL
    SELECT a.payment_id, a.turn, legal AND from_state = state,
        if(legal AND from_state = state, to_state, state),
        if(legal AND from_state = state, requested_at, updated_at)
    FROM played p JOIN asked a ON a.payment_id = p.payment_id AND a.turn = p.turn + 1)"""


APPLY_TRANSITIONS_SQL = f"""
WITH {_transition_replay_sql("requested_at, request_id")}
SELECT request_id, payment_id,
    CASE WHEN NOT legal THEN 'ILLEGAL' WHEN state IS NULL THEN 'NOT_FOUND'
        WHEN applied THEN 'APPLIED' ELSE 'STALE' END AS outcome,
    state AS state_after
FROM asked LEFT JOIN played USING (payment_id, turn)
"""


def transition_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested transitions and return the new audit log rows."""
    return (
        _run_transitions(spark, data_dir)
        .added(STATE_TRANSITIONS)
        .drop("transition_id", "batch_id")
    )


TRANSITION_LOG_SQL = f"""
WITH {_transition_replay_sql("requested_at, request_id")}
SELECT payment_id, from_state, to_state, requested_at AS created_at
FROM asked JOIN played USING (payment_id, turn) WHERE applied
"""


def stream_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed transition requests in arrival order and return each payment's final state."""
    sandbox = SandboxStore.of(spark, data_dir)
    requests = sandbox.source.stream(TRANSITION_REQUESTS)
    streams.stream_transitions(sandbox.runner, requests).awaitTermination()
    is_applied = col("outcome") == lifecycle.APPLIED
    counts = (
        sandbox.store.added(TRANSITION_OUTCOMES)
        .groupBy("payment_id")
        .agg(
            count_if(is_applied).alias("applied"),
            count_if(~is_applied).alias("refused"),
        )
    )
    states = sandbox.store.read(PAYMENTS).select("payment_id", "state", "updated_at")
    return states.join(counts, "payment_id", "left").fillna(0, ["applied", "refused"])


STREAM_TRANSITIONS_SQL = f"""
WITH {_transition_replay_sql("request_id")}
SELECT payment_id, arg_max(state, turn) AS state, arg_max(updated_at, turn) AS updated_at,
    count(*) FILTER (p.applied) AS applied, max(turn) - count(*) FILTER (p.applied) AS refused
FROM played p GROUP BY payment_id
"""


def stream_status_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve status requests while processing streamed transitions and return all responses."""
    sandbox = SandboxStore.of(spark, data_dir)
    input_streams = map(sandbox.source.stream, (TRANSITION_REQUESTS, STATUS_REQUESTS))
    streams.stream_status_service(sandbox.runner, *input_streams).awaitTermination()
    return sandbox.store.added(LIVE_ANSWERS)


STREAM_STATUS_SERVICE_SQL = f"""
WITH {_transition_replay_sql("request_id")},
changes AS (
    SELECT payment_id, request_id, state, updated_at
    FROM played JOIN asked USING (payment_id, turn) WHERE applied)
SELECT s.request_id, outcome, s.payment_id,
    coalesce(arg_max(c.state, c.request_id), s.state) AS state,
    coalesce(arg_max(c.updated_at, c.request_id), s.updated_at) AS updated_at,
    if(outcome = 'FOUND', count(c.request_id), NULL) AS changes_seen
FROM ({PAYMENT_STATUS_SQL}) s
LEFT JOIN changes c ON c.payment_id = s.payment_id AND c.request_id <= s.request_id
GROUP BY s.request_id, outcome, s.payment_id, s.state, s.updated_at
"""


def capture_payments(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MONTH_END
) -> DataFrame:
    """Transition posted payments to CAPTURED and those whose ledger write failed to FAILED."""
    store = SandboxStore.of(spark, data_dir).store
    return jobs.capture_payments(store, store.read(TOPIC_RECORDS), as_of)


CAPTURE_PAYMENTS_SQL = f"""
WITH failed AS (
    SELECT regexp_extract(error, '[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}') AS payment_id
    FROM {fragments.decoded_topic_subquery("payments.dlq", consumer_group="string", error="string")}
    WHERE consumer_group = 'ledger-consumer' AND payment_id <> ''
    EXCEPT FROM {_POSTED}),
targets AS (
    SELECT payment_id, 'CAPTURED' AS target_state FROM {_POSTED}
    UNION ALL SELECT payment_id, 'FAILED' FROM failed)
SELECT payment_id, target_state,
    CASE WHEN state IS NULL THEN 'NOT_FOUND' WHEN state = 'VALIDATED' THEN 'APPLIED'
        WHEN state = target_state THEN 'REPEAT' ELSE 'STALE' END AS outcome,
    if(state = 'VALIDATED', target_state, state) AS state_after
FROM targets LEFT JOIN payments USING (payment_id)
"""


def build_payment_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each payment's ordered state history, with a validity interval for each state."""
    return lifecycle.build_timelines(read(spark, data_dir, STATE_TRANSITIONS))


PAYMENT_TIMELINES_SQL = f"""
SELECT transition_id, payment_id, row_number() OVER log AS step_no, to_state AS state,
    created_at AS valid_from, lead(created_at) OVER log AS valid_to, valid_to IS NULL AS is_current
FROM state_transitions {_IN_LOG_ORDER}
"""


def state_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the audit log for lifecycle violations and mismatches with stored payment states."""
    store = Store.existing(spark, data_dir)
    return lifecycle.find_log_violations(
        store.read(STATE_TRANSITIONS), store.read(PAYMENTS)
    )


STATE_LOG_AUDIT_SQL = f"""
WITH steps AS (
    SELECT *, lag(to_state) OVER log AS prior_state, lead(to_state) OVER log IS NULL AS is_last
    FROM state_transitions {_IN_LOG_ORDER})
SELECT payment_id, 'NO_LOG' AS fault FROM payments ANTI JOIN steps USING (payment_id)
UNION SELECT payment_id, 'UNKNOWN_PAYMENT' FROM steps ANTI JOIN payments USING (payment_id)
UNION SELECT payment_id, 'ILLEGAL_STEP' FROM steps WHERE from_state IS NOT NULL AND NOT {_LEGAL}
UNION SELECT payment_id, 'BROKEN_CHAIN' FROM steps
    WHERE prior_state IS NOT NULL AND from_state IS DISTINCT FROM prior_state
UNION SELECT payment_id, 'STATE_MISMATCH' FROM steps JOIN payments USING (payment_id)
    WHERE is_last AND to_state <> state
"""


def daily_state_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute end-of-day payment counts per state from the audit log."""
    transitions = read(spark, data_dir, STATE_TRANSITIONS)
    return lifecycle.compute_daily_state_counts(transitions, first_day, last_day)


DAILY_STATE_COUNTS_SQL = """
SELECT day, state, count(*) AS payment_count
FROM (
    SELECT day, last(to_state ORDER BY created_at, transition_id) AS state
    FROM (SELECT *, DATE '2025-02-01' + unnest(range(28))::INT AS day FROM state_transitions)
    WHERE created_at::DATE <= day GROUP BY day, payment_id)
GROUP BY day, state
"""


def state_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-state distribution and dwell times per payment rail and state."""
    store = Store.existing(spark, data_dir)
    return lifecycle.compute_dwell_times(
        store.read(STATE_TRANSITIONS), store.read(PAYMENTS)
    )


STATE_DWELL_TIMES_SQL = f"""
WITH steps AS (
    SELECT payment_id, to_state AS state, lead(to_state) OVER log AS next_state,
        epoch_us(lead(created_at) OVER log) - epoch_us(created_at) AS wait
    FROM state_transitions {_IN_LOG_ORDER})
SELECT source, state, next_state, moves,
    moves / sum(moves) OVER (PARTITION BY source, state) AS move_share,
    waits[(moves * 50 + 99) // 100] AS p50_micros, waits[(moves * 95 + 99) // 100] AS p95_micros,
    waits[moves] AS max_micros
FROM (
    SELECT source, steps.state, next_state, count(*) AS moves, list(wait ORDER BY wait) AS waits
    FROM steps JOIN payments USING (payment_id) WHERE next_state IS NOT NULL GROUP BY ALL)
"""


def stuck_payments(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MONTH_END
) -> DataFrame:
    """Return payments idle for over a day awaiting capture, with the stage where each stalled."""
    store = Store.existing(spark, data_dir)
    return lifecycle.stuck_payments(
        *map(store.read, (PAYMENTS, OUTBOX, LEDGER_ENTRIES)), as_of
    )


STUCK_PAYMENTS_SQL = f"""
WITH queued AS (SELECT * FROM outbox WHERE topic = 'payments.received')
SELECT payment_id, account_id, state,
    (epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00Z') - epoch_us(updated_at)) // 3600000000
        AS idle_hours,
    CASE WHEN payment_id NOT IN (SELECT aggregate_id FROM queued) THEN 'NO_OUTBOX_ROW'
        WHEN payment_id NOT IN (SELECT aggregate_id FROM queued WHERE published_at IS NOT NULL)
            THEN 'NOT_PUBLISHED'
        WHEN payment_id NOT IN {_POSTED} THEN 'NOT_POSTED' ELSE 'NOT_CAPTURED' END AS stage
FROM payments
WHERE state IN ('RECEIVED', 'VALIDATED', 'AUTHORIZED')
    AND updated_at < TIMESTAMPTZ '2025-02-28 00:00:00Z'
"""


def _run_transitions(spark: SparkSession, data_dir: str) -> Store:
    store = SandboxStore.of(spark, data_dir).store
    jobs.apply_transitions(store, store.read(TRANSITION_REQUESTS))
    return store
