"""Queries for normalizing, validating, deduplicating and booking submissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.text import entry
from tallyrail.jobs import intake as jobs
from tallyrail.operators import idempotency, intake, normalize, validate
from tallyrail.plans.ranks import PAGE_SIZE
from tallyrail.queries import fragments
from tallyrail.queries.common import SandboxStore, read
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    ACCOUNTS,
    ACKNOWLEDGEMENTS,
    AMOUNT_LIMITS,
    CLAIM_ANSWERS,
    OUTBOX,
    PAYMENTS,
    SUBMISSIONS,
)
from tallyrail.streaming import claims
from tallyrail.streaming import intake as streams

ALL_RAILS: normalize.NormalizerRegistry = {
    **normalize.NORMALIZERS,
    ("BANK_TRANSFER", 1): normalize.make_normalizer(
        external_txn_id="bank_transfer_ref"
    ),
    ("WALLET", 1): normalize.make_normalizer(external_txn_id="wallet_ref"),
}

# (account ID, currency, limit in minor units). None matches any account or currency.
AmountLimit = tuple[str | None, str | None, int]
SAMPLE_LIMITS = (
    ("ac_7c41e09b52d6", "INR", 5_000_000),
    (None, "INR", 1_000_000),
    (None, None, 500_000),
)


def flatten_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each submission's raw map (the normalizer input) into one row per entry."""
    return normalize.flatten(read(spark, data_dir, SUBMISSIONS))


FLATTEN_SUBMISSIONS_SQL = """
WITH own AS (
    SELECT seq,
        unnest(['idempotency_key', 'account_id', 'external_txn_id', 'currency', 'state', 'amount'])
            AS entry_name,
        unnest([coalesce(idempotency_key, ''), coalesce(account_id, ''),
            coalesce(external_txn_id, ''), coalesce(currency, ''), 'RECEIVED',
            if(amount_minor < 0, '-', '') || (abs(amount_minor::HUGEINT) // 100) || '.'
                || lpad((abs(amount_minor::HUGEINT) % 100)::VARCHAR, 2, '0')]) AS entry_value,
        false AS from_metadata
    FROM submissions),
given AS (
    SELECT seq, unnest(map_keys(metadata)), unnest(map_values(metadata)), true FROM submissions)
SELECT * FROM (FROM own UNION ALL FROM given) WHERE entry_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq, entry_name ORDER BY from_metadata DESC) = 1
"""


def route_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: normalize.NormalizerRegistry = ALL_RAILS,
) -> DataFrame:
    """Route each submission to its normalizer, quarantining those without one."""
    store = SandboxStore.of(spark, data_dir).store
    submissions = store.read(SUBMISSIONS)
    routed = normalize.route(submissions, registry)
    jobs.quarantine_submissions(store, submissions, routed)
    return routed.select("seq", "route", "external_txn_id", "reason")


ROUTE_SOURCES_SQL = """
SELECT seq, if(reason IS NULL, source || ':1', NULL) AS route,
    if(reason IS NULL, coalesce(CASE source
        WHEN 'CARD' THEN coalesce(metadata['external_txn_id'], external_txn_id)
        WHEN 'UPI' THEN metadata['upi_trx_id']
        WHEN 'WALLET' THEN metadata['wallet_ref']
        ELSE metadata['bank_transfer_ref'] END, ''), NULL) AS external_txn_id,
    reason
FROM (
    SELECT *, CASE
        WHEN coalesce(source, '') NOT IN ('CARD', 'UPI', 'BANK_TRANSFER', 'WALLET')
            THEN 'UNSUPPORTED_SOURCE'
        WHEN schema_version IS DISTINCT FROM 1 THEN 'NO_NORMALIZER' END AS reason
    FROM submissions)
"""


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert decimal amount strings to exact minor units, quarantining invalid values."""
    store = SandboxStore.of(spark, data_dir).store
    raw_amounts = (
        store.read(SUBMISSIONS)
        .select("seq", entry("amount").alias("amount_text"))
        .dropna()
    )
    converted = normalize.convert_amounts(raw_amounts)
    jobs.quarantine_amounts(store, converted)
    return converted


_AMOUNTS = rf"""
amount_parts AS (
    SELECT seq, metadata['amount'] AS amount_text, {fragments.strip("amount_text")} AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?\d+\.?\d*|-?\.\d+') THEN TRY_CAST(
            ltrim(split_part(bare, '.', 1), '+-') || rpad(split_part(bare, '.', 2), 2, '0')
            AS BIGINT) END AS magnitude,
        CASE WHEN bare = '' THEN 'AMOUNT_EMPTY'
            WHEN len(string_split(bare, '.')) > 2 THEN 'AMOUNT_FORMAT'
            WHEN length(split_part(bare, '.', 2)) > 2 THEN 'AMOUNT_PRECISION'
            WHEN magnitude IS NULL THEN 'AMOUNT_INVALID' END AS reason
    FROM submissions WHERE metadata['amount'] IS NOT NULL),
amounts AS (
    SELECT seq, amount_text,
        if(reason IS NULL, if(bare LIKE '-%', -magnitude, magnitude), NULL) AS amount_minor, reason
    FROM amount_parts)"""

NORMALIZE_AMOUNTS_SQL = f"WITH {_AMOUNTS} SELECT * FROM amounts"


def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map card and UPI submissions to canonical payments and quarantine the rest with a reason."""
    store = SandboxStore.of(spark, data_dir).store
    submissions = store.read(SUBMISSIONS)
    normalized = normalize.normalize(submissions)
    jobs.quarantine_submissions(store, submissions, normalized)
    payment_cols = [
        "source",
        "external_txn_id",
        "account_id",
        "amount_minor",
        "currency",
    ]
    return normalized.select("seq", "reason", "idempotency_key", *payment_cols)


_NORMALIZED = f"""{_AMOUNTS},
normalized AS (
    SELECT s.seq, s.submitted_at, s.call_id, s.metadata, s.source,
        CASE WHEN coalesce(s.source, '') NOT IN ('CARD', 'UPI', 'BANK_TRANSFER', 'WALLET')
                THEN 'UNSUPPORTED_SOURCE'
            WHEN s.source NOT IN ('CARD', 'UPI') OR s.schema_version IS DISTINCT FROM 1
                THEN 'NO_NORMALIZER'
            WHEN a.seq IS NOT NULL THEN a.reason
            WHEN s.amount_minor IS NULL THEN 'AMOUNT_EMPTY' END AS reason,
        coalesce(metadata['idempotency_key'], s.idempotency_key, '') AS idempotency_key,
        coalesce(if(s.source = 'UPI', metadata['upi_trx_id'],
            coalesce(metadata['external_txn_id'], s.external_txn_id)), '') AS external_txn_id,
        coalesce(metadata['account_id'], s.account_id, '') AS account_id,
        coalesce(a.amount_minor, s.amount_minor) AS amount_minor,
        coalesce(metadata['currency'], s.currency, '') AS currency
    FROM submissions s LEFT JOIN amounts a ON a.seq = s.seq)"""

NORMALIZE_SUBMISSIONS_SQL = f"""
WITH {_NORMALIZED}
SELECT seq, reason, idempotency_key, source, external_txn_id, account_id, amount_minor, currency
FROM normalized WHERE reason IS NULL
UNION ALL BY NAME SELECT seq, reason FROM normalized WHERE reason IS NOT NULL
"""


def assign_idempotency_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized submission's client-supplied or content-derived idempotency key."""
    normalized = normalize.normalize(read(spark, data_dir, SUBMISSIONS)).filter(
        "reason IS NULL"
    )
    return idempotency.assign_keys(normalized).select(
        "seq", "idempotency_key", "derived"
    )


_KEYED = f"""{_NORMALIZED},
keyed AS (
    SELECT * REPLACE (if(idempotency_key <> '', idempotency_key, 'derived:' || sha256(
            concat_ws('|', source, external_txn_id, account_id, amount_minor, currency)))
        AS idempotency_key), idempotency_key = '' AS derived
    FROM normalized WHERE reason IS NULL)"""

ASSIGN_IDEMPOTENCY_KEYS_SQL = (
    f"WITH {_KEYED} SELECT seq, idempotency_key, derived FROM keyed"
)


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized submission's first failed rule, quarantining invalid submissions."""
    store = SandboxStore.of(spark, data_dir).store
    submissions = store.read(SUBMISSIONS)
    normalized = normalize.normalize(submissions).filter("reason IS NULL")
    validated = validate.validate(normalized, store.read(ACCOUNTS))
    validation_results = held(validated.select("seq", "account_id", "reason"))
    jobs.quarantine_submissions(store, submissions, validation_results)
    return validation_results


_VALIDATED = f"""{_KEYED},
validated AS (
    SELECT k.* REPLACE (CASE
        WHEN {fragments.strip("currency")} = '' THEN 'CURRENCY_REQUIRED'
        WHEN amount_minor <= 0 THEN 'AMOUNT_NOT_POSITIVE'
        WHEN source = 'CARD' AND {fragments.strip("coalesce(metadata['card_number'], '')")} = ''
            THEN 'CARD_NUMBER_REQUIRED'
        WHEN source = 'UPI' AND {fragments.strip("coalesce(metadata['upi_id'], '')")} = ''
            THEN 'UPI_ID_REQUIRED'
        WHEN {fragments.strip("k.account_id")} = '' THEN 'ACCOUNT_REQUIRED'
        WHEN word IS NULL THEN 'ACCOUNT_UNKNOWN'
        WHEN word IN ('0', 'false', 'inactive', 'disabled') THEN 'ACCOUNT_INACTIVE'
        WHEN word NOT IN ('1', 'true', 'active', 'enabled') THEN 'ACCOUNT_STATUS_INVALID'
        WHEN length(currency) > 3 THEN 'CURRENCY_TOO_LONG' END AS reason)
    FROM keyed k
    LEFT JOIN (SELECT account_id, lower({fragments.strip("status")}) AS word FROM accounts) a
        ON a.account_id = k.account_id)"""

VALIDATE_SUBMISSIONS_SQL = (
    f"WITH {_VALIDATED} SELECT seq, account_id, reason FROM validated"
)


def submit_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake pipeline and return the stored acknowledgement for each submission."""
    store = SandboxStore.of(spark, data_dir).store
    jobs.submit_payments(store, store.read(SUBMISSIONS))
    return store.added(ACKNOWLEDGEMENTS).drop("call_id")


def _decisions_sql(precedence: str, limit_expr: str = "NULL") -> str:
    return f"""{_VALIDATED},
limited AS (
    SELECT * REPLACE (
        coalesce(reason, if(amount_minor > limit_minor, 'AMOUNT_OVER_LIMIT', NULL)) AS reason)
    FROM (SELECT *, if(reason IS NULL, {limit_expr}, NULL)::BIGINT AS limit_minor FROM validated)),
holders AS (
    SELECT * FROM (
        SELECT idempotency_key, created_at AS held_since, payment_id AS booked_payment_id
        FROM payments
        QUALIFY row_number()
            OVER (PARTITION BY idempotency_key ORDER BY created_at, payment_id) = 1)
    UNION ALL BY NAME
    SELECT idempotency_key, submitted_at AS held_since, seq AS holder_seq FROM limited
    WHERE reason IS NULL AND idempotency_key NOT IN (SELECT idempotency_key FROM payments)
    QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY {precedence}) = 1),
decided AS (
    SELECT *, 'decide' AS stage,
        CASE WHEN seq = holder_seq THEN 'ACCEPTED'
            WHEN submitted_at < held_since + INTERVAL 300 SECONDS THEN 'DEDUPLICATED'
            ELSE 'KEY_CONFLICT' END AS outcome,
        CASE WHEN outcome <> 'KEY_CONFLICT' THEN coalesce(booked_payment_id,
            {fragments.uuid("payment", "idempotency_key", "holder_seq")}) END AS payment_id
    FROM limited JOIN holders USING (idempotency_key) WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT seq, submitted_at, call_id, source, 'validate' AS stage, reason AS outcome
    FROM limited WHERE reason IS NOT NULL
    UNION ALL BY NAME
    SELECT seq, submitted_at, call_id, source, 'normalize' AS stage, reason AS outcome
    FROM normalized WHERE reason IS NOT NULL)"""


DECIDED = _decisions_sql("submitted_at, seq")
DECIDED_BY_ARRIVAL = _decisions_sql("seq")

SUBMIT_PAYMENTS_SQL = f"""
WITH {DECIDED}
SELECT seq, outcome, idempotency_key, holder_seq, booked_payment_id, payment_id,
    if(payment_id IS NULL, NULL, 'RECEIVED') AS state,
    if(payment_id IS NULL, NULL, submitted_at) AS received_at
FROM decided
"""


def stream_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming intake in arrival order and return the stored acknowledgements."""
    sandbox = SandboxStore.of(spark, data_dir)
    streams.stream_intake(
        sandbox.runner, sandbox.source.stream(SUBMISSIONS)
    ).awaitTermination()
    acks = sandbox.store.added(ACKNOWLEDGEMENTS)
    return acks.select(
        "seq", "outcome", "idempotency_key", "holder_seq", "booked_payment_id"
    )


STREAM_INTAKE_SQL = f"""
WITH {DECIDED_BY_ARRIVAL}
SELECT seq, outcome, idempotency_key, holder_seq, booked_payment_id FROM decided
"""


def enforce_amount_limits(
    spark: SparkSession, data_dir: str, *, limits: Sequence[AmountLimit] = SAMPLE_LIMITS
) -> DataFrame:
    """Run intake with amount limits, and return each valid submission's limit and outcome."""
    store = SandboxStore.of(spark, data_dir).store
    policy = intake.IntakePolicy(limits=held(AMOUNT_LIMITS.of_rows(spark, limits)))
    jobs.submit_payments(store, store.read(SUBMISSIONS), policy)
    prepared = intake.prepare_submissions(
        store.read(SUBMISSIONS), store.read(ACCOUNTS), policy
    )
    return (
        prepared.filter(f"reason IS NULL OR reason = '{validate.AMOUNT_OVER_LIMIT}'")
        .select("seq", "account_id", "currency", "amount_minor", "limit_minor")
        .join(store.added(ACKNOWLEDGEMENTS).select("seq", "outcome"), "seq")
    )


_SAMPLE_LIMIT = """CASE WHEN currency <> 'INR' THEN 500000
    WHEN account_id = 'ac_7c41e09b52d6' THEN 5000000 ELSE 1000000 END"""

ENFORCE_AMOUNT_LIMITS_SQL = f"""
WITH {_decisions_sql("submitted_at, seq", _SAMPLE_LIMIT)}
SELECT seq, l.account_id, l.currency, l.amount_minor, l.limit_minor, outcome
FROM limited l JOIN decided USING (seq) WHERE l.limit_minor IS NOT NULL
"""


def book_with_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake pipeline and return each new payment joined to its single outbox row."""
    store = SandboxStore.of(spark, data_dir).store
    jobs.submit_payments(store, store.read(SUBMISSIONS))
    payment_cols = [
        "source",
        "external_txn_id",
        "account_id",
        "amount_minor",
        "currency",
        "state",
    ]
    event_cols = ["topic", "partition_key", "payload"]
    outbox_events = store.added(OUTBOX).selectExpr(
        "aggregate_id AS payment_id", *event_cols
    )
    booked = store.added(PAYMENTS).join(outbox_events, "payment_id")
    return booked.select(
        "idempotency_key", "payment_id", *payment_cols, "created_at", *event_cols
    )


def batch_submit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted, deduplicated and rejected counts and payment IDs for each batch call."""
    decisions = _compute_intake_decisions(Store.existing(spark, data_dir)).dropna(
        subset="call_id"
    )
    return intake.summarize_batch_calls(
        held(decisions.select("call_id", "seq", "outcome", "payment_id"))
    )


BATCH_SUBMIT_SUMMARY_SQL = f"""
WITH {DECIDED}
SELECT call_id, count(*) FILTER (outcome = 'ACCEPTED') AS accepted,
    count(*) FILTER (outcome = 'DEDUPLICATED') AS deduplicated,
    count(*) FILTER (payment_id IS NULL) AS rejected,
    coalesce(string_agg(payment_id, ',' ORDER BY seq), '') AS payment_ids
FROM decided WHERE call_id IS NOT NULL GROUP BY call_id
"""


def batch_call_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each batch call's payment IDs, with at most ``page_size`` IDs per row."""
    decisions = _compute_intake_decisions(Store.existing(spark, data_dir)).dropna(
        subset="call_id"
    )
    pages = intake.paginate_batch_calls(
        held(decisions.select("call_id", "seq", "payment_id")), page_size
    )
    return pages.selectExpr("call_id", "page", "array_join(items, ',') AS payment_ids")


BATCH_CALL_PAGES_SQL = f"""
WITH {DECIDED}
SELECT call_id, page, string_agg(payment_id, ',' ORDER BY seq) AS payment_ids
FROM (
    SELECT *, (row_number() OVER (PARTITION BY call_id ORDER BY seq) + 9999) // 10000 AS page
    FROM decided WHERE call_id IS NOT NULL AND payment_id IS NOT NULL)
GROUP BY call_id, page
"""


def intake_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute submission, validation-failure and deduplication rates per hour and payment rail."""
    return intake.compute_hourly_metrics(
        _compute_intake_decisions(Store.existing(spark, data_dir))
    )


INTAKE_METRICS_SQL = f"""
WITH {DECIDED}
SELECT date_trunc('hour', submitted_at) AS hour_start,
    if(source IN ('CARD', 'UPI', 'BANK_TRANSFER', 'WALLET'), source, 'OTHER') AS rail,
    count(*) AS submitted, count(*) FILTER (outcome = 'ACCEPTED') AS accepted,
    count(*) FILTER (outcome = 'DEDUPLICATED') AS deduplicated,
    count(*) FILTER (outcome = 'KEY_CONFLICT') AS key_conflicts,
    count(*) FILTER (stage = 'normalize') AS normalize_failures,
    count(*) FILTER (stage = 'validate') AS validation_failures,
    submitted / 3600 AS per_second, validation_failures / submitted AS validation_failure_rate,
    deduplicated / submitted AS dedup_rate
FROM decided GROUP BY hour_start, rail
"""


def claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate with a five-minute TTL, returning each keyed submission and its active claim."""
    return idempotency.claim_keys(read(spark, data_dir, SUBMISSIONS))


def _claims_sql(*ttl_seconds: int) -> str:
    return f"""RECURSIVE
sent AS (SELECT seq, idempotency_key, submitted_at FROM submissions WHERE idempotency_key <> ''),
claims AS (
    SELECT idempotency_key, unnest({list(ttl_seconds)}) AS ttl_seconds,
        min(submitted_at) AS claimed_at
    FROM sent GROUP BY idempotency_key
    UNION ALL
    SELECT idempotency_key, ttl_seconds, min(submitted_at)
    FROM claims JOIN sent USING (idempotency_key)
    WHERE submitted_at >= claimed_at + to_seconds(ttl_seconds)
    GROUP BY idempotency_key, ttl_seconds)"""


CLAIM_KEYS_SQL = f"""
WITH {_claims_sql(300)}
SELECT seq, idempotency_key, seq = first(seq) OVER claim AS claimed,
    first(seq) OVER claim AS winner_seq, claimed_at
FROM sent JOIN claims USING (idempotency_key)
WHERE submitted_at >= claimed_at AND submitted_at < claimed_at + INTERVAL 300 SECONDS
WINDOW claim AS (PARTITION BY idempotency_key, claimed_at ORDER BY submitted_at, seq)
"""


def stream_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication with a TTL and return the stored claim results."""
    sandbox = SandboxStore.of(spark, data_dir)
    claims.stream_claims(
        sandbox.runner, sandbox.source.stream(SUBMISSIONS)
    ).awaitTermination()
    return sandbox.store.added(CLAIM_ANSWERS)


STREAM_CLAIMS_SQL = CLAIM_KEYS_SQL


def claim_ttl_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl_seconds: Sequence[int] = (30, 60, 300, 3600, 86400),
) -> DataFrame:
    """Count the retries that each candidate idempotency key TTL would deduplicate."""
    return idempotency.sweep_key_ttls(read(spark, data_dir, SUBMISSIONS), ttl_seconds)


CLAIM_TTL_SWEEP_SQL = f"""
WITH {_claims_sql(30, 60, 300, 3600, 86400)},
per_key AS (SELECT ttl_seconds, count(*) AS made FROM claims GROUP BY ttl_seconds, idempotency_key)
SELECT ttl_seconds, coalesce(sum(made), 0)::BIGINT AS claims,
    (SELECT count(*) FROM sent) - coalesce(sum(made), 0)::BIGINT AS duplicates,
    coalesce(sum(made - 1), 0)::BIGINT AS reclaims, count(*) FILTER (made > 1) AS keys_reclaimed
FROM (SELECT unnest([30, 60, 300, 3600, 86400]) AS ttl_seconds)
LEFT JOIN per_key USING (ttl_seconds) GROUP BY ttl_seconds
"""


def audit_key_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find idempotency keys that clients reused with different payloads."""
    return idempotency.find_reused_keys(read(spark, data_dir, SUBMISSIONS))


KEY_REUSE_AUDIT_SQL = """
SELECT idempotency_key, count(*) AS sent,
    count(DISTINCT (coalesce(source, ''), coalesce(external_txn_id, ''), coalesce(account_id, ''),
        amount_minor, coalesce(currency, ''))) AS variants,
    count(DISTINCT coalesce(account_id, '')) AS account_count,
    min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM submissions WHERE idempotency_key <> '' GROUP BY idempotency_key HAVING variants > 1
"""


def _compute_intake_decisions(store: Store) -> DataFrame:
    return intake.assign_outcomes(
        *map(store.read, (SUBMISSIONS, ACCOUNTS, PAYMENTS)), keep_metadata=False
    )
