"""Queries for the streaming topic consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tallyrail.functions.money import try_cast_to_long
from tallyrail.jobs import consumers as jobs
from tallyrail.operators import events, monitoring
from tallyrail.queries import fragments
from tallyrail.queries.common import SandboxStore
from tallyrail.queries.fraud import SCORES_OF_COUNTED
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    EVENT_VOLUME,
    FRAUD_SCORES,
    LEDGER_ENTRIES,
    NOTIFICATIONS,
    PAYMENTS,
    SETTLED_TOTALS,
    TOPIC_RECORDS,
)
from tallyrail.streaming import events as streams
from tallyrail.streaming import totals
from tallyrail.streaming.runner import await_all


def ledger_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post and capture each published payment once, and return the new ledger entries."""
    store = _consume(spark, data_dir, jobs.ledger_consumer())
    states = store.read(PAYMENTS).selectExpr("payment_id", "state AS state_after")
    entry_cols = [
        "payment_id",
        "direction",
        "account",
        "amount_minor",
        "currency",
        "created_at",
    ]
    return (
        store.added(LEDGER_ENTRIES)
        .select(*entry_cols)
        .join(states, "payment_id", "left")
    )


LEDGER_CONSUMER_SQL = f"""
WITH {fragments.VALIDATED_CTES},
legs AS (
    SELECT payment_id, unnest(['DEBIT', 'CREDIT']) AS direction,
        unnest([account_id, 'clearing_account']) AS account, amount_minor, currency, created_at
    FROM (SELECT * FROM valid_events WHERE amount_minor > 0
          QUALIFY record_id = min(record_id) OVER (PARTITION BY payment_id)))
SELECT added.*, if(state = 'VALIDATED', 'CAPTURED', state) AS state_after
FROM (FROM legs ANTI JOIN ledger_entries USING (payment_id, direction)) added
LEFT JOIN payments USING (payment_id)
"""


def fraud_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment as its event arrives, and return the stored scores."""
    scores = _consume(spark, data_dir, jobs.fraud_consumer()).added(FRAUD_SCORES)
    signals = array_join("signals", "|").alias("signals")
    return scores.select(
        "payment_id", "account_id", "velocity_count", "score", "risk_level", signals
    )


FRAUD_CONSUMER_SQL = f"""
WITH {fragments.VALIDATED_CTES},
gaps AS (
    SELECT *, created_at > INTERVAL 60 SECONDS + max(created_at) OVER (PARTITION BY account_id
        ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS restarts
    FROM first_events),
sessions AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY account_id ORDER BY record_id) AS burst
    FROM gaps),
counted AS (
    SELECT *, json_extract_string(doc, '$.metadata.account_age_days') AS age,
        row_number() OVER (PARTITION BY account_id, burst ORDER BY record_id) AS velocity_count
    FROM sessions),
{SCORES_OF_COUNTED}
SELECT payment_id, account_id, velocity_count, score, risk_level, signals FROM scored
"""


def notification_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store exactly one notification per published payment, and return the new notifications."""
    store = _consume(spark, data_dir, jobs.notification_consumer())
    return store.added(NOTIFICATIONS).drop("created_at")


NOTIFICATION_CONSUMER_SQL = f"""
WITH {fragments.VALIDATED_CTES}
SELECT payment_id, record_id, account_id, amount_minor, currency FROM first_events
"""


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three consumers concurrently, and return each one's progress per partition."""
    consumers = jobs.standard_consumers()
    return jobs.progress(_consume(spark, data_dir, *consumers), consumers)


STREAM_FANOUT_SQL = f"""
WITH {fragments.CONSUMED_CTES}
SELECT consumer_group, partition_no, count(*) AS seen, count(*) - count(error) AS handled,
    count(error) AS dead, count(DISTINCT payment_id) FILTER (error IS NULL) AS payments_handled,
    max(record_id) AS last_record_id
FROM consumed GROUP BY consumer_group, partition_no
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and earliest delivery time of unposted payments per partition."""
    store = Store.existing(spark, data_dir)
    validated_records = events.screen(store.read(TOPIC_RECORDS))
    return monitoring.compute_consumer_lag(
        validated_records, store.read(LEDGER_ENTRIES)
    )


CONSUMER_LAG_SQL = f"""
WITH {fragments.VALIDATED_CTES}
SELECT partition_no, count(*) AS delivered, max(record_id) AS last_record_id,
    count(DISTINCT payment_id) FILTER (waits) AS waiting_payments,
    min(record_id) FILTER (waits) AS first_waiting_record,
    min(appended_at) FILTER (waits) AS waiting_since
FROM (
    SELECT *, verdict = 'VALID' AND amount_minor > 0
        AND payment_id NOT IN (SELECT payment_id FROM ledger_entries) AS waits
    FROM screened)
GROUP BY partition_no
"""


def stream_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated payment counts and totals per currency over a one-hour sliding window."""
    sandbox = SandboxStore.of(spark, data_dir)
    records = sandbox.source.stream(TOPIC_RECORDS)
    totals.stream_event_volume(sandbox.runner, records).awaitTermination()
    return sandbox.store.read(EVENT_VOLUME).withColumn(
        "total_minor", try_cast_to_long("total_minor")
    )


STREAM_EVENT_VOLUME_SQL = f"""
WITH {fragments.VALIDATED_CTES}
SELECT time_bucket(INTERVAL 15 MINUTES, created_at) - to_minutes(back) AS window_start, currency,
    count(*) AS txn_count, TRY_CAST(sum(amount_minor) AS BIGINT) AS total_minor
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM first_events) GROUP BY window_start, currency
"""


def stream_settled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the settled topic into totals per account, day and currency."""
    sandbox = SandboxStore.of(spark, data_dir)
    records = sandbox.source.stream(TOPIC_RECORDS)
    totals.stream_settled_totals(sandbox.runner, records).awaitTermination()
    sums = {name: try_cast_to_long(name) for name in ("payment_count", "settled_minor")}
    return sandbox.store.read(SETTLED_TOTALS).withColumns(sums)


_SETTLED_EVENTS = fragments.decoded_topic_subquery(
    "payments.settled",
    batch_id="string",
    account_id="string",
    currency="string",
    window_start="timestamp",
    total_minor="bigint",
    txn_count="bigint",
)

STREAM_SETTLED_TOTALS_SQL = f"""
SELECT account_id, currency, window_start::DATE AS day, count(*) AS batch_count,
    TRY_CAST(sum(txn_count) AS BIGINT) AS payment_count,
    TRY_CAST(sum(total_minor) AS BIGINT) AS settled_minor
FROM (
    SELECT * FROM {_SETTLED_EVENTS}
    WHERE (batch_id || account_id || currency || window_start || total_minor || txn_count)
        IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY batch_id))
GROUP BY ALL
"""


def _consume(spark: SparkSession, data_dir: str, *consumers: jobs.Consumer) -> Store:
    """Stream the stored topic records through the consumers, and return their output store."""
    sandbox = SandboxStore.of(spark, data_dir)
    records = sandbox.source.stream(TOPIC_RECORDS)
    await_all(streams.stream_fanout(sandbox.runner, records, consumers, sandbox.topics))
    return sandbox.store
