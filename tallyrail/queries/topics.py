"""Topic queries: event validation, dead letters, retention and drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.times import utc
from tallyrail.jobs import consumers, redrive
from tallyrail.jobs import topics as jobs
from tallyrail.model import ConsumerGroup, Topic
from tallyrail.operators import dead_letters as letters
from tallyrail.operators import events, monitoring
from tallyrail.queries import fragments
from tallyrail.queries.common import MONTH_END, SandboxStore, read
from tallyrail.sources.scratch import ScratchSpace
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import (
    PARTITIONED_RECORDS,
    PAYMENTS,
    REPLAYED_LETTERS,
    TOPIC_RECORDS,
)
from tallyrail.streaming import partitions


def screen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and parse received records. Invalid records are quarantined unmodified."""
    store = SandboxStore.of(spark, data_dir).store
    return jobs.validate_events(store, store.read(TOPIC_RECORDS))


SCREEN_EVENTS_SQL = f"""
WITH {fragments.VALIDATED_CTES}
SELECT record_id, verdict, payment_id, account_id, currency, amount_minor, created_at
FROM valid_events
UNION ALL BY NAME SELECT record_id, verdict FROM screened WHERE verdict <> 'VALID'
"""


def publish_dead_letters(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MONTH_END
) -> DataFrame:
    """Publish each consumer failure to the dead-letter queue (DLQ) and return the envelopes."""

    def flag_missing_payments(commit: Commit, valid_df: DataFrame) -> DataFrame:
        payment_ids_df = valid_df.select("payment_id").distinct()
        unmatched_df = payment_ids_df.join(
            commit.store.read(PAYMENTS), "payment_id", "left_anti"
        )
        return consumers.with_ledger_errors(valid_df, unmatched_df)

    validation_consumers = [
        consumers.Consumer(ConsumerGroup.LEDGER, flag_missing_payments),
        consumers.Consumer(ConsumerGroup.FRAUD),
        consumers.Consumer(ConsumerGroup.NOTIFICATION),
    ]
    sandbox = SandboxStore.of(spark, data_dir)
    records = sandbox.source.read(TOPIC_RECORDS)
    consumers.run_consumers(
        sandbox.store, records, validation_consumers, sandbox.topics, as_of
    )
    envelope_cols = [
        name for name in events.DEAD_LETTER_FIELDS if name != "consumer_group"
    ]
    parsed_df = letters.parse_dead_letters(sandbox.topics.read(Topic.DEAD_LETTERS))
    return parsed_df.selectExpr(
        "origin_id AS record_id", "consumer_group", *envelope_cols
    )


DEAD_LETTERS_SQL = f"""
WITH {fragments.CONSUMED_CTES}
SELECT record_id, consumer_group, topic AS original_topic, record_key AS original_key,
    payload AS original_payload, error, if(verdict = 'VALID', 3, 1) AS attempts,
    TIMESTAMPTZ '2025-03-01 00:00:00Z' AS failed_at
FROM consumed WHERE error IS NOT NULL
"""


def dlq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead-letter counts and failure times by consumer group, topic and error type."""
    return letters.summarize(read(spark, data_dir, TOPIC_RECORDS))


_LETTERS = fragments.decoded_topic_subquery(
    "payments.dlq",
    consumer_group="string",
    original_topic="string",
    original_key="string",
    original_payload="string",
    error="string",
    failed_at="timestamp",
)

DLQ_SUMMARY_SQL = f"""
WITH opened AS (
    SELECT *, (consumer_group || original_topic || original_payload || error) IS NOT NULL
        AND failed_at IS NOT NULL AS readable
    FROM {_LETTERS})
SELECT consumer_group, original_topic,
    regexp_replace(error, '[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}', '<id>', 'gi')
        AS error_kind,
    count(*) AS letters, count(DISTINCT original_payload) AS payloads,
    min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at
FROM opened WHERE readable GROUP BY ALL
UNION ALL
SELECT '', '', 'UNREADABLE', count(*), 0, NULL, NULL FROM opened WHERE NOT readable
HAVING count(*) > 0
"""


def republish_dead_letters(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MONTH_END
) -> DataFrame:
    """Republish dead letters to their original topic, using the outbox payload if available."""
    sandbox = SandboxStore.of(spark, data_dir)
    records = sandbox.source.read(TOPIC_RECORDS)
    jobs.replay_dead_letters(sandbox.store, records, sandbox.topics, as_of)
    return sandbox.store.added(REPLAYED_LETTERS).drop("letter_key")


DLQ_REPLAY_SQL = f"""
WITH sets AS (
    SELECT consumer_group, original_topic, coalesce(original_key, '') AS key_text,
        original_payload, min(record_id) AS record_id, count(*) AS letters
    FROM {_LETTERS} WHERE (consumer_group || original_topic || original_payload) IS NOT NULL
    GROUP BY ALL),
named AS (
    SELECT *, {fragments.json_field("payment_id")}
    FROM (SELECT *, {fragments.json_object("original_payload")} AS doc FROM sets)),
stored AS (
    SELECT aggregate_id AS payment_id, topic AS original_topic, arg_min(payload, outbox_id) AS event
    FROM outbox GROUP BY ALL)
SELECT record_id, consumer_group, original_topic AS topic, key_text AS record_key,
    coalesce(event, original_payload) AS payload, payload <> original_payload AS corrected, letters
FROM named LEFT JOIN stored USING (payment_id, original_topic)
"""


def redrive_dead_letters(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MONTH_END
) -> DataFrame:
    """Replay each dead letter to its consumer and report whether it recovered or failed again."""
    sandbox = SandboxStore.of(spark, data_dir)
    records = sandbox.source.read(TOPIC_RECORDS)
    redrive.redrive_dead_letters(sandbox.store, records, sandbox.topics, as_of)
    return redrive.redrive_report(sandbox.store).select(
        "record_id",
        "consumer_group",
        "outcome",
        "payment_id",
        "legs_added",
        "state_after",
    )


REDRIVE_DEAD_LETTERS_SQL = f"""
WITH replayed AS (
    SELECT record_id, consumer_group AS addressee, topic, payload, NULL::TIMESTAMPTZ AS appended_at
    FROM ({DLQ_REPLAY_SQL})),
{fragments.CONSUMED_CTES.replace("FROM topic_records", "FROM replayed")},
tried AS (
    SELECT record_id, if(verdict = 'VALID', payment_id, NULL) AS payment_id,
        coalesce(error, if(record_id = min(record_id) FILTER (error IS NULL)
            OVER (PARTITION BY addressee, payment_id), 'HANDLED', 'REPEAT')) AS outcome,
        addressee = 'ledger-consumer' AND record_id = min(record_id)
            FILTER (error IS NULL OR error = 'NOT_FOUND')
            OVER (PARTITION BY addressee, payment_id) AS posts
    FROM consumed WHERE consumer_group = addressee),
posted AS (
    SELECT payment_id, count(DISTINCT direction) AS legs FROM ledger_entries
    WHERE direction IN ('DEBIT', 'CREDIT') GROUP BY payment_id)
SELECT record_id, addressee AS consumer_group, coalesce(outcome, 'UNROUTABLE') AS outcome,
    payment_id, if(posts, 2 - coalesce(legs, 0), 0)::INT AS legs_added,
    if(state = 'VALIDATED' AND bool_or(posts) OVER (PARTITION BY payment_id), 'CAPTURED', state)
        AS state_after
FROM replayed LEFT JOIN tried USING (record_id)
LEFT JOIN posted USING (payment_id) LEFT JOIN payments USING (payment_id)
"""


def propose_dlq_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for truncated or corrupted dead letters, for an operator to approve."""
    store = Store.existing(spark, data_dir)
    return letters.propose_repairs(store.read(TOPIC_RECORDS), store.read(PAYMENTS))


def event_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered events that differ from the booked payment or have no matching payment."""
    store = Store.existing(spark, data_dir)
    return monitoring.detect_event_drift(
        events.screen(store.read(TOPIC_RECORDS)), store.read(PAYMENTS)
    )


EVENT_DRIFT_AUDIT_SQL = f"""
WITH {fragments.VALIDATED_CTES}
SELECT * FROM (
    SELECT record_id, unnest(['ACCOUNT', 'AMOUNT', 'CURRENCY']) AS fault, payment_id,
        unnest([e.account_id, e.amount_minor::VARCHAR, e.currency]) AS event_value,
        unnest([p.account_id, p.amount_minor::VARCHAR, p.currency]) AS booked_value
    FROM valid_events e JOIN payments p USING (payment_id))
WHERE event_value <> booked_value
UNION ALL
SELECT record_id, 'UNKNOWN_PAYMENT', payment_id, NULL, NULL
FROM valid_events ANTI JOIN payments USING (payment_id)
"""


def expire_topic_records(
    spark: SparkSession, data_dir: str, *, as_of: datetime = utc("2025-03-04")
) -> DataFrame:
    """Apply each topic's retention period and report retained and expired records per partition."""
    records = read(spark, data_dir, TOPIC_RECORDS)
    retained = jobs.expire_records(records, ScratchSpace(spark).new_path(), as_of)
    return monitoring.build_retention_report(
        retained.read(), records.filter(monitoring.is_expired(as_of))
    )


EXPIRE_TOPIC_RECORDS_SQL = """
SELECT topic, partition_no, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS expired,
    min(record_id) FILTER (stays) AS first_kept_record,
    min(appended_at) FILTER (stays) AS oldest_kept_at
FROM (
    SELECT DISTINCT *, coalesce(appended_at >= TIMESTAMPTZ '2025-03-04 00:00:00Z' - to_days(
        CASE topic WHEN 'payments.received' THEN 7 WHEN 'payments.settled' THEN 30
            WHEN 'payments.dlq' THEN 14 END), true) AS stays
    FROM topic_records)
GROUP BY topic, partition_no
"""


def stream_partition_topics(
    spark: SparkSession, data_dir: str, *, step_rows: int = partitions.STEP_ROWS
) -> DataFrame:
    """Stream the backlog into topics partitioned by account and return the partitioned records."""
    sandbox = SandboxStore.of(spark, data_dir)
    records = sandbox.source.stream(TOPIC_RECORDS)
    query = partitions.stream_partition_topics(
        sandbox.runner, records, step_rows=step_rows
    )
    query.awaitTermination()
    return sandbox.store.read(PARTITIONED_RECORDS).drop("origin_id", "addressee")


# MurmurHash2 multiplies by 1540483477, modulo 2**32, and producers seed it with 2538058380.
_TIMES = "* 1540483477 % 4294967296"

STREAM_PARTITION_TOPICS_SQL = f"""
WITH spelled AS (
    SELECT *, hex(encode(coalesce(record_key, ''))) AS digits, len(digits) // 2 AS size,
        [list_sum([('0x0' || substr(digits, 8 * word + 2 * place + 1, 2))::BIGINT << (8 * place)
            FOR place IN range(4)]) FOR word IN range(size // 4 + 1)] AS words
    FROM (SELECT DISTINCT * FROM topic_records)),
hashed AS (
    SELECT *, list_reduce(
            list_prepend(xor(2538058380, size), [word {_TIMES} FOR word IN words[1:size // 4]]),
            lambda state, word: xor(state {_TIMES}, xor(word, word >> 24) {_TIMES})) AS folded,
        if(size % 4 = 0, folded, xor(folded, words[-1]) {_TIMES}) AS whole,
        xor(whole, whole >> 13) {_TIMES} AS stirred,
        (xor(stirred, stirred >> 15) % 2147483648 % CASE topic
            WHEN 'payments.received' THEN 12 WHEN 'payments.settled' THEN 12
            WHEN 'payouts.requested' THEN 6 WHEN 'payments.dlq' THEN 3 ELSE 1 END)::INT AS placed
    FROM spelled)
SELECT record_id, topic, placed AS partition_no,
    row_number() OVER (PARTITION BY topic, placed ORDER BY record_id) - 1 AS record_offset,
    record_key, payload, appended_at
FROM hashed
"""
