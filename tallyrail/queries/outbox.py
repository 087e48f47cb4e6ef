"""Queries for enqueuing outbox events, publishing them to topics and auditing delivery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, json_object_keys

from tallyrail.functions.times import utc
from tallyrail.jobs import relay
from tallyrail.operators import events, outbox
from tallyrail.queries.common import MONTH_END, SandboxStore, read
from tallyrail.sources.store import Store
from tallyrail.sources.tables import OUTBOX, PAYMENTS, TOPIC_RECORDS
from tallyrail.streaming import events as streams


def received_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a received event for every booked payment to seed a new topic or consumer."""
    return events.received_events(read(spark, data_dir, PAYMENTS)).drop("published_at")


def backfill_received_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue missing received events for booked payments and return the new outbox rows."""
    store = SandboxStore.of(spark, data_dir).store
    relay.backfill_received_events(store)
    payload_keys = json_object_keys("payload")
    return store.added(OUTBOX).select(
        col("aggregate_id").alias("payment_id"),
        "topic",
        "partition_key",
        "created_at",
        array_contains(payload_keys, "external_txn_id").alias("has_external_id"),
        array_contains(payload_keys, "metadata").alias("has_metadata"),
        "payload",
    )


def pending_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 100 outbox rows the relay would publish."""
    return outbox.get_oldest_pending(read(spark, data_dir, OUTBOX)).select(
        "outbox_id",
        "queue_position",
        "aggregate_id",
        "topic",
        "partition_key",
        "payload",
    )


PENDING_OUTBOX_SQL = """
SELECT outbox_id, row_number() OVER (ORDER BY outbox_id) AS queue_position, aggregate_id, topic,
    partition_key, payload
FROM outbox WHERE published_at IS NULL ORDER BY outbox_id LIMIT 100
"""


def drain_outbox(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MONTH_END
) -> DataFrame:
    """Publish all pending outbox rows, mark them as published and return the topic records."""
    sandbox = SandboxStore.of(spark, data_dir)
    relay.drain_outbox(sandbox.store, sandbox.topics, as_of)
    return outbox.get_publish_order(sandbox.topics.read_as_stored())


def stream_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming outbox relay and return the topic records."""
    sandbox = SandboxStore.of(spark, data_dir)
    outbox_stream = sandbox.source.stream(OUTBOX)
    streams.stream_relay(
        sandbox.runner, sandbox.topics, outbox_stream
    ).awaitTermination()
    return outbox.get_publish_order(sandbox.topics.read_as_stored()).drop(
        "published_at"
    )


STREAM_RELAY_SQL = """
SELECT outbox_id, topic, partition_key AS record_key, payload,
    row_number() OVER (PARTITION BY topic, partition_key ORDER BY outbox_id) AS key_position
FROM outbox WHERE published_at IS NULL
"""

DRAIN_OUTBOX_SQL = f"""
SELECT *, TIMESTAMPTZ '2025-03-01 00:00:00Z' AS published_at FROM ({STREAM_RELAY_SQL})
"""


def publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact publish latency percentiles per topic and hour."""
    return outbox.publish_latency(read(spark, data_dir, OUTBOX))


PUBLISH_LATENCY_SQL = """
SELECT topic, hour_start, queued, published, waits[(published * 50 + 99) // 100] AS p50_micros,
    waits[(published * 99 + 99) // 100] AS p99_micros, waits[published] AS max_micros
FROM (
    SELECT topic, date_trunc('hour', created_at) AS hour_start, count(*) AS queued,
        count(published_at) AS published,
        list_sort(list(epoch_us(published_at) - epoch_us(created_at)), 'ASC', 'NULLS LAST') AS waits
    FROM outbox GROUP BY topic, hour_start)
"""


def outbox_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    first_check: datetime = utc("2025-02-01 01:00"),
    last_check: datetime = MONTH_END,
) -> DataFrame:
    """Compute the relay's backlog and lag at hourly intervals to reveal outages."""
    return outbox.compute_backlog_history(
        read(spark, data_dir, OUTBOX), first_check, last_check
    )


OUTBOX_LAG_SQL = """
WITH checks AS (
    SELECT topic, unnest(generate_series(TIMESTAMPTZ '2025-02-01 01:00:00Z',
        TIMESTAMPTZ '2025-03-01 00:00:00Z', INTERVAL 1 HOUR)) AS checked_at
    FROM (SELECT DISTINCT topic FROM outbox)),
waiting AS (
    SELECT topic, checked_at, count(*) AS backlog, min(created_at) AS oldest
    FROM checks JOIN outbox USING (topic)
    WHERE created_at <= checked_at AND (published_at IS NULL OR published_at > checked_at)
    GROUP BY topic, checked_at)
SELECT topic, checked_at, coalesce(backlog, 0) AS backlog,
    epoch_us(checked_at) - epoch_us(oldest) AS lag_micros
FROM checks LEFT JOIN waiting USING (topic, checked_at)
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked payments whose event was never enqueued or is pending, lost or duplicated."""
    store = Store.existing(spark, data_dir)
    return outbox.find_delivery_violations(
        *map(store.read, (PAYMENTS, OUTBOX, TOPIC_RECORDS))
    )


DELIVERY_AUDIT_SQL = """
SELECT payment_id, account_id, CASE
        WHEN outbox_rows = 0 THEN 'NO_OUTBOX_ROW' WHEN outbox_rows > 1 THEN 'MANY_OUTBOX_ROWS'
        WHEN deliveries = 0 THEN if(stamped, 'LOST', 'PENDING')
        WHEN NOT stamped THEN 'UNSTAMPED' WHEN deliveries > 1 THEN 'REDELIVERED' END AS fault,
    outbox_rows, deliveries
FROM (
    SELECT payment_id, account_id, count(DISTINCT outbox_id) AS outbox_rows,
        count(DISTINCT record_id) AS deliveries, count(published_at) > 0 AS stamped
    FROM payments
    LEFT JOIN outbox o ON o.aggregate_id = payment_id AND o.topic = 'payments.received'
    LEFT JOIN topic_records r ON r.topic = o.topic AND r.payload = o.payload
    GROUP BY payment_id, account_id)
WHERE fault IS NOT NULL
"""


def topic_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that reached their topic after a later event for the same account."""
    store = Store.existing(spark, data_dir)
    return outbox.find_out_of_order_events(
        store.read(OUTBOX), store.read(TOPIC_RECORDS)
    )


TOPIC_ORDER_AUDIT_SQL = """
WITH delivered AS (
    SELECT outbox_id, topic, partition_key, min(record_id) AS record_id
    FROM outbox JOIN topic_records USING (topic, payload) GROUP BY outbox_id, topic, partition_key)
SELECT *, min(record_id) OVER (PARTITION BY topic, partition_key ORDER BY outbox_id DESC)
    AS overtaken_at_record
FROM delivered QUALIFY overtaken_at_record < record_id
"""
