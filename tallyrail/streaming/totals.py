"""Streaming aggregates: account balances, payment volume and settled totals.

Late rows must always be counted, so none of these aggregates uses a watermark.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tallyrail.functions.money import exact_sum
from tallyrail.functions.times import HOUR, utc_day
from tallyrail.jobs.topics import quarantine_records
from tallyrail.model import Topic
from tallyrail.operators import events, ledger, monitoring
from tallyrail.operators.dead_letters import UNREADABLE
from tallyrail.plans.groups import first_per_key
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Commit
from tallyrail.sources.tables import (
    ACCOUNT_BALANCES,
    COUNTED_BATCHES,
    COUNTED_PAYMENTS,
    EVENT_VOLUME,
    SETTLED_TOTALS,
    Table,
)
from tallyrail.streaming.recall import Recall, payload_key_extractor
from tallyrail.streaming.runner import StreamRunner


def stream_account_balances(runner: StreamRunner, entries: DataFrame) -> StreamingQuery:
    """Maintain a trial balance per ledger account and currency."""

    def process_batch(commit: Commit, updated_balances: DataFrame) -> None:
        commit.update(ACCOUNT_BALANCES, updated_balances)

    return runner.start(
        "account-balances",
        ledger.compute_trial_balance(entries),
        process_batch,
        "update",
    )


def stream_event_volume(
    runner: StreamRunner,
    records: DataFrame,
    window_duration: timedelta = HOUR,
    slide_duration: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Maintain counts and totals of deduplicated payments per currency and sliding window."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        deduplicated = events.deduplicate_events(events.screen(batch_df))
        payments = deduplicated.select(
            "payment_id", "currency", "amount_minor", "created_at"
        )
        new_payments = _deduplicate_and_record_keys(commit, COUNTED_PAYMENTS, payments)
        _increment_totals(
            commit,
            EVENT_VOLUME,
            monitoring.compute_sliding_volume(
                new_payments, window_duration, slide_duration
            ),
        )

    dedup_cache = Recall.of(
        runner, [COUNTED_PAYMENTS], payload_key_extractor("payment_id", "created_at")
    )
    received = records.filter(col("topic") == Topic.RECEIVED)
    return runner.start("event-volume", received, process_batch, memory=dedup_cache)


def stream_settled_totals(runner: StreamRunner, records: DataFrame) -> StreamingQuery:
    """Maintain settled totals per account, currency and day, deduplicating by ``batch_id``."""
    fields = (
        "batch_id",
        "account_id",
        "currency",
        "window_start",
        "total_minor",
        "txn_count",
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        decoded = events.decode(batch_df, Topic.SETTLED, fields)
        quarantine_records(commit, decoded.filter(~col("readable")), lit(UNREADABLE))
        deduplicated = first_per_key(
            decoded.filter("readable"), ["batch_id"], "record_id"
        )
        batches = deduplicated.selectExpr(*fields, "appended_at AS created_at")
        new_batches = _deduplicate_and_record_keys(commit, COUNTED_BATCHES, batches)
        daily_totals = new_batches.groupBy(
            "account_id", "currency", utc_day("window_start").alias("day")
        ).agg(
            count("*").alias("batch_count"),
            exact_sum("txn_count").alias("payment_count"),
            exact_sum("total_minor").alias("settled_minor"),
        )
        _increment_totals(commit, SETTLED_TOTALS, daily_totals)

    dedup_cache = Recall.of(
        runner, [COUNTED_BATCHES], payload_key_extractor("batch_id")
    )
    settled = records.filter(col("topic") == Topic.SETTLED)
    return runner.start("settled-totals", settled, process_batch, memory=dedup_cache)


def _deduplicate_and_record_keys(
    commit: Commit, dedup_table: Table, df: DataFrame
) -> DataFrame:
    """Return the rows whose keys are not yet in ``dedup_table``, and record those keys there."""
    new_rows = commit.absent(dedup_table, held(df))
    commit.append(dedup_table, new_rows)
    return new_rows


def _increment_totals(commit: Commit, table: Table, increments: DataFrame) -> None:
    """Add ``increments`` (one row per key) to the table's stored totals and upsert the result."""
    if commit.store.has(table):
        increments = held(increments)
        stored = commit.store.read(table, table.parts_of(increments))
        combined = increments.unionByName(
            stored.join(increments, list(table.key), "left_semi")
        )
        increments = combined.groupBy(*table.key).agg(
            *[F.sum(name).alias(name) for name in table.mutable]
        )
    commit.update(table, increments)
