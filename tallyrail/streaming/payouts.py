"""Streaming reconciliation of payout requests with bank confirmations.

A bank line matches a payout only if it falls within the deadline after the payout was sent, so a
match spans a few days at most. Both sides are partitioned by day, and a micro-batch reads only the
days its rows can match, however late they arrive. WAITING payouts have their own partition.

The two sides are merged into timelines instead of using a stream-stream join. A batch id can repeat
any number of times on both sides, and a join would build their cross product in a single task.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyrail.functions.times import (
    DAY,
    floor_time,
    timestamp_literal,
    to_micros,
    add_duration,
)
from tallyrail.jobs.clocks import micros_to_timestamp, max_time_micros
from tallyrail.model import Topic
from tallyrail.operators import events
from tallyrail.operators.payouts import (
    CONFIRMATION_DEADLINE,
    OVERDUE,
    WAITING,
    payout_statuses,
)
from tallyrail.plans.groups import first_per_key
from tallyrail.plans.layout import filter_by_keys
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import PAYOUT_STATUSES, SEEN_BANK_LINES, SEEN_PAYOUTS
from tallyrail.streaming.recall import Recall, payload_key_extractor
from tallyrail.streaming.runner import StreamRunner

_PAYOUT_FIELDS = ("payout_id", "batch_id", "currency", "total_minor")


def stream_payout_matching(
    runner: StreamRunner,
    records: DataFrame,
    confirmations: DataFrame,
    deadline: timedelta = CONFIRMATION_DEADLINE,
) -> StreamingQuery:
    """Maintain each payout's status: WAITING, CONFIRMED, MISMATCH or OVERDUE.

    A bank line may arrive before its payout or any time after, and the status is recomputed on each
    matching line. A payout is overdue once event time in either stream passes its deadline.
    """
    store = runner.store

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        incoming_lines = SEEN_BANK_LINES.conform(
            batch_df.dropna(subset=["confirmation_id", "batch_id"])
        )
        commit.append(
            SEEN_BANK_LINES, commit.absent(SEEN_BANK_LINES, incoming_lines).distinct()
        )
        new_payouts = _register_new_payouts(commit, batch_df)
        new_lines = commit.staged(SEEN_BANK_LINES)
        max_event_time = micros_to_timestamp(
            max_time_micros(batch_df, coalesce("appended_at", "confirmed_at"))
        )
        has_expired = add_duration("sent_at", deadline) < max_event_time

        sent_days = _get_covered_days(
            new_lines, add_duration("confirmed_at", -deadline), col("confirmed_at")
        )
        day_partitions = PAYOUT_STATUSES.parts_of(
            sent_days.selectExpr("day AS sent_at", f"'{OVERDUE}' AS status")
        )
        matched = filter_by_keys(
            store.read(PAYOUT_STATUSES, [WAITING, *day_partitions]),
            new_lines,
            ["batch_id"],
        )
        expired = store.read(PAYOUT_STATUSES, [WAITING]).filter(has_expired)
        existing = held(matched.unionByName(expired).distinct())

        was_overdue = col("status").eqNullSafe(OVERDUE)
        affected = new_payouts.unionByName(existing, allowMissingColumns=True).select(
            *_PAYOUT_FIELDS, "sent_at", (has_expired | was_overdue).alias("expired")
        )
        confirmation_days = _get_covered_days(
            affected, col("sent_at"), add_duration("sent_at", deadline)
        )
        stored_lines = store.read(
            SEEN_BANK_LINES,
            SEEN_BANK_LINES.parts_of(confirmation_days.toDF("confirmed_at")),
        )
        all_lines = held(
            new_lines.unionByName(filter_by_keys(stored_lines, affected, ["batch_id"]))
        )

        status = col("status")
        final_status = when((status == WAITING) & col("expired"), OVERDUE).otherwise(
            status
        )
        updates = held(
            payout_statuses(affected, all_lines, deadline).withColumn(
                "status", final_status
            )
        )
        commit.update(
            PAYOUT_STATUSES, updates, {WAITING, *PAYOUT_STATUSES.parts_of(existing)}
        )

    requests = records.filter(col("topic") == Topic.PAYOUTS)
    combined = requests.unionByName(confirmations, allowMissingColumns=True)
    dedup_cache = Recall.of(runner, [SEEN_PAYOUTS], payload_key_extractor("payout_id"))
    return runner.start("payout-matching", combined, process_batch, memory=dedup_cache)


def flag_overdue_payouts(
    store: Store,
    as_of: datetime | None = None,
    deadline: timedelta = CONFIRMATION_DEADLINE,
) -> None:
    """Flag WAITING payouts overdue at ``as_of`` (all if None), even when the streams are idle."""
    with store.commit("flag-overdue") as commit:
        overdue = store.read(PAYOUT_STATUSES, [WAITING])
        if as_of is not None:
            overdue = overdue.filter(
                col("sent_at") < timestamp_literal(as_of - deadline)
            )
        commit.update(
            PAYOUT_STATUSES, overdue.withColumn("status", lit(OVERDUE)), [WAITING]
        )


def _register_new_payouts(commit: Commit, batch_df: DataFrame) -> DataFrame:
    """Return the first request for each new payout and record the payout as seen."""
    decoded = events.decode(
        batch_df.drop("batch_id", "currency"), Topic.PAYOUTS, _PAYOUT_FIELDS
    )
    deduplicated = first_per_key(decoded.filter("readable"), ["payout_id"], "record_id")
    requests = held(deduplicated.selectExpr(*_PAYOUT_FIELDS, "appended_at AS sent_at"))
    new_payouts = held(commit.absent(SEEN_PAYOUTS, requests))
    commit.append(SEEN_PAYOUTS, new_payouts.withColumnRenamed("sent_at", "created_at"))
    return new_payouts


def _get_covered_days(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return the start of every UTC ``day`` that overlaps each row's time range."""
    first_day, last_day = (
        unix_micros(floor_time(bound, DAY)) for bound in (start, end)
    )
    day_starts = df.select(
        explode(sequence(first_day, last_day, lit(to_micros(DAY)))).alias("day")
    )
    return day_starts.select(timestamp_micros("day").alias("day"))
