"""Jobs that settle captured payments and reconcile settlement batches with the bank."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tallyrail.functions.times import timestamp_literal
from tallyrail.jobs.lifecycle import record_changes
from tallyrail.model import State
from tallyrail.operators import events, lifecycle, payouts, settlement
from tallyrail.operators.settlement import BATCH_KEY, Schedule
from tallyrail.plans.groups import join_reference, join_lookup
from tallyrail.sources.scratch import held, kept
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import (
    BANK_EXCEPTIONS,
    OUTBOX,
    PAYMENTS,
    REFUSED_GROUPS,
    SETTLEMENT_BATCHES,
    STATE_TRANSITIONS,
)

TOTAL_OVERFLOW = "TOTAL_OVERFLOW"


def settle(store: Store, as_of: datetime, schedule: Schedule = Schedule()) -> None:
    """Create one batch per account, currency and due booking window, unless one already exists."""
    with store.commit("settlement") as commit:
        captured = schedule.with_windows(
            settlement.filter_captured(store.read(PAYMENTS, [State.CAPTURED]))
        )
        is_due = schedule.is_due(as_of)
        settled_at = timestamp_literal(as_of)
        members = materialize_batch_members(captured.filter(is_due))
        groups = members.groupBy(*BATCH_KEY).agg(*settlement.batch_aggregates())
        existing_keys = (
            store.read(SETTLEMENT_BATCHES)
            .selectExpr(*BATCH_KEY, "true AS taken")
            .distinct()
        )
        groups = held(
            with_rejection_reason(groups.join(existing_keys, BATCH_KEY, "left"))
        )
        transitions = _add_batches(
            commit, groups.filter("taken IS NULL"), members, settled_at
        )
        commit.append(STATE_TRANSITIONS, transitions)
        if not commit.staged(STATE_TRANSITIONS).isEmpty():
            _mark_settled(
                commit,
                captured,
                is_due,
                groups.filter("taken OR reason IS NOT NULL"),
                settled_at,
            )


def _mark_settled(
    commit: Commit,
    captured: DataFrame,
    is_due: Column,
    excluded_groups: DataFrame,
    settled_at: Column,
) -> None:
    """Rewrite all captured payments, marking due ones SETTLED unless they are in ``excluded_groups``.

    A small set of excluded groups is broadcast to avoid shuffling the wide payment rows.
    """
    excluded_keys = held(excluded_groups.selectExpr(*BATCH_KEY, "true AS stays"))
    not_null_checks = [col(name).isNotNull() for name in ("payment_id", *BATCH_KEY)]
    should_settle = reduce(
        Column.__and__, not_null_checks, is_due & col("stays").isNull()
    )
    new_values = {"state": lit(State.SETTLED), "updated_at": settled_at}
    updates = {
        name: when(should_settle, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    updated_payments = join_reference(captured, excluded_keys, BATCH_KEY).withColumns(
        updates
    )
    commit.rewrite(PAYMENTS, updated_payments, [State.CAPTURED])


def settle_with_carry_forward(
    store: Store, as_of: datetime, schedule: Schedule = Schedule()
) -> DataFrame:
    """Like ``settle``, but carry payments that missed their window forward to the next open one.

    Returns the settled groups, including a ``carried_count`` column.
    """
    with store.commit("carry-forward") as commit:
        batches = store.read(SETTLEMENT_BATCHES)
        captured = settlement.assign_open_windows(
            store.read(PAYMENTS), batches, schedule
        )
        members = materialize_batch_members(captured.filter(schedule.is_due(as_of)))
        carried_count = count_if(col("created_at") < col("window_start")).alias(
            "carried_count"
        )
        groups = kept(
            with_rejection_reason(
                members.groupBy(*BATCH_KEY).agg(
                    *settlement.batch_aggregates(), carried_count
                )
            )
        )
        store_batches(commit, groups, members, timestamp_literal(as_of))
    return groups.filter(col("reason").isNull()).drop("reason")


def materialize_batch_members(payments: DataFrame) -> DataFrame:
    """Materialize windowed payments so the aggregation and the state update share one scan."""
    return held(payments.select("payment_id", *BATCH_KEY, "amount_minor", "created_at"))


def with_rejection_reason(groups: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each aggregated group, or null if it can become a batch."""
    return groups.withColumn(
        "reason", when(col("total_minor").isNull(), TOTAL_OVERFLOW)
    )


def store_batches(
    commit: Commit, groups: DataFrame, members: DataFrame, settled_at: Column
) -> None:
    """Write each new group as a batch with its two events, and mark its payments SETTLED.

    A group with a ``reason`` is recorded as rejected instead, and its payments stay CAPTURED.
    """
    record_changes(commit, _add_batches(commit, groups, members, settled_at))


def _add_batches(
    commit: Commit, groups: DataFrame, members: DataFrame, settled_at: Column
) -> DataFrame:
    """Append the batches, their events and rejected groups, and return the payment state transitions."""
    batches = settlement.to_pending_batches(
        groups.filter(col("reason").isNull()), settled_at
    )
    commit.append(SETTLEMENT_BATCHES, batches)
    # Events only need ordering within an account, which has at most one batch per window and currency.
    sorted_batches = batches.repartition("account_id").sortWithinPartitions(
        "window_start", "batch_id"
    )
    commit.append(OUTBOX, events.build_settlement_events(sorted_batches))
    commit.append_new(REFUSED_GROUPS, groups.dropna(subset="reason"))
    batched_payments = join_lookup(
        members, batches.select(*BATCH_KEY, "batch_id"), BATCH_KEY, "inner"
    )
    return lifecycle.changes(
        batched_payments, State.CAPTURED, State.SETTLED, settled_at, "batch_id"
    )


def reconcile_payouts(
    store: Store, confirmations: DataFrame, as_of: datetime
) -> DataFrame:
    """Advance sent or confirmed batches, and mark the payments of reconciled batches RECONCILED.

    Unmatched confirmations are recorded as bank exceptions. Returns every batch's old and new status.
    """
    with store.commit("reconcile") as commit:
        batches = store.read(SETTLEMENT_BATCHES)
        payments = store.read(PAYMENTS)
        batch_statuses = kept(
            payouts.advance_batches(batches, store.read(OUTBOX), confirmations)
        )
        changed = batch_statuses.filter("new_status <> old_status")
        source_partitions = SETTLEMENT_BATCHES.parts_of(
            changed.selectExpr("old_status AS status")
        )
        commit.update(
            SETTLEMENT_BATCHES,
            changed.withColumnRenamed("new_status", "status"),
            source_partitions,
        )
        commit.append_new(
            BANK_EXCEPTIONS, payouts.bank_exceptions(confirmations, batches)
        )
        reconciled = payouts.get_reconciled_payments(batch_statuses, payments)
        record_changes(
            commit,
            lifecycle.changes(
                reconciled,
                State.SETTLED,
                State.RECONCILED,
                timestamp_literal(as_of),
                "batch_id",
            ),
        )
        return kept(payouts.build_reconciliation_report(batch_statuses, payments))
