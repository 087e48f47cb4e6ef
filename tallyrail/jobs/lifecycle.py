"""Apply payment state transitions. Each transition is logged in the commit that applies it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, greatest, isnull, lit

from tallyrail.functions.times import timestamp_literal
from tallyrail.jobs.clocks import (
    micros_to_timestamp,
    max_time_micros,
    get_clock,
    set_clock,
)
from tallyrail.model import State
from tallyrail.operators import dead_letters, lifecycle
from tallyrail.operators.lifecycle import APPLIED, BY_REQUEST_TIME
from tallyrail.plans.groups import Groups, first_per_key
from tallyrail.plans.scans import running_max
from tallyrail.sources.scratch import kept
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import (
    CAPTURE_CLOCK,
    CAPTURES,
    LEDGER_ENTRIES,
    PAYMENTS,
    REFUSED_TRANSITIONS,
    STATE_TRANSITIONS,
    TRANSITION_OUTCOMES,
)


def apply_transitions(store: Store, requests: DataFrame) -> None:
    """Apply unprocessed transition requests, ordered by request time within each payment."""
    with store.commit("transitions") as commit:
        apply_requests(commit, requests, BY_REQUEST_TIME)


def apply_requests(
    commit: Commit,
    requests: DataFrame,
    order: tuple[str, ...],
    payments: DataFrame | None = None,
) -> None:
    """Store each new request's outcome, quarantine rejected requests and apply the rest.

    Pass ``payments`` if the referenced payments have already been fetched.
    """
    pending = commit.absent(TRANSITION_OUTCOMES, requests)
    if payments is None:
        payments = commit.related(PAYMENTS, requests)
    commit.append(
        TRANSITION_OUTCOMES,
        lifecycle.evaluate_transition_requests(pending, payments, order),
    )
    outcomes = commit.staged(TRANSITION_OUTCOMES)
    commit.append(REFUSED_TRANSITIONS, outcomes.filter(col("outcome") != APPLIED))
    applied = outcomes.filter(col("outcome") == APPLIED).withColumns(
        {"created_at": col("requested_at"), "batch_id": lit(None)}
    )
    final = first_per_key(applied, ["payment_id"], *map(desc, order))
    _append_to_capture_feed(commit, final, payments)
    record_changes(
        commit, applied.repartition("payment_id").sortWithinPartitions(*order), final
    )


def capture_payments(store: Store, records: DataFrame, as_of: datetime) -> DataFrame:
    """Capture posted payments and fail those whose ledger write was dead-lettered in ``records``.

    Returns the outcome for each of these payments.
    """
    with store.commit("capture") as commit:
        failed = dead_letters.find_failed_ledger_writes(records)
        outcomes = kept(
            lifecycle.evaluate_captures(
                store.read(PAYMENTS), store.read(LEDGER_ENTRIES), failed
            )
        )
        applied = outcomes.filter(col("outcome") == APPLIED)
        changes = lifecycle.changes(
            applied, State.VALIDATED, col("target_state"), timestamp_literal(as_of)
        )
        _append_to_capture_feed(
            commit, changes, store.read(PAYMENTS, [State.VALIDATED])
        )
        record_changes(commit, changes)
    return outcomes


def capture_on_delivery(commit: Commit, posted: DataFrame) -> None:
    """Capture posted payments at the time their event was appended."""
    _capture(commit, posted, col("appended_at"))


def capture_in_booking_time(commit: Commit, posted: DataFrame) -> None:
    """Capture posted payments at the running maximum of booking time, in record order.

    The capture time is independent of processing time, so a backlog is timestamped no later than
    live traffic would be.
    """
    prev_clock = micros_to_timestamp(get_clock(commit.store, CAPTURE_CLOCK))
    global_group = Groups.of(posted.withColumn("line", isnull("record_id")), ["line"])
    scanned = global_group.ordered_by("record_id").with_scans(
        reached=running_max("created_at")
    )
    if (
        max_micros := max_time_micros(posted, greatest("created_at", prev_clock))
    ) is not None:
        set_clock(commit, CAPTURE_CLOCK, max_micros)
    _capture(commit, scanned.rows(), greatest("reached", prev_clock))


def record_changes(
    commit: Commit, changes: DataFrame, final: DataFrame | None = None
) -> None:
    """Log the changes and update payment states, rewriting only the ``from_state`` partitions.

    Pass ``final``, the last change per payment, if a payment can have several changes or if
    ``changes`` is cheap to read.
    """
    commit.append(STATE_TRANSITIONS, changes)
    if final is None:
        changes = final = commit.staged(STATE_TRANSITIONS)
    updates = final.selectExpr(
        "payment_id", "to_state AS state", "created_at AS updated_at"
    )
    commit.update(
        PAYMENTS, updates, PAYMENTS.parts_of(changes.selectExpr("from_state AS state"))
    )


def _capture(commit: Commit, payments: DataFrame, captured_at: Column) -> None:
    """Transition the VALIDATED rows in ``payments`` to CAPTURED."""
    updates = {
        "state": lit(State.CAPTURED),
        "updated_at": greatest("updated_at", captured_at),
    }
    commit.append(
        CAPTURES, payments.filter(col("state") == State.VALIDATED).withColumns(updates)
    )
    captured = commit.staged(CAPTURES)
    changes = lifecycle.changes(
        captured, State.VALIDATED, State.CAPTURED, col("updated_at")
    )
    record_changes(commit, changes, final=changes)


def _append_to_capture_feed(
    commit: Commit, changes: DataFrame, payments: DataFrame
) -> None:
    """Append payments that transition to CAPTURED to the feed consumed by settlement."""
    captured = changes.filter(col("to_state") == State.CAPTURED).selectExpr(
        "payment_id", "to_state AS state", "created_at AS updated_at"
    )
    commit.append(
        CAPTURES, payments.drop(*PAYMENTS.mutable).join(captured, "payment_id")
    )
