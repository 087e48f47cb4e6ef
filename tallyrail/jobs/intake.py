"""Intake jobs that book new payments, enqueue their events and acknowledge every submission."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyrail.model import State
from tallyrail.operators import events, intake, lifecycle
from tallyrail.operators.idempotency import KEY_COLUMN
from tallyrail.operators.intake import IntakePolicy
from tallyrail.plans.hot_keys import estimate_size_bytes
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import (
    ACCOUNTS,
    ACKNOWLEDGEMENTS,
    AMOUNT_LIMITS,
    BOOKED_KEYS,
    OUTBOX,
    PAYMENTS,
    QUARANTINED_AMOUNTS,
    REJECTED_SUBMISSIONS,
    STATE_TRANSITIONS,
)

# Use key lookups when the payments table exceeds this multiple of the submissions' size.
_KEY_LOOKUP_RATIO = 10


def submit_payments(
    store: Store,
    submissions: DataFrame,
    policy: IntakePolicy = IntakePolicy(),
    earlier_books: Store | None = None,
) -> None:
    """Book the submissions that have not been acknowledged yet. See ``book``."""
    with store.commit(
        "intake", small_input=_should_use_key_lookup(submissions, store)
    ) as commit:
        book(commit, submissions, policy, earlier_books)


def book(
    commit: Commit,
    submissions: DataFrame,
    policy: IntakePolicy = IntakePolicy(),
    earlier_books: Store | None = None,
) -> None:
    """Write new payments, their outbox and audit rows, rejections and acknowledgements.

    The writes are atomic, so there is never an acknowledgement without its payment or a payment
    without its event. ``earlier_books`` is a read-only store that supplies the accounts and limits.
    The idempotency keys of its payments remain reserved.
    """
    pending = commit.absent(ACKNOWLEDGEMENTS, submissions)
    keys = intake.keys_of(submissions, policy)
    ref_store = earlier_books or commit.store
    has_key_index = commit.store.has(BOOKED_KEYS)
    existing_keys = commit.related(
        BOOKED_KEYS if has_key_index else PAYMENTS, keys, [KEY_COLUMN]
    )
    existing_keys = BOOKED_KEYS.conform(existing_keys)
    if earlier_books:
        prior_payments = earlier_books.read(PAYMENTS)
        if _should_use_key_lookup(submissions, earlier_books):
            prior_payments = earlier_books.matching(PAYMENTS, keys, [KEY_COLUMN])
        existing_keys = existing_keys.union(BOOKED_KEYS.conform(prior_payments))
    if policy.limits is None and ref_store.has(AMOUNT_LIMITS):
        policy = replace(policy, limits=ref_store.read(AMOUNT_LIMITS))
    outcomes = held(
        intake.assign_outcomes(pending, ref_store.read(ACCOUNTS), existing_keys, policy)
    )

    payments = intake.get_accepted_payments(outcomes, policy)
    transitions = lifecycle.changes(
        payments, State.RECEIVED, State.VALIDATED, col("created_at")
    )
    commit.append(STATE_TRANSITIONS, transitions)
    commit.append_new(REJECTED_SUBMISSIONS, intake.get_rejected_submissions(outcomes))
    commit.append(
        OUTBOX, events.received_events(payments, "submission_seq"), "submission_seq"
    )
    add_payments(commit, payments)
    commit.append(ACKNOWLEDGEMENTS, outcomes)


def _should_use_key_lookup(submissions: DataFrame, store: Store) -> bool:
    """Return whether a key lookup is likely cheaper than joining the full payments table."""
    return estimate_size_bytes(submissions) * _KEY_LOOKUP_RATIO < estimate_size_bytes(
        store.read(PAYMENTS)
    )


def add_payments(commit: Commit, payments: DataFrame) -> None:
    """Append payments, wait for the write, then update the idempotency key index if it exists."""
    commit.append(PAYMENTS, payments)
    booked = commit.staged(PAYMENTS)
    if commit.store.has(BOOKED_KEYS):
        commit.append(BOOKED_KEYS, booked)


def quarantine_submissions(
    store: Store, submissions: DataFrame, outcomes: DataFrame
) -> None:
    """Quarantine the raw submissions that have a rejection ``reason`` in ``outcomes``."""
    with store.commit("set-aside-submissions") as commit:
        reasons = held(outcomes.select("seq", "reason").dropna())
        rejected = submissions.join(reasons, "seq").withColumn("limit_minor", lit(None))
        commit.append_new(REJECTED_SUBMISSIONS, rejected)


def quarantine_amounts(store: Store, converted: DataFrame) -> None:
    """Quarantine amount strings that failed conversion, along with the reason."""
    with store.commit("quarantine-amounts") as commit:
        commit.append_new(QUARANTINED_AMOUNTS, converted.dropna(subset="reason"))
