"""CLI subcommands. Each one passes its parsed options to a job."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyrail.cli.options import (
    DEAD_LETTER_OPTIONS,
    POLICY_OPTIONS,
    FRAUD_RULE_OPTIONS,
    SCHEDULE_OPTIONS,
    STORE_OPTIONS,
    STREAM_OPTIONS,
    Invocation,
    keywords,
)
from tallyrail.functions.times import DAY, floor_time, timestamp_literal
from tallyrail.jobs import (
    consumers,
    end_to_end,
    fraud,
    intake,
    landing,
    layout,
    ledger,
    lifecycle,
    payments,
    redrive,
    relay,
    settlement,
    topics,
)
from tallyrail.model import Topic
from tallyrail.operators import dead_letters
from tallyrail.queries.catalog import QUERIES
from tallyrail.sources import tables
from tallyrail.sources.store import Store
from tallyrail.sources.tables import TOPIC_RECORDS
from tallyrail.streaming import claims, partitions, totals
from tallyrail.streaming import end_to_end as all_streams
from tallyrail.streaming import events as event_streams
from tallyrail.streaming import intake as intake_streams
from tallyrail.streaming import lifecycle as lifecycle_streams
from tallyrail.streaming import payouts as payout_streams
from tallyrail.streaming import settlement as settlement_streams
from tallyrail.streaming.runner import await_all
from tallyrail.streaming.settlement import capture_feed

Action = Callable[[Invocation], DataFrame | None]

COMMANDS: dict[str, tuple[Action, tuple[str, ...]]] = {}


def command(*options: str) -> Callable[[Action], Action]:
    """Register the decorated function as a subcommand named after it, with the given options."""

    def register(action: Action) -> Action:
        COMMANDS[action.__name__.replace("_", "-")] = (action, options)
        return action

    return register


@command("name", "store", "set", "output")
def query(run: Invocation) -> DataFrame:
    """Run a report or dry-run a job without modifying the store."""
    query_fn = QUERIES[run.given.name].run
    return query_fn(run.spark, run.given.store, **keywords(query_fn, run.given.set))


@command(
    *STORE_OPTIONS,
    "topics",
    "input",
    "as-of",
    *POLICY_OPTIONS,
    *FRAUD_RULE_OPTIONS,
    *SCHEDULE_OPTIONS
)
def intake_to_payout(run: Invocation) -> None:
    """Process new submissions end to end, from intake to payout requests."""
    submissions = run.rows(tables.SUBMISSIONS)
    end_to_end.intake_to_payout(
        run.store,
        run.topics,
        submissions,
        run.as_of,
        run.policy,
        run.rules,
        run.schedule,
    )


@command(*STORE_OPTIONS, "topics", "input", "as-of", *SCHEDULE_OPTIONS)
def recover(run: Invocation) -> None:
    """After an outage, publish missing and lost events, post them and settle due windows."""
    exported_records = run.rows(TOPIC_RECORDS)
    end_to_end.recover_backlog(
        run.store, run.topics, exported_records, run.as_of, run.schedule
    )


@command(*STORE_OPTIONS, "landing")
def load_submissions(run: Invocation) -> None:
    """Load JSON submission files from the landing directory and quarantine malformed lines."""
    landing.load_submission_files(run.store, run.given.landing)


@command(*STORE_OPTIONS, "input", *POLICY_OPTIONS)
def submit(run: Invocation) -> None:
    """Book new submissions with their events and record a response for each."""
    intake.submit_payments(run.store, run.rows(tables.SUBMISSIONS), run.policy)


@command(*STORE_OPTIONS, "topics", "as-of", "at-most")
def drain_outbox(run: Invocation) -> None:
    """Publish pending outbox rows and mark them as published."""
    relay.drain_outbox(run.store, run.topics, run.as_of, run.given.at_most)


@command(*STORE_OPTIONS)
def backfill_events(run: Invocation) -> None:
    """Queue a received event for every booked payment that has none."""
    relay.backfill_received_events(run.store)


@command(*STORE_OPTIONS, "topics", "input", "as-of", "consumers", *FRAUD_RULE_OPTIONS)
def consume(run: Invocation) -> None:
    """Run the ledger, fraud and notification consumers on unprocessed events."""
    records = run.rows(TOPIC_RECORDS, Topic.RECEIVED)
    consumers.run_consumers(run.store, records, run.consumers, run.topics, run.as_of)


@command(*STORE_OPTIONS, "topics", "output")
def screen_events(run: Invocation) -> DataFrame:
    """Validate every record on the received topic and quarantine the invalid ones."""
    return topics.validate_events(run.store, run.topics.read(Topic.RECEIVED))


@command(*STORE_OPTIONS, "topics", "output")
def restore_payments(run: Invocation) -> DataFrame:
    """Restore payments that have a received event but are missing from the store."""
    return payments.restore_payments(run.store, run.topics.read(Topic.RECEIVED))


@command(*STORE_OPTIONS)
def post_ledger(run: Invocation) -> None:
    """Post the missing ledger entries for all booked payments."""
    ledger.post_ledger(run.store)


@command(*STORE_OPTIONS, "topics", "as-of", "output")
def capture(run: Invocation) -> DataFrame:
    """Capture posted payments and fail those whose ledger write failed."""
    return lifecycle.capture_payments(
        run.store, run.topics.read(Topic.DEAD_LETTERS), run.as_of
    )


@command(*STORE_OPTIONS, "input")
def apply_transitions(run: Invocation) -> None:
    """Apply requested state transitions."""
    lifecycle.apply_transitions(run.store, run.rows(tables.TRANSITION_REQUESTS))


@command(*STORE_OPTIONS, "input", "target")
def answer_status(run: Invocation) -> None:
    """Process status requests and write the responses to the target store."""
    response_store = Store(run.spark, run.given.target)
    payments.answer_status_requests(
        run.store, run.rows(tables.STATUS_REQUESTS), response_store
    )


@command(*STORE_OPTIONS)
def index_payments(run: Invocation) -> None:
    """Index payments for lookups by payment id and by idempotency key."""
    layout.index_payments(run.store)


@command(*STORE_OPTIONS, "tables")
def compact(run: Invocation) -> None:
    """Compact tables into a few large files sorted by key."""
    layout.compact(run.store, map(tables.ALL_TABLES.get, run.given.tables))


@command(*STORE_OPTIONS, *FRAUD_RULE_OPTIONS)
def score_fraud(run: Invocation) -> None:
    """Compute fraud scores for booked payments that have not been scored."""
    fraud.score_payments(run.store, run.rules)


@command(*STORE_OPTIONS)
def record_reviews(run: Invocation) -> None:
    """Update each payment's fraud score record with its latest review."""
    fraud.record_reviews(run.store)


@command(*STORE_OPTIONS, "cut-off")
def train_classifier(run: Invocation) -> None:
    """Train the fraud classifier on data available before the cut-off and save the model."""
    fraud.train_classifier(run.store, run.given.cut_off)


@command(*STORE_OPTIONS, "cut-off", "output")
def classify(run: Invocation) -> DataFrame:
    """Predict fraud probabilities for payments at or after the cut-off using the saved model."""
    return fraud.classify(run.store, run.given.cut_off)


@command(*STORE_OPTIONS, "as-of", *SCHEDULE_OPTIONS)
def settle(run: Invocation) -> None:
    """Settle the captured payments in every due window."""
    settlement.settle(run.store, run.as_of, run.schedule)


@command(*STORE_OPTIONS, "as-of", *SCHEDULE_OPTIONS, "output")
def carry_forward(run: Invocation) -> DataFrame:
    """Settle due windows, carrying late payments forward to the next open window."""
    return settlement.settle_with_carry_forward(run.store, run.as_of, run.schedule)


@command(*STORE_OPTIONS, "input", "as-of", "output")
def reconcile(run: Invocation) -> DataFrame:
    """Reconcile payouts against bank confirmations and update batch and payment states."""
    return settlement.reconcile_payouts(
        run.store, run.rows(tables.BANK_CONFIRMATIONS), run.as_of
    )


@command(*STORE_OPTIONS, "as-of")
def flag_overdue(run: Invocation) -> None:
    """Flag payouts that became overdue while the feeds were idle."""
    payout_streams.flag_overdue_payouts(run.store, run.as_of)


@command(*STORE_OPTIONS, "as-of", *SCHEDULE_OPTIONS)
def close_windows(run: Invocation) -> None:
    """Settle a stopped stream's open windows that became due while its feed was idle."""
    settlement_streams.close_windows(run.store, run.as_of, run.schedule)


@command(*STORE_OPTIONS, "topics", "input")
def dlq_import(run: Invocation) -> None:
    """Import dead letters with quoted or embedded event payloads into the dead-letter topic."""
    topics.import_dead_letters(run.store, run.rows(TOPIC_RECORDS), run.topics)


@command("topics", "output")
def dlq_summary(run: Invocation) -> DataFrame:
    """Count dead letters by consumer and error."""
    return dead_letters.summarize(run.topics.read(Topic.DEAD_LETTERS))


@command(*STORE_OPTIONS, "topics", "output")
def dlq_repair(run: Invocation) -> DataFrame:
    """Propose corrected events for dead letters with invalid payloads."""
    records = run.topics.read(Topic.DEAD_LETTERS)
    return dead_letters.propose_repairs(records, run.store.read(tables.PAYMENTS))


@command(*STORE_OPTIONS, "topics", "input", "as-of", *DEAD_LETTER_OPTIONS)
def dlq_replay(run: Invocation) -> None:
    """Republish selected dead letters to their original topic."""
    records = run.rows(TOPIC_RECORDS, Topic.DEAD_LETTERS)
    topics.replay_dead_letters(
        run.store, records, run.topics, run.as_of, run.selection, run.fixes
    )


@command(
    *STORE_OPTIONS,
    "topics",
    "input",
    "as-of",
    *DEAD_LETTER_OPTIONS,
    *FRAUD_RULE_OPTIONS,
    "output"
)
def dlq_redrive(run: Invocation) -> DataFrame:
    """Replay selected dead letters, rerun their consumers and report the outcomes."""
    records = run.rows(TOPIC_RECORDS, Topic.DEAD_LETTERS)
    redrive_args = run.selection, run.rules, run.fixes
    redrive.redrive_dead_letters(
        run.store, records, run.topics, run.as_of, *redrive_args
    )
    return redrive.redrive_report(run.store)


@command("topics", "target", "as-of")
def expire_topics(run: Invocation) -> None:
    """Copy records still within their topic's retention period to the target."""
    topics.expire_records(run.topics.read(), run.given.target, run.as_of)


@command(*STORE_OPTIONS, "target", "redact", "since", "before")
def export_payments(run: Invocation) -> None:
    """Export full days of payments with card numbers and UPI ids redacted."""
    booked_payments = run.store.read(tables.PAYMENTS)
    created_at = col("created_at")
    if run.given.since:
        booked_payments = booked_payments.filter(
            created_at >= floor_time(timestamp_literal(run.given.since), DAY)
        )
    if run.given.before:
        booked_payments = booked_payments.filter(
            created_at < floor_time(timestamp_literal(run.given.before), DAY)
        )
    payments.export_redacted(booked_payments, run.given.target, run.given.redact)


@command(*STORE_OPTIONS, "topics", "input")
def trace_payments(run: Invocation) -> None:
    """Store an end-to-end trace of every payment, up to bank confirmation."""
    records = run.topics.read(Topic.RECEIVED)
    payments.trace_payments(run.store, records, run.rows(tables.BANK_CONFIRMATIONS))


@command(
    *STREAM_OPTIONS,
    "input",
    "topics",
    *POLICY_OPTIONS,
    *FRAUD_RULE_OPTIONS,
    *SCHEDULE_OPTIONS
)
def stream_intake_to_payout(run: Invocation) -> None:
    """Run the intake, outbox relay, consumer and settlement streams together."""
    submissions = run.feed(tables.SUBMISSIONS)
    settings = (run.policy, run.rules, run.schedule)
    stages = all_streams.stream_intake_to_payout(
        run.runner, run.topics, submissions, *settings, feed_ends_at=run.as_of
    )
    await_all(stages)


@command(*STREAM_OPTIONS, "landing")
def stream_submission_files(run: Invocation) -> None:
    """Load JSON submission files as they arrive in the landing directory."""
    await_all([intake_streams.stream_submission_files(run.runner, run.given.landing)])


@command(*STREAM_OPTIONS, "input", *POLICY_OPTIONS)
def stream_intake(run: Invocation) -> None:
    """Book submissions as they arrive and record a response for each."""
    await_all(
        [
            intake_streams.stream_intake(
                run.runner, run.feed(tables.SUBMISSIONS), run.policy
            )
        ]
    )


@command(*STREAM_OPTIONS, "input", "key-lifetime")
def stream_claims(run: Invocation) -> None:
    """Deduplicate submissions using idempotency key claims with a TTL."""
    submissions = run.feed(tables.SUBMISSIONS)
    await_all([claims.stream_claims(run.runner, submissions, run.given.key_lifetime)])


@command(*STREAM_OPTIONS, "topics")
def stream_relay(run: Invocation) -> None:
    """Publish outbox rows as they are committed."""
    await_all([event_streams.stream_relay(run.runner, run.topics)])


@command(*STREAM_OPTIONS, "input", "topics", "consumers", *FRAUD_RULE_OPTIONS)
def stream_consumers(run: Invocation) -> None:
    """Run the selected consumers concurrently (all by default)."""
    records = run.feed(TOPIC_RECORDS, Topic.RECEIVED)
    await_all(
        event_streams.stream_fanout(run.runner, records, run.consumers, run.topics)
    )


@command(*STREAM_OPTIONS, "input")
def stream_transitions(run: Invocation) -> None:
    """Apply state transition requests as they arrive."""
    requests = run.feed(tables.TRANSITION_REQUESTS)
    await_all([lifecycle_streams.stream_transitions(run.runner, requests)])


@command(*STREAM_OPTIONS, "input")
def stream_status_service(run: Invocation) -> None:
    """Respond to a stream of status requests while applying the store's transition requests."""
    feeds = run.store.stream(tables.TRANSITION_REQUESTS), run.feed(
        tables.STATUS_REQUESTS
    )
    await_all([lifecycle_streams.stream_status_service(run.runner, *feeds)])


@command(*STREAM_OPTIONS, "input", "partitions", "step-rows")
def stream_partition_topics(run: Invocation) -> None:
    """Partition topic records by account and assign offsets, one batch at a time."""
    records = run.feed(TOPIC_RECORDS)
    rows_per_batch = run.given.step_rows
    await_all(
        [
            partitions.stream_partition_topics(
                run.runner, records, run.partitions, rows_per_batch
            )
        ]
    )


@command(*STREAM_OPTIONS, "input", "topics", *SCHEDULE_OPTIONS, "tick")
def stream_clock_payouts(run: Invocation) -> None:
    """Settle and publish each window when it closes in wall-clock time, even with no new payments."""
    if run.given.step_bytes:
        raise SystemExit(
            "a clock would close windows whose payments are still in later steps"
        )
    captures = run.feed(tables.CAPTURES) if run.given.input else capture_feed(run.store)
    schedule = replace(run.schedule, tick=run.given.tick)
    stages = settlement_streams.stream_clock_payouts(
        run.runner,
        run.topics,
        captures,
        schedule,
        lambda: run.given.as_of or datetime.now(UTC),
    )
    await_all(stages)


@command(*STREAM_OPTIONS, "input", *SCHEDULE_OPTIONS)
def stream_settlement(run: Invocation) -> None:
    """Settle each window once the capture stream's event time closes it."""
    captures = run.feed(tables.CAPTURES) if run.given.input else capture_feed(run.store)
    await_all(
        [settlement_streams.stream_settlement(run.runner, captures, run.schedule)]
    )


@command(*STREAM_OPTIONS, "input", "topics")
def stream_payout_matching(run: Invocation) -> None:
    """Match payout requests against the stream of bank confirmations."""
    requests = run.topics.stream(Topic.PAYOUTS)
    confirmations = run.feed(tables.BANK_CONFIRMATIONS)
    await_all(
        [payout_streams.stream_payout_matching(run.runner, requests, confirmations)]
    )


@command(*STREAM_OPTIONS, "input")
def stream_balances(run: Invocation) -> None:
    """Maintain the trial balance of every ledger account."""
    await_all(
        [totals.stream_account_balances(run.runner, run.feed(tables.LEDGER_ENTRIES))]
    )


@command(*STREAM_OPTIONS, "topics")
def stream_volume(run: Invocation) -> None:
    """Maintain payment counts and totals per currency over a one-hour sliding window."""
    await_all(
        [totals.stream_event_volume(run.runner, run.topics.stream(Topic.RECEIVED))]
    )


@command(*STREAM_OPTIONS, "topics")
def stream_settled_totals(run: Invocation) -> None:
    """Maintain daily settled totals per account."""
    await_all(
        [totals.stream_settled_totals(run.runner, run.topics.stream(Topic.SETTLED))]
    )
