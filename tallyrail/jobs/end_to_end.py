"""Multi-stage pipelines that end with publishing payout requests."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from tallyrail.functions.times import timestamp_literal
from tallyrail.jobs.consumers import ledger_consumer, run_consumers, standard_consumers
from tallyrail.jobs.intake import submit_payments
from tallyrail.jobs.relay import backfill_received_events, drain_outbox, relay
from tallyrail.jobs.settlement import settle
from tallyrail.model import Topic
from tallyrail.operators import outbox
from tallyrail.operators.fraud import FraudRules
from tallyrail.operators.intake import IntakePolicy
from tallyrail.operators.settlement import Schedule
from tallyrail.sources.store import Store
from tallyrail.sources.tables import OUTBOX
from tallyrail.sources.topics import Topics


def intake_to_payout(
    store: Store,
    topics: Topics,
    submissions: DataFrame,
    as_of: datetime,
    policy: IntakePolicy = IntakePolicy(),
    rules: FraudRules = FraudRules(),
    schedule: Schedule = Schedule(),
    earlier_books: Store | None = None,
) -> None:
    """Run intake, publishing, ledger posting, scoring, notification, settlement and payout requests.

    Each stage commits independently and processes any pending upstream output, so an interrupted
    run can be resumed by rerunning it.
    """
    submit_payments(store, submissions, policy, earlier_books)
    drain_outbox(store, topics, as_of)
    run_consumers(
        store, topics.read(Topic.RECEIVED), standard_consumers(rules), topics, as_of
    )
    settle(store, as_of, schedule)
    drain_outbox(store, topics, as_of)


def recover_backlog(
    store: Store,
    topics: Topics,
    exported: DataFrame,
    as_of: datetime,
    schedule: Schedule = Schedule(),
) -> None:
    """Publish and post missing, pending and lost events after an outage, then settle due payments.

    ``exported`` contains delivered records that predate ``topics``. As with ``intake_to_payout``,
    an interrupted run can be resumed by rerunning it.
    """
    backfill_received_events(store)
    with store.commit("relay") as commit:
        queued = store.read(OUTBOX)
        delivered = exported.unionByName(topics.read(Topic.RECEIVED))
        unsent = outbox.filter_pending(queued).unionByName(
            outbox.find_lost_events(queued, delivered)
        )
        relay(commit, unsent, topics, timestamp_literal(as_of))
    # The export has its own record id sequence, so the ledger tracks its receipts separately.
    ledger = ledger_consumer()
    run_consumers(store, exported, [replace(ledger, feed_name="export")], topics, as_of)
    run_consumers(store, topics.read(Topic.RECEIVED), [ledger], topics, as_of)
    settle(store, as_of, schedule)
    drain_outbox(store, topics, as_of)
