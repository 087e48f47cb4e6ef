"""The end-to-end streaming pipeline from submissions to payout requests, in one application."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyrail.jobs.consumers import (
    fraud_consumer,
    ledger_consumer,
    notification_consumer,
)
from tallyrail.jobs.lifecycle import capture_in_booking_time
from tallyrail.model import Topic
from tallyrail.operators.fraud import FraudRules
from tallyrail.operators.intake import IntakePolicy
from tallyrail.operators.settlement import Schedule
from tallyrail.sources.store import Store
from tallyrail.sources.topics import Topics
from tallyrail.streaming.events import stream_fanout, stream_relay
from tallyrail.streaming.intake import stream_intake
from tallyrail.streaming.runner import StreamRunner, await_all
from tallyrail.streaming.settlement import (
    capture_feed,
    close_windows,
    stream_carried_settlement,
)


def stream_intake_to_payout(
    runner: StreamRunner,
    topics: Topics,
    submissions: DataFrame,
    policy: IntakePolicy = IntakePolicy(),
    rules: FraudRules = FraudRules(),
    schedule: Schedule = Schedule(),
    earlier_books: Store | None = None,
    feed_ends_at: datetime | None = None,
) -> list[StreamingQuery]:
    """Start the intake, relay, consumer and settlement queries, and return them in that order.

    The pipeline uses the submissions' event time, so a backlog produces the same payouts as
    real-time processing. A late payment is carried over to the next open window.

    In available-now mode, each stage runs to completion before the next starts. The windows due
    at ``feed_ends_at`` are then settled, and the payout requests are relayed.
    """
    consumers = [
        ledger_consumer(capture=capture_in_booking_time),
        fraud_consumer(rules),
        notification_consumer(),
    ]
    captures = capture_feed(runner.store)
    all_queries = []

    def add_stage(*queries: StreamingQuery) -> None:
        all_queries.extend(queries)
        if runner.every is None:
            await_all(queries)

    add_stage(stream_intake(runner, submissions, policy, earlier_books))
    add_stage(stream_relay(runner, topics))
    add_stage(*stream_fanout(runner, topics.stream(Topic.RECEIVED), consumers, topics))
    add_stage(stream_carried_settlement(runner, captures, schedule))
    if runner.every is None:
        if feed_ends_at is not None:
            close_windows(runner.store, feed_ends_at, schedule)
        add_stage(stream_relay(runner, topics))
    return all_queries
