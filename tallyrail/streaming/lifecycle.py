"""Streaming jobs that apply payment state transitions and serve status requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyrail.jobs.layout import index_payments
from tallyrail.jobs.lifecycle import apply_requests
from tallyrail.jobs.payments import PaymentIndex
from tallyrail.operators import lifecycle, payments
from tallyrail.operators.lifecycle import BY_ARRIVAL
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Commit
from tallyrail.sources.tables import (
    APPLIED_CHANGES,
    BOOKED_KEYS,
    LIVE_ANSWERS,
    STATUS_REQUESTS,
    TRANSITION_OUTCOMES,
    TRANSITION_REQUESTS,
)
from tallyrail.streaming.runner import (
    StreamRunner,
    multiplex_streams,
    demultiplex_batch,
)


def stream_transitions(runner: StreamRunner, requests: DataFrame) -> StreamingQuery:
    """Apply transition requests in arrival order, so late ones are never applied retroactively."""
    process_batch = partial(apply_requests, order=BY_ARRIVAL)
    return runner.start("transitions", requests, process_batch, takes_turns=True)


def stream_status_service(
    runner: StreamRunner, transition_requests: DataFrame, status_requests: DataFrame
) -> StreamingQuery:
    """Apply state transitions and serve status requests as one stream, ordered by request id.

    A response reflects the transitions with an id up to its own, even if later ones were applied
    first, and is never updated. Payments are looked up by key, so a micro-batch reads only the
    pages that contain its payments. If the store has no ``BOOKED_KEYS`` table, it is indexed first.
    """
    store = runner.store
    index = PaymentIndex(runner.store)
    if not store.has(BOOKED_KEYS):
        index_payments(store)

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        inputs = demultiplex_batch(held(batch_df))
        stored_statuses = payments.get_statuses(
            commit.absent(LIVE_ANSWERS, inputs["questions"]), index
        )
        statuses_future = commit.alongside(held, stored_statuses)

        affected_payments = held(index.with_ids(inputs["transitions"]).drop("metadata"))
        apply_requests(commit, inputs["transitions"], BY_ARRIVAL, affected_payments)
        outcomes = commit.staged(TRANSITION_OUTCOMES)
        commit.append(
            APPLIED_CHANGES, lifecycle.applied_changes(outcomes, affected_payments)
        )

        prior_transitions = store.matching(
            APPLIED_CHANGES, statuses_future.result(), ["payment_id"]
        )
        new_transitions = commit.staged(APPLIED_CHANGES)
        commit.append(
            LIVE_ANSWERS,
            payments.get_statuses_as_of_request(
                statuses_future.result(), prior_transitions, new_transitions
            ),
        )

    feeds = {
        "transitions": TRANSITION_REQUESTS.conform(transition_requests),
        "questions": STATUS_REQUESTS.conform(status_requests),
    }
    return runner.start(
        "status-service", multiplex_streams(feeds), process_batch, takes_turns=True
    )
