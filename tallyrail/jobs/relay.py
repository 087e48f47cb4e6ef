"""Jobs that publish outbox events to their topics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from tallyrail.functions.times import timestamp_literal
from tallyrail.operators import events, outbox
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import OUTBOX, PAYMENTS, PENDING
from tallyrail.sources.topics import Topics


def drain_outbox(
    store: Store, topics: Topics, as_of: datetime, at_most: int | None = None
) -> None:
    """Publish all pending outbox rows, or the ``at_most`` oldest, and mark them published at ``as_of``."""
    with store.commit("relay") as commit:
        if at_most is None:
            relay_pending(commit, lit(True), topics, timestamp_literal(as_of))
        else:
            oldest_pending = outbox.get_oldest_pending(
                store.read(OUTBOX, [PENDING]), at_most
            )
            relay(commit, oldest_pending, topics, timestamp_literal(as_of))


def relay_pending(
    commit: Commit, is_due: Column, topics: Topics, published_at: Column
) -> None:
    """Publish the pending rows that match ``is_due``, with the same guarantees as ``relay``.

    ``published_at`` is set during the scan, which avoids materializing or joining the payloads.
    """
    pending = outbox.filter_pending(commit.store.read(OUTBOX, [PENDING]))
    due = pending.filter(is_due)
    if not due.isEmpty():
        commit.rewrite(
            OUTBOX,
            pending.withColumn("published_at", when(is_due, published_at)),
            [PENDING],
        )
        topics.publish(
            outbox.to_messages(due), published_at, commit.begin_sending("relay")
        )


def relay(
    commit: Commit, outbox_rows: DataFrame, topics: Topics, published_at: Column
) -> None:
    """Publish outbox rows, then commit their ``published_at``. A failure leaves them all pending.

    A republished row keeps its original timestamp, so published rows are never written twice.
    """
    outbox_rows = held(outbox_rows)
    if not outbox_rows.isEmpty():
        commit.update(
            OUTBOX, outbox_rows.withColumn("published_at", published_at), [PENDING]
        )
        topics.publish(
            outbox.to_messages(outbox_rows), published_at, commit.begin_sending("relay")
        )


def backfill_received_events(store: Store) -> None:
    """Enqueue a received event for every booked payment that is missing one."""
    with store.commit("backfill-events") as commit:
        missing = outbox.find_payments_without_event(
            store.read(PAYMENTS), store.read(OUTBOX)
        )
        commit.append(
            OUTBOX, events.received_events(missing.orderBy("created_at", "payment_id"))
        )
