"""The streaming outbox relay and the consumers of the received topic."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyrail.jobs.consumers import Consumer, FraudConsumer, consume, store_slice
from tallyrail.jobs.relay import relay_pending
from tallyrail.model import Topic
from tallyrail.operators import outbox
from tallyrail.sources.store import Commit
from tallyrail.sources.tables import OUTBOX
from tallyrail.sources.topics import Topics
from tallyrail.streaming.fraud import stream_scores
from tallyrail.streaming.recall import Recall, payload_key_extractor
from tallyrail.streaming.runner import StreamRunner, await_all


def stream_relay(
    runner: StreamRunner, topics: Topics, outbox_stream: DataFrame | None = None
) -> StreamingQuery:
    """Publish the store's outbox rows as they are enqueued, then mark them as published."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        # The feed only gives the upper id bound; the table is the source of truth for pending rows.
        max_outbox_id = batch_df.agg(F.max("outbox_id")).first()[0]
        if max_outbox_id is not None:
            relay_pending(
                commit, col("outbox_id") <= max_outbox_id, topics, runner.now()
            )

    feed = runner.store.stream(OUTBOX) if outbox_stream is None else outbox_stream
    return runner.start(
        "relay",
        outbox.filter_pending(feed).select("outbox_id"),
        process_batch,
        takes_turns=True,
    )


def stream_consumer(
    runner: StreamRunner, records: DataFrame, consumer: Consumer, topics: Topics
) -> StreamingQuery:
    """Run a consumer from its own checkpoint, publishing its dead letters to ``topics``.

    Its write-once tables are tracked in a bounded state cache. See ``recall``.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        consume(commit, batch_df, [consumer], topics, runner.now())

    extract_keys = payload_key_extractor("payment_id", "created_at")
    return runner.start(
        consumer.group,
        records.filter(col("topic") == Topic.RECEIVED),
        process_batch,
        takes_turns=consumer.changes_payments,
        memory=(
            Recall.of(runner, consumer.writes_once, extract_keys)
            if consumer.writes_once
            else None
        ),
    )


def stream_fanout(
    runner: StreamRunner,
    records: DataFrame,
    consumers: Sequence[Consumer],
    topics: Topics,
) -> list[StreamingQuery]:
    """Run consumers concurrently. Each can stop and catch up independently of the others.

    The fraud consumer passes its payments to ``stream_scores``, whose query is returned last. In
    available-now mode, that query starts after the consumers have finished.
    """
    queries, scoring_starters = [], []
    for consumer in consumers:
        if isinstance(consumer, FraudConsumer):
            scoring_starters.append(partial(stream_scores, runner, consumer.rules))
            consumer = replace(
                consumer, handle=partial(store_slice, rules=consumer.rules)
            )
        queries.append(stream_consumer(runner, records, consumer, topics))
    if scoring_starters and runner.every is None:
        await_all(queries)
    return queries + [start() for start in scoring_starters]
