"""Streaming ingestion of submissions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyrail.jobs.intake import book
from tallyrail.jobs.landing import read_landing_lines, load_lines
from tallyrail.jobs.layout import build_idempotency_key_index
from tallyrail.operators.intake import IntakePolicy, keys_of
from tallyrail.sources.store import Store
from tallyrail.sources.tables import BOOKED_KEYS
from tallyrail.streaming.recall import Recall
from tallyrail.streaming.runner import StreamRunner


def stream_submission_files(runner: StreamRunner, landing_path: str) -> StreamingQuery:
    """Load JSON submission files as they land, reading each file only once."""
    lines = read_landing_lines(runner.store.spark.readStream, landing_path)
    return runner.start("load-submissions", lines, load_lines)


def stream_intake(
    runner: StreamRunner,
    submissions: DataFrame,
    policy: IntakePolicy = IntakePolicy(),
    earlier_books: Store | None = None,
) -> StreamingQuery:
    """Book and acknowledge submissions as they arrive.

    The first submission to arrive claims the idempotency key, and a late row never replaces it.
    """
    build_idempotency_key_index(runner.store)
    process_batch = partial(
        book, policy=policy.by_arrival(), earlier_books=earlier_books
    )
    cached_cols = ("created_at", "payment_id", "submission_seq")
    booked_keys_cache = Recall.of(
        runner, [BOOKED_KEYS], partial(keys_of, policy=policy), cached_cols
    )
    return runner.start(
        "intake", submissions, process_batch, takes_turns=True, memory=booked_keys_cache
    )
