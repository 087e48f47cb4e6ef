"""Tests that streams match their reference SQL with incremental input and restarts."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyrail import Store, Topics
from tallyrail.jobs.relay import drain_outbox
from tallyrail.model import Topic
from tallyrail.queries.catalog import QUERIES
from tallyrail.queries.common import MONTH_END, SandboxStore
from tallyrail.queries.settlement import summarize_carry_forward_batches
from tallyrail.sources import tables
from tallyrail.sources.scratch import ScratchSpace
from tallyrail.sources.tables import (
    ALL_TABLES,
    PAYMENTS,
    SETTLEMENT_BATCHES,
    SUBMISSIONS,
)
from tallyrail.streaming.end_to_end import stream_intake_to_payout
from tallyrail.streaming.events import stream_relay
from tallyrail.streaming.payouts import flag_overdue_payouts, stream_payout_matching
from tallyrail.streaming.runner import StreamRunner
from tallyrail.streaming.settlement import stream_settlement
from tests.odd_tables import EdgeCaseTables
from tests.support import (
    START,
    FileFeed,
    make_account,
    as_json,
    assert_same_rows,
    at,
    bank_line,
    collect_by_key,
    make_store,
    outbox_row,
    payment,
    record,
    run_sql,
    make_runner,
    stopped_before_commit,
    submission,
    collect_tuples,
    write_rows,
)

RECORDS = {"topic_records": ["record_id"]}

# Source tables for each streaming query, with the sort columns that define arrival order.
FEEDS = {
    "stream_fanout": RECORDS,
    "stream_intake": {"submissions": ["seq"]},
    "stream_claims": {"submissions": ["submitted_at", "seq"]},
    "stream_relay": {"outbox": ["outbox_id"]},
    "ledger_consumer": RECORDS,
    "fraud_consumer": RECORDS,
    "notification_consumer": RECORDS,
    "stream_event_volume": RECORDS,
    "stream_settled_totals": RECORDS,
    "stream_partition_topics": RECORDS,
    "stream_transitions": {"transition_requests": ["request_id"]},
    "stream_account_balances": {"ledger_entries": ["payment_id"]},
    "stream_settlement": {"payments": ["updated_at"]},
    "stream_payout_matching": RECORDS | {"bank_confirmations": ["confirmation_id"]},
}
NUM_CHUNKS = 3


def drop_last_checkpoint_commit(checkpoint_root: Path) -> None:
    """Simulate a crash after a batch commits to the store but before Spark logs the commit."""
    for commit_log in checkpoint_root.glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commit_log.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commit_log / filename).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    """Run each selected query incrementally, resuming from its checkpoints for each input chunk."""
    edge_case_tables = EdgeCaseTables(seed=4).tables()
    root = tmp_path_factory.mktemp("resumed")
    full_store = make_store(spark, root / "whole", **edge_case_tables)
    current_sandbox = ContextVar("rehearsal")

    def run_incrementally(name):
        query_dir = root / name
        static_tables = {
            table: rows
            for table, rows in edge_case_tables.items()
            if table not in FEEDS[name]
        }
        source = make_store(spark, query_dir / "source", **static_tables)
        store = Store(spark, query_dir / "store", full_store)
        runner = StreamRunner(store, str(query_dir / "progress"), as_of=MONTH_END)
        current_sandbox.set(
            SandboxStore(
                source,
                store,
                Topics(spark, query_dir / "topics"),
                runner,
                ScratchSpace(spark),
            )
        )
        for chunk_index in range(NUM_CHUNKS):
            for table, sort_columns in FEEDS[name].items():
                rows = sorted(
                    edge_case_tables[table],
                    key=lambda row: [row[column] for column in sort_columns],
                )
                chunk = rows[
                    chunk_index
                    * len(rows)
                    // NUM_CHUNKS : (chunk_index + 1)
                    * len(rows)
                    // NUM_CHUNKS
                ]
                path = (
                    query_dir / "source" / f"{table}.parquet" / f"{chunk_index}.parquet"
                )
                write_rows(path, ALL_TABLES[table], chunk)
            if chunk_index == 1:
                drop_last_checkpoint_commit(query_dir / "progress")
            result_df = QUERIES[name].run(spark, source.root.path)
        return result_df.toArrow(), run_sql(root / "whole", QUERIES[name].sql)

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "resumed" in item.fixturenames
    ]
    with patch.object(
        SandboxStore, "of", lambda *_: current_sandbox.get()
    ), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_incrementally, name) for name in selected_queries}


@pytest.mark.parametrize("name", FEEDS)
def test_stream_matches_reference_sql_across_restarts_and_replays(resumed, name):
    actual, expected = resumed[name].result()
    assert expected.num_rows
    assert_same_rows(actual, expected)


def test_relay_stream_recovers_from_crash_and_skips_rows_sent_by_batch_job(
    store_of, topics
):
    store = store_of(outbox=[outbox_row(1), outbox_row(2)])
    drain_outbox(store, topics, START, at_most=1)
    with stopped_before_commit():
        stream_relay(make_runner(store), topics).awaitTermination()
    stream_relay(make_runner(store, as_of=at(9)), topics).awaitTermination()
    assert collect_tuples(topics.read(), "origin_id") == [(1,), (2,)]
    assert collect_by_key(store.read(tables.OUTBOX), "outbox_id", "published_at") == {
        1: START,
        2: at(9),
    }


def test_window_stays_open_across_restart_and_settles_only_captured_payments(
    spark, store_of, tmp_path
):
    def make_captured_payment(payment_id, seconds, **overrides):
        return payment(payment_id, seconds, state="CAPTURED", **overrides)

    first_chunk = [
        make_captured_payment("p1", 10),
        make_captured_payment("failed", 20),
        make_captured_payment("open", 3899),
    ]
    second_chunk = [
        make_captured_payment("p2", 30, updated_at=at(3899.999999)),
        make_captured_payment("late", 40, updated_at=at(3900)),
        make_captured_payment("closing", 3900),
    ]
    stored_rows = [
        row | {"state": "FAILED"} if row is first_chunk[1] else row
        for row in first_chunk + second_chunk
    ]
    store = store_of(payments=stored_rows)
    feed = FileFeed(spark, tmp_path, tables.CAPTURES)
    feed.add(*first_chunk)
    stream_settlement(make_runner(store), feed.stream).awaitTermination()
    assert store.read(SETTLEMENT_BATCHES).isEmpty()

    feed.add(*second_chunk)
    stream_settlement(make_runner(store), feed.stream).awaitTermination()
    assert collect_tuples(
        store.read(SETTLEMENT_BATCHES), "window_start", "total_minor"
    ) == [(START, 10000)]
    assert collect_tuples(
        store.read(PAYMENTS).filter("state = 'SETTLED'"), "payment_id"
    ) == [
        ("p1",),
        ("p2",),
    ]
    assert store.read(tables.OUTBOX).count() == 2
    assert collect_tuples(store.read(tables.LATE_CAPTURES), "payment_id") == [("late",)]
    assert collect_tuples(store.read(tables.OPEN_CAPTURES), "payment_id") == [
        ("closing",),
        ("open",),
    ]


@pytest.mark.parametrize("cuts", [(4,), (2, 4), (1, 2, 3, 4)])
def test_future_created_at_does_not_close_window_early(spark, store_of, tmp_path, cuts):
    times = {
        "p1": (10, 10),
        "ahead": (9000, 20),
        "p2": (30, 30),
        "closing": (3900, 3900),
    }
    rows = [
        payment(
            payment_id,
            created,
            state="CAPTURED",
            updated_at=at(updated),
            account_id=payment_id,
        )
        for payment_id, (created, updated) in times.items()
    ]
    store = store_of(payments=rows)
    feed = FileFeed(spark, tmp_path, tables.CAPTURES)
    for start, end in pairwise((0, *cuts)):
        feed.add(*rows[start:end])
        stream_settlement(make_runner(store), feed.stream).awaitTermination()
    assert collect_tuples(store.read(SETTLEMENT_BATCHES), "account_id") == [
        ("p1",),
        ("p2",),
    ]
    assert collect_tuples(store.read(tables.OPEN_CAPTURES), "payment_id") == [
        ("ahead",),
        ("closing",),
    ]


def test_backlog_is_paid_exactly_once_after_crash_at_each_stage(
    spark, store_of, topics, tmp_path
):
    store = store_of(accounts=[make_account()])
    feed = FileFeed(spark, tmp_path, SUBMISSIONS)
    three_days_later = at(days=3)

    def run_pipeline(feed_ends_at=None):
        runner = make_runner(store, as_of=three_days_later)
        stream_intake_to_payout(runner, topics, feed.stream, feed_ends_at=feed_ends_at)

    feed.add(submission(1, 10), submission(2, 3899))
    run_pipeline()
    feed.add(submission(3, 20), submission(4, 3900), submission(5, 30))
    for stage in ("intake", "relay", "ledger", "settlement", "close-windows", "relay"):
        with stopped_before_commit(stage):
            run_pipeline(three_days_later)
    run_pipeline(three_days_later)

    batches = collect_tuples(
        summarize_carry_forward_batches(store),
        "window_start",
        "total_minor",
        "carried_count",
    )
    assert batches == [(START, 5000, 0), (at(3600), 7500, 1)]
    assert dict(collect_tuples(topics.read().groupBy("topic").count())) == {
        Topic.RECEIVED: 5,
        Topic.SETTLED: 2,
        Topic.PAYOUTS: 2,
    }
    consumer_tables = (tables.LEDGER_ENTRIES, tables.FRAUD_SCORES, tables.NOTIFICATIONS)
    assert [store.read(table).count() for table in consumer_tables] == [10, 5, 5]


def test_payout_transitions_from_waiting_to_overdue_to_confirmed(
    spark, store_of, tmp_path
):
    store = store_of()
    record_feed = FileFeed(spark, tmp_path, tables.TOPIC_RECORDS)
    confirmation_feed = FileFeed(spark, tmp_path, tables.BANK_CONFIRMATIONS)
    two_days = 48 * 3600

    def make_payout_request(record_id, seconds):
        fields = {"batch_id": f"b{record_id}", "currency": "INR", "total_minor": 5000}
        payload = as_json(payout_id=f"out{record_id}", **fields)
        return record(record_id, payload, Topic.PAYOUTS, appended_at=at(seconds))

    def match_and_get_statuses():
        stream_payout_matching(
            make_runner(store), record_feed.stream, confirmation_feed.stream
        ).awaitTermination()
        return list(
            collect_by_key(
                store.read(tables.PAYOUT_STATUSES), "payout_id", "status"
            ).values()
        )

    record_feed.add(
        make_payout_request(1, 0), make_payout_request(2, 0), make_payout_request(3, 1)
    )
    assert match_and_get_statuses() == ["WAITING"] * 3
    confirmation_feed.add(bank_line(1, "other", two_days + 1))
    assert match_and_get_statuses() == ["OVERDUE", "OVERDUE", "WAITING"]
    confirmation_feed.add(bank_line(2, "b1", two_days), bank_line(3, "b2", -1))
    assert match_and_get_statuses() == ["CONFIRMED", "OVERDUE", "WAITING"]
    flag_overdue_payouts(store, at(two_days + 2))
    assert match_and_get_statuses() == ["CONFIRMED", "OVERDUE", "OVERDUE"]


def test_all_stages_run_concurrently_on_shared_store(spark, store_of, topics, tmp_path):
    store = store_of(accounts=[make_account()])
    feed = FileFeed(spark, tmp_path, SUBMISSIONS)
    runner = make_runner(store, every=timedelta(milliseconds=200), as_of=at(days=3))
    queries = stream_intake_to_payout(runner, topics, feed.stream)
    intake_query, relay_query = queries[:2]
    try:
        feed.add(submission(1, 10), submission(2, 20, idempotency_key="key-1"))
        intake_query.processAllAvailable()
        feed.add(submission(3, 30), submission(4, 3900))
        for query in [*queries, relay_query]:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_by_key(store.read(PAYMENTS), "idempotency_key", "state") == {
        "key-1": "SETTLED",
        "key-3": "SETTLED",
        "key-4": "CAPTURED",
    }
    assert (
        len(
            collect_by_key(
                store.read(tables.STATE_TRANSITIONS), "transition_id", "to_state"
            )
        )
        == 8
    )
    [(payout,)] = collect_tuples(topics.read(Topic.PAYOUTS), "payload")
    assert '"total_minor":5000' in payout
