"""Tests that streaming state stays bounded while results remain exact."""

from datetime import timedelta
from pathlib import Path
from random import Random
from unittest.mock import Mock, patch

import pandas as pd
import pyarrow as pa
import pytest

from tallyrail import Store, Topics
from tallyrail.jobs.consumers import (
    fraud_consumer,
    ledger_consumer,
    notification_consumer,
    run_consumers,
)
from tallyrail.jobs.layout import compact
from tallyrail.model import Topic
from tallyrail.sources import tables
from tallyrail.sources.tables import (
    CLAIM_ANSWERS,
    NOTIFICATIONS,
    SUBMISSIONS,
    TOPIC_RECORDS,
)
from tallyrail.streaming.claims import stream_claims
from tallyrail.streaming.events import stream_consumer, stream_fanout
from tallyrail.streaming.keyed_state import (
    CLAIM_MENTION,
    update_claims_state,
    latest_per_key,
)
from tallyrail.streaming.payouts import stream_payout_matching
from tallyrail.streaming.runner import await_all
from tests.support import (
    START,
    FileFeed,
    as_json,
    at,
    bank_line,
    make_event,
    make_df,
    collect_by_key,
    make_store,
    payment,
    record,
    make_runner,
    stopped_before_commit,
    submission,
    collect_tuples,
)

DAY_SECONDS = 86400


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def make_event_record(record_id, payment_id, seconds, **overrides):
    return record(
        record_id, make_event(payment_id, seconds, **overrides), appended_at=at(seconds)
    )


def test_state_stays_bounded_and_late_redelivery_is_deduplicated(
    spark, store_of, topics, tmp_path
):
    store = store_of()
    feed = FileFeed(spark, tmp_path, TOPIC_RECORDS)

    def consume(*records):
        feed.add(*records)
        runner = make_runner(store, expected_keys=10_000)
        query = stream_consumer(runner, feed.stream, notification_consumer(), topics)
        query.awaitTermination()
        return query

    def make_daily_records(*days):
        keys = [(day, n) for day in days for n in range(100)]
        return [
            make_event_record(100 * day + n, f"p{day}-{n}", day * DAY_SECONDS)
            for day, n in keys
        ]

    consume(*make_daily_records(0))
    baseline_state_rows = count_state_rows(consume(*make_daily_records(1)))
    for chunk in (
        make_daily_records(*range(2, 17)),
        make_daily_records(17),
        make_daily_records(18),
    ):
        consume(*chunk)
    # The timestamp and payload both differ, so neither can identify the original delivery.
    redelivered = make_event_record(9999, "p0-7", 19 * DAY_SECONDS, amount_minor=1)
    query = consume(*make_daily_records(19), redelivered)
    assert count_state_rows(query) <= 2 * baseline_state_rows
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    notifications = collect_by_key(store.read(NOTIFICATIONS), "payment_id", "record_id")
    assert (len(notifications), notifications["p0-7"]) == (2000, 7)


def test_running_consumer_resolves_new_and_recent_keys_from_state(
    spark, store_of, topics, tmp_path
):
    store = store_of(notifications=[{"payment_id": "old", "record_id": 0}])
    feed = FileFeed(spark, tmp_path, TOPIC_RECORDS)
    consumer = notification_consumer()
    runner = make_runner(store, every=timedelta(milliseconds=200))
    query = stream_consumer(runner, feed.stream, consumer, topics)
    try:
        feed.add(record(1, make_event("p1")))
        query.processAllAvailable()
        feed.add(record(1, make_event("p1")), record(2, make_event("old")))
        query.processAllAvailable()
        with patch.object(Store, "read", side_effect=AssertionError):
            feed.add(record(3, make_event("p1")), record(4, make_event("p2")))
            query.processAllAvailable()
    finally:
        query.stop()
    notifications = collect_by_key(store.read(NOTIFICATIONS), "payment_id", "record_id")
    assert notifications == {"old": 0, "p1": 1, "p2": 4}
    assert collect_tuples(store.read(consumer.receipts), "record_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_restarted_consumer_does_not_duplicate_external_writes(
    spark, store_of, topics, tmp_path
):
    unpaired_debit = {"entry_id": 1, "payment_id": "lone", "direction": "DEBIT"}
    payment_ids = ["lone", "by hand", "misleading"]
    store = store_of(
        payments=list(map(payment, payment_ids)), ledger_entries=[unpaired_debit]
    )
    feed = FileFeed(spark, tmp_path, TOPIC_RECORDS)
    consumer = ledger_consumer()

    def consume_available():
        stream_consumer(
            make_runner(store), feed.stream, consumer, topics
        ).awaitTermination()

    feed.add(
        *[
            record(n, make_event(payment_id))
            for n, payment_id in enumerate(payment_ids, 2)
        ]
    )
    with stopped_before_commit():
        consume_available()
    batch_records_df = make_df(spark, TOPIC_RECORDS, [record(1, make_event("by hand"))])
    run_consumers(store, batch_records_df, [consumer], topics, START)
    compact(store, [tables.LEDGER_ENTRIES])
    # Fast-path extraction finds no ID in this synthetic payload, but strict decoding does.
    feed.add(record(9, make_event("misleading")[:-1] + ', "payment_id": null}'))
    consume_available()
    legs = collect_tuples(store.read(tables.LEDGER_ENTRIES), "payment_id", "direction")
    assert legs == sorted(
        (payment_id, side) for payment_id in payment_ids for side in ("CREDIT", "DEBIT")
    )


def reference_counts(events):
    account_state, counts = {}, {}
    for payment_id, account_id, seconds in events:
        if payment_id not in counts:
            max_event_time, count = account_state.get(account_id, (seconds, 0))
            counts[payment_id] = 1 if seconds > max_event_time + 60 else count + 1
            account_state[account_id] = max(max_event_time, seconds), counts[payment_id]
    return counts


def test_velocity_counts_match_reference_across_stream_and_batch_runs(
    splitting_spark, tmp_path
):
    spark, rng, events, seconds = splitting_spark, Random(3), [], 0
    for _ in range(150):
        seconds += rng.choice([0, 1, 20, 20, 60, 61, -90])
        events.append((f"p{rng.randrange(400)}", rng.choice("aaaabc"), seconds))
    records = [
        make_event_record(record_id, payment_id, seconds, account_id=account_id)
        for record_id, (payment_id, account_id, seconds) in enumerate(events)
    ]
    store = make_store(spark, tmp_path / "store")
    feed = FileFeed(spark, tmp_path, TOPIC_RECORDS, 1)
    consumers = [fraud_consumer()]
    topics = Topics(spark, tmp_path / "topics")

    def stream_chunks(*chunks):
        for chunk in chunks:
            feed.add(*chunk)
        queries = stream_fanout(make_runner(store), feed.stream, consumers, topics)
        await_all(queries)
        return queries[-1]

    with stopped_before_commit("fraud-scores"):
        stream_chunks(records[:50], records[50:51])
    run_consumers(
        store, make_df(spark, TOPIC_RECORDS, records[51:90]), consumers, topics, START
    )
    scoring_query = stream_chunks(records[90:])
    counts = collect_by_key(
        store.read(tables.FRAUD_SCORES), "payment_id", "velocity_count"
    )
    assert counts == reference_counts(events) and max(counts.values()) > 10
    assert count_state_rows(scoring_query) == 3
    assert not list(Path(store.root.path).glob("runs/*/*/part=whole-*"))


def test_timeouts_evict_expired_claims_and_late_rows_still_match(
    spark, store_of, tmp_path
):
    store = store_of()
    feed = FileFeed(spark, tmp_path, SUBMISSIONS)

    def process_submissions(*rows):
        feed.add(*rows)
        query = stream_claims(make_runner(store), feed.stream)
        query.awaitTermination()
        return count_state_rows(query)

    process_submissions(*[submission(n, n) for n in range(1, 21)])
    with patch.object(Store, "added", side_effect=AssertionError):
        retry_at_expiry = submission(21, 301, idempotency_key="key-1")
        retry_before_expiry = submission(22, 301, idempotency_key="key-2")
        assert (
            process_submissions(
                retry_at_expiry, retry_before_expiry, submission(23, 5000)
            )
            == 20
        )
    # Only the three keys touched by this micro-batch remain in state. They time out in the next.
    assert (
        process_submissions(
            submission(24, 5001), submission(25, 9, idempotency_key="key-3")
        )
        == 3
    )
    winners = collect_by_key(
        store.read(CLAIM_ANSWERS).where("seq > 20"), "seq", "winner_seq"
    )
    assert winners == {21: 21, 22: 2, 23: 23, 24: 24, 25: 3}
    rewritten_dirs = Path(store.root.path).glob("runs/*/*/part=whole-*")
    assert {path.parent.name for path in rewritten_dirs} == {tables.CLAIM_CLOCK.name}


def test_keys_sharing_a_state_bucket_keep_independent_claims(spark, store_of, tmp_path):
    store = store_of()
    feed = FileFeed(spark, tmp_path, SUBMISSIONS)
    first_attempts = [submission(n, n) for n in range(1, 201)]
    retries = [
        submission(200 + n, 400, idempotency_key=f"key-{n}") for n in range(1, 201)
    ]
    for rows in (first_attempts, retries):
        feed.add(*rows)
        query = stream_claims(make_runner(store, expected_keys=3000), feed.stream)
        query.awaitTermination()
    assert count_state_rows(query) == 3
    winners = collect_by_key(
        store.read(CLAIM_ANSWERS).where("seq > 200"), "seq", "winner_seq"
    )
    assert winners == {200 + n: n if n > 100 else 200 + n for n in range(1, 201)}


def test_active_bucket_evicts_expired_claims():
    state = Mock(hasTimedOut=False, getOption=(["old", "live"], [1000, 9000], [1, 2]))
    state.getCurrentWatermarkMs.return_value = 10
    input_pdf = pd.DataFrame(
        [("live", True, 0, 0), ("new", False, 9500, 3)], columns=CLAIM_MENTION
    )
    [output_pdf] = update_claims_state(5000, 0, [input_pdf], state)
    assert output_pdf.values.tolist() == [["live", 9000, 2]]
    state.update.assert_called_once_with((["live", "new"], [9000, 9500], [2, 3]))
    state.setTimeoutTimestamp.assert_called_once_with(15)


def test_hot_key_is_deduplicated_within_batch():
    skewed_batch = pa.record_batch(
        {"key_digest": ["flood"] * 999 + ["other"], "at": range(1000)}
    )
    [deduplicated] = latest_per_key([skewed_batch])
    assert deduplicated.to_pydict() == {
        "key_digest": ["flood", "other"],
        "at": [998, 999],
    }


@pytest.mark.parametrize(("day", "opened"), [(19, [17, 18, 19]), (3, [1, 2, 3])])
def test_payout_matching_prunes_partitions_by_confirmation_date(
    spark, store_of, tmp_path, day, opened
):
    store = store_of()
    record_feed = FileFeed(spark, tmp_path, TOPIC_RECORDS)
    confirmation_feed = FileFeed(spark, tmp_path, tables.BANK_CONFIRMATIONS)
    fields = {"currency": "INR", "total_minor": 5000}
    overdue_payouts = [
        {
            "payout_id": f"out{n}",
            "batch_id": f"b{n}",
            "sent_at": at(days=n),
            "status": "OVERDUE",
        }
        for n in range(20)
    ]
    with store.commit("history") as commit:
        statuses_df = make_df(
            spark, tables.PAYOUT_STATUSES, [row | fields for row in overdue_payouts]
        )
        commit.append(tables.PAYOUT_STATUSES, statuses_df)
        commit.append(
            tables.SEEN_PAYOUTS, statuses_df.withColumnRenamed("sent_at", "created_at")
        )

    confirmation_feed.add(bank_line(1, f"b{day}", day * DAY_SECONDS + 60))
    duplicate_payout = as_json(payout_id="out0", batch_id="another", **fields)
    record_feed.add(record(1, duplicate_payout, Topic.PAYOUTS, appended_at=at(days=20)))
    with patch.object(Store, "read", autospec=True, side_effect=Store.read) as read_spy:
        stream_payout_matching(
            make_runner(store), record_feed.stream, confirmation_feed.stream
        ).awaitTermination()
    partitions_read = [
        call.args[2]
        for call in read_spy.mock_calls
        if call.args[1] is tables.PAYOUT_STATUSES
    ]
    assert set().union(*partitions_read) == {
        "WAITING",
        *[f"{at(days=n):%Y_%m_%d}" for n in opened],
    }
    actual = collect_by_key(store.read(tables.PAYOUT_STATUSES), "payout_id", "status")
    assert actual == {
        f"out{n}": "CONFIRMED" if n == day else "OVERDUE" for n in range(20)
    }
