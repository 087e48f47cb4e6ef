"""Tests for topic file layout, bounded micro-batches, partitioning and dead-letter redrive."""

import time
from datetime import timedelta
from itertools import groupby
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyrail import Store, Topics
from tallyrail.functions.partitions import murmur2
from tallyrail.functions.times import MINUTE, timestamp_literal
from tallyrail.jobs.consumers import notification_consumer, run_consumers
from tallyrail.jobs.redrive import redrive_dead_letters, redrive_report
from tallyrail.model import ConsumerGroup, Topic
from tallyrail.operators.dead_letters import ReplayFilter
from tallyrail.operators.settlement import Schedule
from tallyrail.plans import layout
from tallyrail.sources import tables
from tallyrail.sources.tables import (
    DISORDERED_RECORDS,
    PARTITIONED_RECORDS,
    TOPIC_RECORDS,
)
from tallyrail.streaming.events import stream_consumer
from tallyrail.streaming.partitions import read_partition, stream_partition_topics
from tallyrail.streaming.runner import await_all
from tallyrail.streaming.settlement import stream_clock_payouts
from tests.support import (
    START,
    FileFeed,
    at,
    snapshot_store,
    make_event,
    make_df,
    collect_by_key,
    make_dead_letter,
    payment,
    record,
    make_runner,
    stopped_before_commit,
    collect_tuples,
)


def read_parquet_rows(files):
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


@pytest.fixture
def spread_topics(spark, tmp_path, monkeypatch):
    """Return a Topics instance that splits even small writes across three files."""
    monkeypatch.setattr(layout, "_ONE_TASK_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return Topics(session, tmp_path / "topics")


def publish_shuffled(topics, count):
    """Publish two events per payment in random order, with half of all events on one account."""
    accounts = ["busy", "busy", "alpha", "omega"]
    rows = [
        record(n, make_event(f"p{n % (count // 2)}"), record_key=accounts[n % 4])
        for n in range(count)
    ]
    Random(1).shuffle(rows)
    topics.publish(
        make_df(topics.spark, TOPIC_RECORDS, rows).repartition(3),
        timestamp_literal(START),
    )


def test_topic_files_are_clustered_by_account_and_sorted(spread_topics):
    publish_shuffled(spread_topics, 80)
    files = sorted(Path(spread_topics.root.path).rglob("*.parquet"))
    mtimes = [file.stat().st_mtime_ns for file in files]
    assert len(files) == 3 and mtimes == sorted(set(mtimes))
    key_groups = [
        list(rows)
        for _, rows in groupby(read_parquet_rows(files), lambda row: row["record_key"])
    ]
    assert len(key_groups) == 3
    for rows in key_groups:
        assert rows == sorted(rows, key=lambda row: row["record_id"])
        assert len({row["partition_no"] for row in rows}) == 1
    assert len({rows[0]["partition_no"] for rows in key_groups}) > 1


def test_dead_letters_are_written_in_source_record_order(spark, store_of, topics):
    store = store_of()
    consumers = [notification_consumer()]
    for record_ids in ([9, 2, 5, 7], [30, 20]):
        # Synthetic payloads that cannot be decoded.
        malformed_df = make_df(
            spark, TOPIC_RECORDS, [record(n, f"broken {n}") for n in record_ids]
        )
        run_consumers(
            store, malformed_df, consumers, Topics(spark, topics.root.path), START
        )
    rows = read_parquet_rows(sorted(Path(topics.root.path).rglob("*.parquet")))
    assert [row["origin_id"] for row in rows] == [2, 5, 7, 9, 20, 30]
    assert [row["record_id"] for row in rows] == sorted(
        {row["record_id"] for row in rows}
    )


def test_backlog_runs_in_bounded_micro_batches_with_same_result(
    spread_topics, tmp_path
):
    publish_shuffled(spread_topics, 80)
    store = Store(spread_topics.spark, tmp_path / "store")
    backlog_df = spread_topics.stream(Topic.RECEIVED, step_bytes=1)
    stream = stream_consumer(
        make_runner(store), backlog_df, notification_consumer(), spread_topics
    )
    stream.awaitTermination()
    assert store.last_run() == 3 and not store.has(DISORDERED_RECORDS)
    notifications = collect_by_key(
        store.read(tables.NOTIFICATIONS), "payment_id", "record_id"
    )
    assert notifications == {f"p{n}": n for n in range(40)}


def test_consumer_reports_out_of_order_records(spark, store_of, topics, caplog):
    store = store_of()
    consumers = [notification_consumer()]
    second_batch = [
        record(1, make_event("same account")),
        record(2, make_event("p9"), record_key=None),
        record(3, make_event("unrelated"), record_key="omega"),
        record(10, make_event("in order")),
    ]
    for rows in ([record(9, make_event("p9"))], second_batch):
        run_consumers(
            store, make_df(spark, TOPIC_RECORDS, rows), consumers, topics, START
        )
    assert collect_by_key(
        store.read(DISORDERED_RECORDS), "record_id", "after_record_id"
    ) == {1: 9, 2: 9}
    assert "2 records came out of order" in caplog.text


def test_murmur2_matches_kafka_reference_values(spark):
    expected = {
        "21": -973932308,
        "foobar": -790332482,
        "a-little-bit-long-string": -985981536,
        "a-little-bit-longer-string": -1486304829,
        "abc": 479470107,
        "": 275646681,
        None: 275646681,
    }
    keys_df = make_df(spark, "key string", [{"key": key} for key in expected])
    actual = collect_by_key(keys_df.withColumn("hash", murmur2("key")), "key", "hash")
    assert actual == {key: value % 2**32 for key, value in expected.items()}


def test_partitions_persist_and_offsets_resume_after_failure(spark, store_of, tmp_path):
    store = store_of()
    feed = FileFeed(spark, tmp_path, TOPIC_RECORDS)
    original_publish = Store._publish

    def run_partitioning():
        partition_counts = {Topic.RECEIVED: 2}
        stream_partition_topics(
            make_runner(store), feed.stream, partition_counts, 4
        ).awaitTermination()

    def fail_after_first_commit(store, staged):
        if store.last_run():
            raise OSError("stopped on purpose")
        original_publish(store, staged)

    # With two partitions, "21" hashes to partition 0 and "abc" to partition 1.
    backlog = [
        record(10 * n, None, record_key="abc" if n % 3 else "21") for n in range(10)
    ]
    feed.add(*reversed(backlog), backlog[4])
    with patch.object(Store, "_publish", fail_after_first_commit):
        with pytest.raises(Exception, match="on purpose"):
            run_partitioning()
    assert collect_tuples(store.read(PARTITIONED_RECORDS), "record_id") == [
        (0,),
        (10,),
        (20,),
        (30,),
    ]

    feed.add(
        backlog[1],
        record(55, None, record_key="21"),
        record(100, None, record_key="21"),
    )
    run_partitioning()
    files = sorted(
        Path(store.root.path).glob("runs/*/partitioned_records/*-0/*.parquet")
    )
    stored = [
        (row["record_offset"], row["record_id"]) for row in read_parquet_rows(files)
    ]
    assert stored == list(enumerate([0, 30, 60, 90, 55, 100]))
    assert collect_by_key(
        store.read(DISORDERED_RECORDS), "record_id", "after_record_id"
    ) == {55: 90}

    resumed_df = read_partition(store, Topic.RECEIVED, 1, from_offset=4)
    assert collect_by_key(resumed_df, "record_offset", "record_id") == {4: 70, 5: 80}
    assert all(
        Path(file).parent.name.endswith("-1") for file in resumed_df.inputFiles()
    )


def test_redrive_recovers_valid_records_exactly_once_across_failures(
    spark, store_of, topics
):
    unpaired_debit = {"entry_id": 7, "payment_id": "p1", "direction": "DEBIT"}
    store = store_of(
        payments=[payment("p1"), payment("p2")], ledger_entries=[unpaired_debit]
    )
    dead_letters = [
        make_dead_letter(1, make_event("p1", amount_minor=0)),
        make_dead_letter(2, make_event("p1"), original_key="omega"),
        make_dead_letter(3, make_event("p1", amount_minor=9)),
        make_dead_letter(4, make_event("unbooked")),
        make_dead_letter(5, make_event("p2"), consumer_group=ConsumerGroup.FRAUD),
        make_dead_letter(
            6, make_event("p2")[:30], consumer_group=ConsumerGroup.NOTIFICATION
        ),
        make_dead_letter(7, make_event("p2"), consumer_group="retired-consumer"),
        make_dead_letter(8, make_event("p2"), error="not chosen"),
    ]
    records_df = make_df(spark, TOPIC_RECORDS, dead_letters)

    def redrive():
        redrive_dead_letters(
            store, records_df, topics, at(60), ReplayFilter(error="decode")
        )

    for job in ("replay", "redrive"):
        with stopped_before_commit(job):
            redrive()
    redrive()
    assert collect_by_key(
        redrive_report(store), "record_id", "outcome", "legs_added", "state_after"
    ) == {
        1: ("AMOUNT_NOT_POSITIVE", 0, "CAPTURED"),
        2: ("HANDLED", 1, "CAPTURED"),
        3: ("REPEAT", 0, "CAPTURED"),
        4: ("NOT_FOUND", 2, None),
        5: ("HANDLED", 0, "VALIDATED"),
        6: ("UNPARSEABLE", 0, None),
        7: ("UNROUTABLE", 0, None),
    }
    assert collect_tuples(store.read(tables.FRAUD_SCORES), "payment_id") == [("p2",)]
    before = snapshot_store(store)
    redrive()
    assert snapshot_store(store) == before
    counts_by_topic = dict(collect_tuples(topics.read().groupBy("topic").count()))
    assert counts_by_topic == {Topic.RECEIVED: 6, Topic.DEAD_LETTERS: 3}


def make_captured_payment(payment_id, seconds, **overrides):
    return payment(payment_id, seconds, state="CAPTURED", **overrides)


def test_clock_triggers_payout_of_last_window_when_stream_is_idle(
    spark, store_of, topics, tmp_path
):
    store = store_of(payments=[make_captured_payment("p1", 10)])
    feed = FileFeed(spark, tmp_path, tables.CAPTURES)
    feed.add(make_captured_payment("p1", 10))
    now = [at(3899)]
    runner = make_runner(store, every=timedelta(milliseconds=500))
    streams = stream_clock_payouts(runner, topics, feed.stream, clock=lambda: now[0])

    def wait_until(condition):
        deadline = time.monotonic() + 240
        while not condition():
            assert (
                all(stream.isActive for stream in streams)
                and time.monotonic() < deadline
            )
            time.sleep(0.5)

    try:
        wait_until(lambda: len(streams[0].recentProgress) > 2)
        assert store.last_run() == 1 and store.read(tables.SETTLEMENT_BATCHES).isEmpty()
        now[0] = at(3900)
        wait_until(lambda: topics.read().count() == 2)
    finally:
        for stream in streams:
            stream.stop()
    assert collect_tuples(topics.read(), "topic") == [
        (Topic.SETTLED,),
        (Topic.PAYOUTS,),
    ]
    assert collect_tuples(store.read(tables.PAYMENTS), "state") == [("SETTLED",)]


def test_each_window_closes_at_its_scheduled_tick_after_restart(
    spark, store_of, topics, tmp_path
):
    downtime_captures = [
        make_captured_payment("before the tick", 20, updated_at=at(4199)),
        make_captured_payment("on the tick", 30, updated_at=at(4200)),
        make_captured_payment("next hour", 3600),
    ]
    store = store_of(payments=[make_captured_payment("p1", 10), *downtime_captures])
    feed = FileFeed(spark, tmp_path, tables.CAPTURES)

    def run_payouts(now):
        runner = make_runner(store)
        schedule = Schedule(tick=10 * MINUTE)
        await_all(
            stream_clock_payouts(runner, topics, feed.stream, schedule, lambda: now)
        )

    feed.add(make_captured_payment("p1", 10))
    with stopped_before_commit():
        run_payouts(at(60))
    feed.add(*downtime_captures)
    run_payouts(at(days=1))
    run_payouts(at(days=2))
    batches_df = store.read(tables.SETTLEMENT_BATCHES)
    batches_by_window = collect_by_key(
        batches_df, "window_start", "txn_count", "created_at"
    )
    assert batches_by_window == {START: (2, at(4200)), at(3600): (1, at(7800))}
    assert collect_tuples(store.read(tables.LATE_CAPTURES), "payment_id") == [
        ("on the tick",)
    ]
    assert topics.read().filter(col("topic") == Topic.PAYOUTS).count() == 2
