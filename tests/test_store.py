"""Tests for tables, commits, topics and scratch space."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, monotonically_increasing_id, raise_error

from tallyrail import Store
from tallyrail.functions.times import timestamp_literal
from tallyrail.jobs.layout import compact
from tallyrail.model import Topic
from tallyrail.sources.folders import Folder
from tallyrail.sources.kafka import from_kafka, to_kafka
from tallyrail.sources.scratch import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    held,
    shared_folder,
)
from tallyrail.sources.tables import ACCOUNT_BALANCES, ACCOUNTS, OUTBOX, PAYMENTS
from tests.support import (
    INT64_MAX,
    INT64_MIN,
    START,
    make_account,
    at,
    make_df,
    collect_by_key,
    make_store,
    outbox_row,
    payment,
    collect_tuples,
)

MESSAGES_SCHEMA = "topic string, record_key string, payload string, origin_id bigint"


def write(store, mode, table, *rows):
    with store.commit("test") as commit:
        getattr(commit, mode)(table, make_df(store.spark, table, list(rows)))


def make_messages_df(spark, *origin_ids, topic=Topic.RECEIVED):
    rows = [
        {
            "topic": topic,
            "record_key": "alpha",
            "payload": f"m{origin_id}",
            "origin_id": origin_id,
        }
        for origin_id in origin_ids
    ]
    return make_df(spark, MESSAGES_SCHEMA, rows).withColumn(
        "record_id", col("origin_id")
    )


def test_update_and_compaction_produce_plain_parquet_without_duplicates(
    spark, store_of
):
    store = store_of(payments=[payment("p1"), payment("p2")])
    write(store, "append", PAYMENTS, payment("p3", 86400))
    write(store, "update", PAYMENTS, payment("p1", 1, state="CAPTURED", amount_minor=1))
    write(
        store,
        "update",
        PAYMENTS,
        payment("p1", 2, state="SETTLED"),
        payment("p3", state="FAILED"),
    )
    expected = [
        ("p1", "SETTLED", 5000, at(2)),
        ("p2", "VALIDATED", 5000, START),
        ("p3", "FAILED", 5000, START),
    ]
    columns = ["payment_id", "state", "amount_minor", "updated_at"]
    assert collect_tuples(store.read(PAYMENTS), *columns) == expected
    assert collect_tuples(store.added(PAYMENTS), "payment_id") == [("p3",)]

    compact(store, [PAYMENTS])
    parquet_df = spark.read.parquet(
        str(max(Path(store.root.path).glob("runs/*/payments")))
    )
    assert (
        collect_tuples(store.read(PAYMENTS), *columns)
        == collect_tuples(parquet_df, *columns)
        == expected
    )
    assert collect_tuples(store.added(PAYMENTS), "payment_id") == [("p3",)]


def test_update_rewrites_only_source_partitions_without_moving_files(spark, tmp_path):
    root = tmp_path / "a store 100%"
    history = [payment(f"old{n}", state="RECONCILED") for n in range(50)]
    store = make_store(
        spark, root, payments=[*history, payment("p1"), payment("odd", state="a/b")]
    )
    write(store, "append", PAYMENTS, payment("p2"), payment("p3", state="SETTLED"))
    files_before = set(root.rglob("*.parquet"))
    write(store, "update", PAYMENTS, payment("p2", state="RECONCILED"))
    files_after = set(root.rglob("*.parquet"))
    written_ids = [
        value
        for file in files_after - files_before
        for value in pq.read_table(file)["payment_id"]
    ]
    assert files_before < files_after and sorted(map(str, written_ids)) == ["p1", "p2"]

    write(
        store,
        "update",
        PAYMENTS,
        payment("p1", state=""),
        payment("odd", state="FAILED"),
    )
    state_counts = dict(collect_tuples(store.read(PAYMENTS).groupBy("state").count()))
    assert state_counts == {"RECONCILED": 51, "SETTLED": 1, "": 1, "FAILED": 1}


def test_update_upserts_into_aggregate_table(store_of):
    store = store_of()
    for account, count in [("a", 1), ("a", 2), ("b", 1), ("c", 9)]:
        row = {"account": account, "currency": "INR", "entry_count": count}
        write(store, "update", ACCOUNT_BALANCES, row)
    counts = collect_by_key(store.read(ACCOUNT_BALANCES), "account", "entry_count")
    assert counts == {"a": 2, "b": 1, "c": 9}


def test_concurrent_reader_sees_consistent_snapshots_without_failing_writes(
    spark, store_of
):
    payment_ids = [f"p{n}" for n in range(4)]
    store = store_of(payments=list(map(payment, payment_ids)))
    reader = Store(spark, store.root.path)
    snapshot_df = store.read(PAYMENTS)
    with ThreadPoolExecutor(1) as pool:
        updates = [payment(payment_id, state="CAPTURED") for payment_id in payment_ids]
        futures = [
            pool.submit(write, store, "update", PAYMENTS, row) for row in updates
        ]
        while not futures[-1].done():
            assert (
                list(collect_by_key(reader.read(PAYMENTS), "payment_id", "state"))
                == payment_ids
            )
    assert not any(future.exception() for future in futures)
    assert collect_tuples(reader.read(PAYMENTS), "state") == [("CAPTURED",)] * 4
    assert collect_tuples(snapshot_df, "state") == [("VALIDATED",)] * 4


def test_commit_rolls_back_when_one_write_fails(spark, store_of):
    store = store_of()
    failing_df = make_df(spark, ACCOUNTS, [make_account()]).withColumn(
        "status", raise_error("on purpose")
    )
    with pytest.raises(Exception, match="on purpose"), store.commit("test") as commit:
        commit.append(PAYMENTS, make_df(spark, PAYMENTS, [payment("p1")]))
        commit.append(ACCOUNTS, failing_df)
    assert not store.has(PAYMENTS)
    assert list(Path(store.root.path).iterdir()) == []


@pytest.mark.parametrize("is_renamed", [False, True])
def test_commit_is_atomic_on_crash_before_or_after_rename(spark, store_of, is_renamed):
    store = store_of()
    original_move_to = Folder.move_to
    write(store, "append", PAYMENTS, payment("p1"))

    def failing_move_to(source, target):
        if is_renamed:
            original_move_to(source, target)
        raise OSError("stopped on purpose")

    with patch.object(Folder, "move_to", failing_move_to), pytest.raises(
        OSError, match="on purpose"
    ):
        with store.commit("test") as commit:
            commit.update(
                PAYMENTS, make_df(spark, PAYMENTS, [payment("p1", state="FAILED")])
            )
            commit.append(OUTBOX, make_df(spark, OUTBOX, [outbox_row(1)]))
            commit.append(ACCOUNTS, make_df(spark, ACCOUNTS, [make_account()]))
    reopened = Store(spark, store.root.path)
    actual = [
        collect_tuples(reopened.read(PAYMENTS), "state"),
        reopened.read(OUTBOX).count(),
    ]
    assert actual == ([[("FAILED",)], 1] if is_renamed else [[("VALIDATED",)], 0])


@pytest.mark.parametrize("highest", [41, INT64_MAX - 2])
def test_serial_ids_increase_monotonically(store_of, highest):
    store = store_of(outbox=[outbox_row(3), outbox_row(highest)])
    write(store, "append", OUTBOX, outbox_row(1))
    write(store, "append", OUTBOX)
    write(store, "append", OUTBOX, outbox_row(2))
    aggregate_by_outbox_id = collect_by_key(
        store.read(OUTBOX), "outbox_id", "aggregate_id"
    )
    assert list(aggregate_by_outbox_id.values()) == ["p3", f"p{highest}", "p1", "p2"]
    assert list(aggregate_by_outbox_id)[:2] == [3, highest]


def test_serial_id_overflow_rolls_back_commit(store_of):
    store = store_of(outbox=[outbox_row(INT64_MAX - 1)])
    with pytest.raises(OverflowError, match="outbox_id has run out"):
        write(store, "append", OUTBOX, outbox_row(1), outbox_row(2))
    assert collect_tuples(store.read(OUTBOX), "outbox_id") == [(INT64_MAX - 1,)]


def test_overlay_writes_do_not_modify_base_store(spark, store_of, tmp_path):
    base = store_of(payments=[payment("p1")])
    write(base, "update", PAYMENTS, payment("p1", state="CAPTURED"))
    store = Store(spark, tmp_path / "on top", base)
    write(store, "update", PAYMENTS, payment("p1", state="SETTLED"))
    assert collect_tuples(store.read(PAYMENTS), "state") == [("SETTLED",)]
    assert collect_tuples(base.read(PAYMENTS), "state") == [("CAPTURED",)]


def test_opening_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.existing(spark, tmp_path / "mistyped")


def test_scratch_space_uses_configured_directory_and_cleans_up(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    with ScratchSpace(session):
        assert all(
            str(tmp_path) in path for path in held(session.range(3)).inputFiles()
        )
    assert not list(tmp_path.glob("tallyrail-*"))


def test_cluster_requires_shared_checkpoint_directory():
    session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(session)


@pytest.mark.parametrize("origin_ids", [(9, 2, 5), (INT64_MAX, INT64_MIN, 5)])
def test_topic_records_are_ordered_by_id(spark, topics, origin_ids):
    topics.publish(make_messages_df(spark, *origin_ids), timestamp_literal(START))
    records = collect_tuples(topics.read(Topic.RECEIVED), "record_id", "payload")
    assert [payload for _, payload in records] == [f"m{n}" for n in sorted(origin_ids)]


def test_publish_retry_skips_already_sent_messages(spark, topics):
    topics.publish(make_messages_df(spark, 1, 2), timestamp_literal(START))
    topics.publish(
        make_messages_df(spark, 1, 2, 3), timestamp_literal(START), skip_sent=True
    )
    assert collect_tuples(topics.read(), "origin_id") == [(1,), (2,), (3,)]


def test_topic_name_cannot_cause_path_traversal(spark, topics):
    messages_df = make_messages_df(spark, 1, topic="../up").union(
        make_messages_df(spark, 2, topic="")
    )
    topics.publish(messages_df, timestamp_literal(START))
    assert collect_tuples(topics.read(), "topic") == [("",), ("../up",)]
    assert all(
        path.name.startswith("topic=") for path in Path(topics.root.path).iterdir()
    )


def test_messages_round_trip_through_kafka_format(spark):
    kafka_df = to_kafka(
        make_messages_df(spark, 7, 3).withColumn("addressee", lit("ledger-consumer"))
    )
    broker_columns = {
        "offset": monotonically_increasing_id(),
        "partition": lit(4),
        "timestamp": timestamp_literal(START),
    }
    records_df = from_kafka(kafka_df.withColumns(broker_columns))
    actual = collect_tuples(
        records_df, "record_id", "record_key", "payload", "origin_id", "addressee"
    )
    assert [row[1:] for row in actual] == [
        ("alpha", f"m{n}", n, "ledger-consumer") for n in (3, 7)
    ]
