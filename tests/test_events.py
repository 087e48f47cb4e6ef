"""Tests for the outbox relay, consumers, dead letters and retention."""

import json
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyrail.jobs import consumers, relay
from tallyrail.jobs.topics import (
    expire_records,
    import_dead_letters,
    replay_dead_letters,
    validate_events,
)
from tallyrail.model import Topic
from tallyrail.operators import dead_letters, events
from tallyrail.operators.dead_letters import ReplayFilter
from tallyrail.operators.delivery import RetryPolicy, connection_sink
from tallyrail.sources import tables
from tallyrail.sources.tables import LEDGER_ENTRIES, OUTBOX, PAYMENTS, TOPIC_RECORDS
from tests.support import (
    START,
    at,
    snapshot_store,
    make_event,
    make_df,
    collect_by_key,
    make_dead_letter,
    outbox_row,
    payment,
    record,
    stopped_before_commit,
    collect_tuples,
)


def test_relay_respects_batch_limit(store_of, topics):
    store = store_of(
        outbox=[outbox_row(0, published_at=START), *map(outbox_row, (3, 1, 2))]
    )
    relay.drain_outbox(store, topics, at(5), at_most=2)
    assert collect_by_key(store.read(OUTBOX), "outbox_id", "published_at") == {
        0: START,
        1: at(5),
        2: at(5),
        3: None,
    }
    published = collect_tuples(topics.read(Topic.RECEIVED), "record_key", "payload")
    assert published == [("alpha", make_event("p1")), ("alpha", make_event("p2"))]


def test_relay_publishes_exactly_once_after_failure(store_of, topics):
    store = store_of(outbox=[outbox_row(1), outbox_row(2, topic=Topic.SETTLED)])
    with pytest.raises(OSError):
        relay.drain_outbox(store, Mock(publish=Mock(side_effect=OSError)), START)
    with stopped_before_commit():
        relay.drain_outbox(store, topics, START)
    assert collect_tuples(store.read(OUTBOX), "published_at") == [(None,), (None,)]

    relay.drain_outbox(store, topics, at(1))
    relay.drain_outbox(store, topics, at(2))
    assert collect_tuples(store.read(OUTBOX), "published_at") == [(at(1),), (at(1),)]
    assert collect_by_key(topics.read(), "origin_id", "topic") == {
        1: Topic.RECEIVED,
        2: Topic.SETTLED,
    }


def test_backfill_enqueues_missing_events_once(store_of):
    metadata = {"note": 'a "quoted"\nline \N{SNOWMAN}'}
    payments = [
        payment("p1"),
        payment("p2", 0.000001, metadata=metadata),
        payment("p3", 1, external_txn_id="", metadata={}),
    ]
    store = store_of(
        payments=payments, outbox=[outbox_row(1), outbox_row(2, topic=Topic.SETTLED)]
    )
    for _ in range(2):
        relay.backfill_received_events(store)
    full_event, minimal_event = (
        json.loads(payload)
        for _, payload in collect_tuples(store.added(OUTBOX), "outbox_id", "payload")
    )
    assert list(full_event) == list(events.RECEIVED_FIELDS)
    assert (full_event["metadata"], full_event["created_at"]) == (
        metadata,
        "2025-02-10T09:00:00.000001Z",
    )
    assert set(full_event) - set(minimal_event) == {"external_txn_id", "metadata"}


def test_ledger_consumer_posts_both_legs_once_and_captures_payment(store_of, topics):
    records = [record(1, make_event("p1")), record(2, make_event("p1", amount_minor=9))]
    store = store_of(payments=[payment("p1")], topic_records=records + records)
    active_consumers = [consumers.ledger_consumer()]
    consumers.run_consumers(
        store, store.read(TOPIC_RECORDS), active_consumers, topics, START
    )
    assert collect_tuples(
        store.read(LEDGER_ENTRIES), "direction", "account", "amount_minor"
    ) == [
        ("CREDIT", "clearing_account", 5000),
        ("DEBIT", "alpha", 5000),
    ]
    assert collect_tuples(store.read(PAYMENTS), "state") == [("CAPTURED",)]
    transitions = collect_tuples(
        store.read(tables.STATE_TRANSITIONS), "from_state", "to_state"
    )
    assert transitions == [("VALIDATED", "CAPTURED")]

    snapshot = snapshot_store(store)
    consumers.run_consumers(
        store, store.read(TOPIC_RECORDS), active_consumers, topics, at(9)
    )
    assert snapshot_store(store) == snapshot


def test_failed_records_are_dead_lettered_once_across_restarts(store_of, topics):
    # The first payload is intentionally malformed.
    payloads = [
        '{"cut": "off\n',
        make_event("p1", amount_minor=0),
        make_event("unknown"),
        make_event("p1"),
    ]
    records = [record(record_id, payload) for record_id, payload in enumerate(payloads)]
    store = store_of(payments=[payment("p1")], topic_records=records)
    active_consumers = [consumers.ledger_consumer(), consumers.notification_consumer()]
    with stopped_before_commit():
        consumers.run_consumers(
            store, store.read(TOPIC_RECORDS), active_consumers, topics, START
        )
    consumers.run_consumers(
        store, store.read(TOPIC_RECORDS), active_consumers, topics, START
    )

    dlq_df = dead_letters.parse_dead_letters(topics.read(Topic.DEAD_LETTERS))
    assert collect_tuples(
        dlq_df, "consumer_group", "error", "attempts", "original_payload"
    ) == [
        ("ledger-consumer", "AMOUNT_NOT_POSITIVE", 3, payloads[1]),
        ("ledger-consumer", "NOT_FOUND", 3, payloads[2]),
        ("ledger-consumer", "UNPARSEABLE", 1, payloads[0]),
        ("notification-consumer", "UNPARSEABLE", 1, payloads[0]),
    ]


def test_rerun_with_more_consumers_adds_their_dead_letters(store_of, topics):
    # The payload is intentionally malformed.
    store = store_of(topic_records=[record(1, "{")])
    all_consumers = consumers.standard_consumers()
    with stopped_before_commit():
        consumers.run_consumers(
            store, store.read(TOPIC_RECORDS), all_consumers[2:], topics, START
        )
    consumers.run_consumers(
        store, store.read(TOPIC_RECORDS), all_consumers, topics, at(1)
    )
    dlq_df = dead_letters.parse_dead_letters(topics.read(Topic.DEAD_LETTERS))
    assert collect_by_key(dlq_df, "consumer_group", "origin_id") == {
        consumer.group: 1 for consumer in all_consumers
    }


def test_external_write_is_attempted_up_to_three_times(
    spark, store_of, topics, tmp_path
):
    sink_dir = tmp_path / "outside"
    connection_log = tmp_path / "connections"
    sink_dir.mkdir()
    connection_log.touch()

    @contextmanager
    def connect():
        # Fake external store: the first connection times out, then writes fail based on payment id.
        connection_log.write_text(connection_log.read_text() + "+")
        if (attempt := len(connection_log.read_text())) == 1:
            raise TimeoutError("no answer")
        errors = {"invalid": "refused", "always": "busy"}
        if attempt < 3:
            errors["twice"] = "busy"

        def write(batch):
            payment_ids = dict(
                zip(batch["record_id"].to_pylist(), batch["payment_id"].to_pylist())
            )
            for payment_id in set(payment_ids.values()) - set(errors):
                (sink_dir / payment_id).touch(exist_ok=False)
            return {
                record_id: errors[payment_id]
                for record_id, payment_id in payment_ids.items()
                if payment_id in errors
            }

        yield write

    scenarios = ["once", "twice", "always", "invalid"]
    records = [record(n, make_event(scenario)) for n, scenario in enumerate(scenarios)]
    store = store_of(topic_records=records * 2)
    sink = connection_sink(connect)
    policy = RetryPolicy(first_wait=timedelta(milliseconds=1), permanent="refused")
    forwarder = consumers.forwarding_consumer(
        "outside", lambda df, attempt: sink(df.coalesce(1), attempt), policy
    )
    consumers.run_consumers(
        store, store.read(TOPIC_RECORDS), [forwarder], topics, START
    )

    assert collect_by_key(
        store.read(tables.receipts("outside")), "payment_id", "attempts", "error"
    ) == {
        "once": (2, None),
        "twice": (3, None),
        "always": (3, "busy"),
        "invalid": (2, "refused"),
    }
    assert sorted(path.name for path in sink_dir.iterdir()) == ["once", "twice"]
    dlq_df = dead_letters.parse_dead_letters(topics.read(Topic.DEAD_LETTERS))
    assert collect_tuples(dlq_df, "original_payload") == [
        (make_event("always"),),
        (make_event("invalid"),),
    ]


def test_dead_letter_import_is_byte_exact_idempotent_and_replayable(store_of, topics):
    embedded = '{ "error" : "inner", "n":1.50,\n"s":"\\u00e9}" }'

    def make_envelope(original_payload):
        fields = (
            '"consumer_group":"g","original_topic":"payments.received","attempts":"3"'
        )
        return f'{{"original_payload": {original_payload} ,{fields}}}'

    envelopes = [
        make_envelope(payload)
        for payload in (embedded, "[1, {}]", '"quoted"', "7", "{")
    ]
    store = store_of(
        topic_records=[
            record(*item, Topic.DEAD_LETTERS) for item in enumerate(envelopes)
        ]
    )
    for _ in range(2):
        import_dead_letters(store, store.read(TOPIC_RECORDS), topics)
    imported_df = store.read(tables.IMPORTED_LETTERS)
    assert collect_by_key(
        imported_df, "record_id", "form", "consumer_group", "original_payload"
    ) == {
        0: ("EMBEDDED", "g", embedded),
        1: ("EMBEDDED", "g", "[1, {}]"),
        2: ("TEXT", "g", "quoted"),
        3: ("UNREADABLE", None, None),
        4: ("UNREADABLE", None, None),
    }
    assert set(collect_tuples(imported_df, "error", "attempts")) == {(None, None)}
    assert collect_tuples(store.read(tables.UNREADABLE_RECORDS), "payload") == [
        (envelopes[3],),
        (envelopes[4],),
    ]

    replay_dead_letters(store, topics.read(Topic.DEAD_LETTERS), topics, START)
    replayed = collect_tuples(topics.read(Topic.RECEIVED), "origin_id", "payload")
    assert replayed == [(0, embedded), (1, "[1, {}]"), (2, "quoted")]


def test_validation_quarantines_invalid_records_unchanged(store_of):
    records = [
        record(1, make_event("p1")),
        record(2, " {} "),
        record(2, " {} "),
        record(3, None),
    ]
    store = store_of(topic_records=records)
    for _ in range(2):
        validate_events(store, store.read(TOPIC_RECORDS))
    assert collect_tuples(
        store.read(tables.UNREADABLE_RECORDS), "record_id", "payload", "reason"
    ) == [
        (2, " {} ", "MALFORMED"),
        (3, None, "UNPARSEABLE"),
    ]


def test_replay_delivers_repaired_event_once_to_original_consumer_only(
    store_of, topics
):
    invalid_payload = make_event("p1", amount_minor=0)
    records = [
        make_dead_letter(1, invalid_payload),
        make_dead_letter(2, invalid_payload),
        record(3, "{", Topic.DEAD_LETTERS),
    ]
    store = store_of(
        payments=[payment("p1")], outbox=[outbox_row(1)], topic_records=records
    )
    for _ in range(2):
        replay_dead_letters(store, store.read(TOPIC_RECORDS), topics, START)
    assert collect_tuples(topics.read(), "topic", "record_key", "payload") == [
        (Topic.RECEIVED, "alpha", make_event("p1"))
    ]
    assert collect_tuples(store.read(tables.UNREADABLE_RECORDS), "record_id") == [(3,)]

    active_consumers = [consumers.ledger_consumer(), consumers.notification_consumer()]
    consumers.run_consumers(
        store, topics.read(Topic.RECEIVED), active_consumers, topics, START
    )
    assert store.read(LEDGER_ENTRIES).count() == 2
    assert store.read(tables.NOTIFICATIONS).isEmpty()


def test_replay_filters_dead_letters_and_applies_approved_fixes(
    spark, store_of, topics
):
    records = [
        make_dead_letter(1, "chosen"),
        make_dead_letter(2, "other consumer", consumer_group="fraud-consumer"),
        make_dead_letter(3, "other error", error="timed out"),
        make_dead_letter(4, "too early", failed_at=at(-1)),
        make_dead_letter(5, "too late", failed_at=at(60)),
    ]
    store = store_of(topic_records=records)
    approved_fixes = [
        {
            "record_key": key,
            "original_payload": "chosen",
            "proposed_payload": make_event(payment_id),
        }
        for key, payment_id in [("alpha", "p1"), ("another account", "p0")]
    ]
    schema = "record_key string, original_payload string, proposed_payload string"
    fixes_df = make_df(spark, schema, approved_fixes)
    replay_filter = ReplayFilter("ledger-consumer", "decode$", START, at(60))
    replay_dead_letters(
        store, store.read(TOPIC_RECORDS), topics, START, replay_filter, fixes_df
    )
    assert collect_tuples(topics.read(), "origin_id", "payload") == [
        (1, make_event("p1"))
    ]


def test_repair_proposals_use_highest_priority_method(either_spark):
    ids = ["aaaaaaaa-1111", "bbbbbbbb-1111", "bbbbbbbb-2222"]
    # The payloads are intentionally malformed.
    cases = {
        make_event(ids[0])[:-30]: ("PAYMENT_ID", ids[0], ""),
        make_event(ids[0], amount_minor=50.5, currency="USD"): (
            "PAYMENT_ID",
            ids[0],
            "amount_minor,currency",
        ),
        make_event("", idempotency_key=f"key-{ids[1]}"): (
            "IDEMPOTENCY_KEY",
            ids[1],
            "",
        ),
        make_event("other", idempotency_key=f"key-{ids[1]}")[:-9]: (
            "IDEMPOTENCY_KEY",
            ids[1],
            "payment_id",
        ),
        '{"payment_id":"aaaaaaaa-1': ("ID_PREFIX", ids[0], ""),
        '{"payment_id":"aaaaaaaa-9': ("NONE", None, ""),
        '{"payment_id":"aa': ("ID_PREFIX", ids[0], ""),
        '{"payment_id":"bbbbbbbb-2': ("ID_PREFIX", ids[2], ""),
        '{"payment_id":"bbbbbbbb': ("NONE", None, ""),
        make_event("unbooked").replace('"', "'"): ("SYNTAX", "unbooked", ""),
        f"[{make_event('unbooked', amount_minor='12')}] end": (
            "SYNTAX",
            "unbooked",
            "",
        ),
        "": ("NONE", None, ""),
    }
    dlq_records = [
        make_dead_letter(record_id, payload)
        for record_id, payload in enumerate([*cases, make_event(ids[0])])
    ]
    proposals_df = dead_letters.propose_repairs(
        make_df(either_spark, TOPIC_RECORDS, dlq_records),
        make_df(either_spark, PAYMENTS, [payment(payment_id) for payment_id in ids]),
    )
    actual = collect_by_key(
        proposals_df,
        "original_payload",
        "method",
        "payment_id",
        "conflicts",
        "proposed_payload",
    )
    assert {payload: row[:3] for payload, row in actual.items()} == cases

    repairs = [row for row in actual.values() if row[0] != "NONE"]
    replayed_df = make_df(
        either_spark, TOPIC_RECORDS, [record(1, row[3]) for row in repairs]
    )
    assert collect_tuples(events.screen(replayed_df), "payment_id") == sorted(
        (row[1],) for row in repairs
    )


def test_retention_deduplicates_records_and_partitions_by_topic(spark, tmp_path):
    unexpired = [
        record(1, "x", appended_at=at(days=-7)),
        record(2, "y", Topic.PAYOUTS, appended_at=at(days=-99)),
    ]
    expired = record(3, "z", appended_at=at(-0.000001, days=-7))
    records_df = make_df(spark, TOPIC_RECORDS, [*unexpired, *unexpired, expired])
    for _ in range(2):
        retained = expire_records(records_df, str(tmp_path), START)
    assert collect_tuples(retained.read()) == collect_tuples(
        make_df(spark, TOPIC_RECORDS, unexpired)
    )
    partition_dirs = sorted(path.name for path in Path(retained.root.path).iterdir())
    assert partition_dirs == ["topic=payments.received", "topic=payouts.requested"]
