"""Tests that lookups scan a fraction of a large table and posting never shuffles ledger history."""

import re
from hashlib import md5
from pathlib import Path

import pytest

from tallyrail import Store
from tallyrail.jobs.layout import compact, index_payments
from tallyrail.jobs.ledger import missing_legs, post_ledger, read_legs_since_bulk_run
from tallyrail.jobs.lifecycle import apply_transitions
from tallyrail.jobs.payments import PaymentIndex
from tallyrail.operators.payments import find_payments
from tallyrail.plans.layout import MOST_PUSHED_KEYS, MOST_SOUGHT_KEYS, filter_by_keys
from tallyrail.queries.lifecycle import STREAM_STATUS_SERVICE_SQL
from tallyrail.sources.tables import (
    LEDGER_ENTRIES,
    LIVE_ANSWERS,
    PAYMENTS,
    POSTED_LEGS,
    STATE_TRANSITIONS,
    STATUS_REQUESTS,
    TRANSITION_REQUESTS,
)
from tallyrail.streaming.lifecycle import stream_status_service
from tests.odd_tables import EdgeCaseTables
from tests.support import (
    FileFeed,
    assert_same_rows,
    at,
    bytes_read,
    make_df,
    collect_by_key,
    make_store,
    payment,
    explain_plan,
    request,
    run_sql,
    make_runner,
    stopped_before_commit,
    collect_tuples,
)

# Synthetic payments, 1% of which are in a non-terminal state.
MANY_PAYMENTS_SQL = """
SELECT md5(string(id)) AS payment_id, md5('key' || id) AS idempotency_key, 'CARD' AS source,
    sha2(string(id), 256) AS external_txn_id, string(id % 100) AS account_id, id AS amount_minor,
    'INR' AS currency, if(id % 100 = 0, 'VALIDATED', 'RECONCILED') AS state,
    timestamp_seconds(id) AS created_at, timestamp_seconds(id) AS updated_at
FROM range(1000000)
"""


def digest(value):
    return md5(str(value).encode()).hexdigest()


def test_indexed_lookups_scan_small_fraction_of_large_table(spark, tmp_path):
    spark.sql(MANY_PAYMENTS_SQL).write.parquet(str(tmp_path / "payments.parquet"))
    table_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("payments.parquet/*.parquet")
    )
    store = Store(spark, tmp_path)
    index_payments(store)
    transition = request(1, digest(0), "VALIDATED>CAPTURED")
    apply_transitions(store, make_df(spark, TRANSITION_REQUESTS, [transition]))

    status_requests = [{"request_id": n, "payment_id": digest(n)} for n in range(50)]
    status_requests += [
        {"request_id": n, "idempotency_key": digest(f"key{n}")} for n in range(50, 100)
    ]
    bytes_before = bytes_read(spark)
    result_df = find_payments(
        make_df(spark, STATUS_REQUESTS, status_requests), PaymentIndex(store)
    )
    responses = collect_by_key(result_df, "request_id", "amount_minor", "state")
    assert (bytes_read(spark) - bytes_before) / table_bytes < 0.1
    assert responses == {n: (n, "RECONCILED" if n else "CAPTURED") for n in range(100)}


@pytest.mark.parametrize(
    "count", [0, 1, MOST_SOUGHT_KEYS - 5, MOST_PUSHED_KEYS - 5, MOST_PUSHED_KEYS]
)
def test_filter_by_keys_returns_matching_rows_for_any_key_count(spark, store_of, count):
    edge_case_ids = ["", "it's", "back\\slash", "${x}", "😀"]
    store = store_of()
    stored_ids = [*edge_case_ids, *map(str, range(0, 6000, 2))]
    with store.commit("test") as commit:
        commit.append(
            PAYMENTS, make_df(spark, PAYMENTS, list(map(payment, stored_ids)))
        )
    lookup_ids = [None, *edge_case_ids * min(count, 2), *map(str, range(count))]
    keys_df = make_df(
        spark,
        "payment_id string",
        [{"payment_id": payment_id} for payment_id in lookup_ids],
    )
    actual = collect_tuples(
        filter_by_keys(store.read(PAYMENTS), keys_df, ["payment_id"]), "payment_id"
    )
    assert actual == sorted(
        (payment_id,) for payment_id in set(lookup_ids) & set(stored_ids)
    )


def test_posting_does_not_shuffle_stored_ledger(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    unpaired_leg = {"entry_id": 5, "payment_id": "p1", "direction": "DEBIT"}
    store_dir = tmp_path / "it's 100%"
    store = make_store(
        session, store_dir, payments=[payment("p1")], ledger_entries=[unpaired_leg]
    )

    def append_row(table, row):
        with store.commit("test") as commit:
            commit.append(table, make_df(session, table, [row]))

    post_ledger(store)
    session.conf.set("spark.sql.shuffle.partitions", "3")
    append_row(PAYMENTS, payment("p2"))
    append_row(LEDGER_ENTRIES, {"payment_id": "p2", "direction": "CREDIT"})
    post_ledger(store)
    append_row(PAYMENTS, payment("p3"))
    with missing_legs(store, read_legs_since_bulk_run(store)) as missing_df:
        plan = explain_plan(missing_df)
        assert collect_tuples(missing_df, "payment_id") == [("p3",)] * 2
    *_, payments_plan, ledger_plan = " ".join(
        re.findall(r"(?m)^\(\d+\) (\w+)", plan)
    ).split("Scan")
    assert (
        "Bucketed: true" in plan
        and "Exchange" in payments_plan
        and "Exchange" not in ledger_plan
    )

    compact(store, [POSTED_LEGS, LEDGER_ENTRIES])
    post_ledger(store)
    legs = collect_tuples(store.read(LEDGER_ENTRIES), "payment_id", "direction")
    assert legs == [
        (f"p{n}", direction) for n in (1, 2, 3) for direction in ("CREDIT", "DEBIT")
    ]
    assert collect_tuples(store.read(POSTED_LEGS), "payment_id", "direction") == legs


class StatusServiceHarness:
    """Runs the status service on appendable file feeds of transition and status requests."""

    def __init__(self, store, feed_dir):
        self.store = store
        self.changes = FileFeed(store.spark, feed_dir, TRANSITION_REQUESTS)
        self.questions = FileFeed(store.spark, feed_dir, STATUS_REQUESTS)

    def catch_up(self):
        streams = self.changes.stream, self.questions.stream
        stream_status_service(make_runner(self.store), *streams).awaitTermination()
        return self.store.read(LIVE_ANSWERS)


def test_status_response_reflects_exactly_the_preceding_transitions(store_of, tmp_path):
    service = StatusServiceHarness(store_of(payments=[payment("p1", 1)]), tmp_path)
    service.changes.add(
        request(2, "p1", "VALIDATED>CAPTURED", 50),
        request(3, "p1", "VALIDATED>FAILED", 60),
        request(5, "p1", "CAPTURED>SETTLED", 40),
    )
    service.questions.add({"request_id": 2, "payment_id": "P1"}, {"request_id": 3})
    with stopped_before_commit("status-service"):
        service.catch_up()
    service.changes.add(request(7, "p1", "SETTLED>RECONCILED", 70))
    service.questions.add(
        *[{"request_id": n, "idempotency_key": "key-p1"} for n in (1, 4, 6, 8)]
    )
    assert collect_by_key(
        service.catch_up(), "request_id", "state", "updated_at", "changes_seen"
    ) == {
        1: ("VALIDATED", at(1), 0),
        2: ("CAPTURED", at(50), 1),
        3: (None, None, None),
        4: ("CAPTURED", at(50), 1),
        6: ("SETTLED", at(40), 2),
        8: ("RECONCILED", at(70), 3),
    }
    assert service.store.read(STATE_TRANSITIONS).count() == 3


def test_status_service_matches_reference_sql_across_micro_batches(store_of, tmp_path):
    edge_cases = EdgeCaseTables(seed=4).tables()
    service = StatusServiceHarness(store_of(**edge_cases), tmp_path)
    for is_first_batch in (True, False):
        for feed in (service.changes, service.questions):
            rows = edge_cases[feed.table.name]
            feed.add(
                *[row for row in rows if (row["request_id"] < 2**39) == is_first_batch]
            )
        responses_df = service.catch_up()
    expected = run_sql(Path(service.store.root.path), STREAM_STATUS_SERVICE_SQL)
    assert_same_rows(responses_df.toArrow(), expected)
