"""Tests for the physical plan properties that let jobs scale to large tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyrail import Store
from tallyrail.jobs.relay import drain_outbox
from tallyrail.jobs.settlement import settle
from tallyrail.operators.events import screen
from tallyrail.operators.outbox import filter_pending
from tallyrail.operators.settlement import filter_captured
from tallyrail.plans.layout import MOST_PUSHED_KEYS
from tallyrail.queries.catalog import QUERIES
from tallyrail.sources.scratch import held
from tallyrail.sources.tables import OUTBOX, PAYMENTS, TOPIC_RECORDS
from tallyrail.streaming.events import stream_relay
from tests.support import (
    at,
    make_df,
    collect_by_key,
    make_store,
    outbox_row,
    payment,
    explain_plan,
    make_runner,
)


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture(scope="module")
def large_tables(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def query_plan(large_tables, data_root):
    return lambda name: explain_plan(
        QUERIES[name].run(large_tables, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("assign_idempotency_keys", 0),
        ("received_events", 0),
        ("ledger_legs", 0),
        ("pending_outbox", 0),
        ("flag_velocity", 1),
        ("trailing_velocity", 1),
        ("amount_outliers", 1),
        ("account_statements", 1),
        ("claim_keys", 1),
        ("publish_latency", 1),
        ("batch_total_audit", 1),
        ("state_log_audit", 2),
        ("stuck_payments", 3),
    ],
)
def test_query_has_no_unnecessary_shuffles(query_plan, name, shuffles):
    operators = parse_plan_operators(query_plan(name))
    assert operators.count("Exchange") == shuffles
    assert not [
        op for op in operators if re.search("Cartesian|NestedLoop|Python|Pandas", op)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(query_plan):
    plan = query_plan("captured_id_pages")
    assert "EqualTo(state,CAPTURED)" in plan
    assert "GreaterThanOrEqual(created_at" in plan
    assert "metadata" not in plan


def test_payload_is_parsed_once_per_branch_regardless_of_field_count(query_plan):
    plan = query_plan("payout_event_audit")
    assert (
        plan.count("parseJson") == plan.count("EqualTo(topic,payouts.requested)") == 2
    )


def test_python_udf_runs_only_on_rejected_payloads(spark, data_root):
    plan = explain_plan(screen(Store(spark, data_root / "sf0.001").read(TOPIC_RECORDS)))
    _, accepted_ops, rejected_ops = " ".join(parse_plan_operators(plan)).split("Scan")
    assert "Python" not in accepted_ops and re.search(
        "Generate Filter .*ArrowEvalPython", rejected_ops
    )


def test_predicate_pushdown_after_settlement_and_outbox_drain(store_of, topics):
    store = store_of(payments=[payment("p1", state="CAPTURED")], outbox=[outbox_row(1)])
    settle(store, at(days=1))
    drain_outbox(store, topics, at(days=1))
    for df, pushed_filter in (
        (filter_captured(store.read(PAYMENTS)), "EqualTo(state,CAPTURED)"),
        (filter_pending(store.read(OUTBOX)), "IsNull(published_at)"),
    ):
        # One scan reads the initial data and another reads job output, with no merge on read.
        operators = parse_plan_operators(explain_plan(df))
        scan_ops = ["Scan", "ColumnarToRow", "Filter"]
        assert operators in (scan_ops, [*scan_ops, *scan_ops, "Union"])
        assert df.isEmpty() and explain_plan(df).count(
            pushed_filter
        ) == operators.count("Scan")


@pytest.fixture
def writes(monkeypatch):
    """Return a function listing the plan operators of each Parquet write that included a column."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        recorded_writes.append(
            (writer._df.columns, parse_plan_operators(explain_plan(writer._df)))
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda column: [
        plan for columns, plan in recorded_writes if column in columns
    ]


def test_settle_and_drain_avoid_sort_merge_join_on_wide_rows(
    large_tables, topics, tmp_path, writes
):
    payments = [
        payment("due", state="CAPTURED"),
        payment("later", 4 * 3600, state="CAPTURED"),
    ]
    store = make_store(large_tables, tmp_path / "store", payments=payments)
    settle(store, at(hours=3))
    drain_outbox(store, topics, at(hours=3))
    states = collect_by_key(store.read(PAYMENTS), "payment_id", "state")
    assert states == {"due": "SETTLED", "later": "CAPTURED"}
    # Events are written when they are enqueued, published and marked as published.
    assert (len(writes("metadata")), len(writes("payload"))) == (1, 3)
    assert not any(
        "SortMergeJoin" in plan for plan in writes("metadata") + writes("payload")
    )
    files = [
        *tmp_path.glob("store/runs/**/*.parquet"),
        *Path(topics.root.path).rglob("*.parquet"),
    ]
    nonempty_footers = [
        footer for footer in map(pq.read_metadata, files) if footer.num_rows
    ]
    assert {
        footer.row_group(0).column(0).compression for footer in nonempty_footers
    } == {"ZSTD"}


def test_streaming_relay_does_not_copy_or_join_payloads(store_of, topics, writes):
    store = store_of(outbox=[outbox_row(1), outbox_row(2), outbox_row(3)])
    outbox_stream = store.stream(OUTBOX).where("outbox_id = 2")
    stream_relay(
        make_runner(store, as_of=at(5)), topics, outbox_stream
    ).awaitTermination()
    assert collect_by_key(store.read(OUTBOX), "outbox_id", "published_at") == {
        1: at(5),
        2: at(5),
        3: None,
    }
    assert collect_by_key(topics.read(), "record_id", "appended_at") == {
        1: at(5),
        2: at(5),
    }
    assert len(writes("payload")) == 2
    assert not any("Join" in op for plan in writes("payload") for op in plan)


def test_small_input_does_not_shuffle_large_table(spark, data_root, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    store = Store(session, tmp_path, Store(session, data_root / "sf0.1"))
    with store.commit("test", small_input=True) as commit:
        keys_over_pushdown_limit = [
            {"payment_id": f"{n:04}"} for n in range(MOST_PUSHED_KEYS + 1)
        ]
        keys_df = held(
            make_df(session, "payment_id string", keys_over_pushdown_limit).coalesce(1)
        )
        operators = parse_plan_operators(
            explain_plan(commit.related(PAYMENTS, keys_df))
        )
    assert "BroadcastHashJoin" in operators
    assert "SortMergeJoin" not in operators
