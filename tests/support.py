"""Helpers for building test tables and comparing results. All test data is synthetic."""

import json
import time
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrail import Store
from tallyrail.functions.times import utc
from tallyrail.model import Topic
from tallyrail.sources.feeds import stream_feed
from tallyrail.sources.tables import ALL_TABLES, Table
from tallyrail.streaming.runner import StreamRunner

START = utc("2025-02-10 09:00")
INT64_MAX = 2**63 - 1
INT64_MIN = -(2**63)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def submission(seq: int, seconds: float = 0, **changes) -> dict:
    return {
        "seq": seq,
        "submitted_at": at(seconds),
        "idempotency_key": f"key-{seq}",
        "source": "CARD",
        "external_txn_id": f"ext-{seq}",
        "account_id": "alpha",
        "amount_minor": 2500,
        "currency": "USD",
        "schema_version": 1,
        "metadata": {"card_number": "token-1"},
    } | changes


def make_account(account_id: str = "alpha", status: str | None = "active") -> dict:
    return {"account_id": account_id, "status": status}


def payment(payment_id: str, seconds: float = 0, **changes) -> dict:
    return {
        "payment_id": payment_id,
        "idempotency_key": f"key-{payment_id}",
        "source": "CARD",
        "external_txn_id": f"ext-{payment_id}",
        "account_id": "alpha",
        "amount_minor": 5000,
        "currency": "INR",
        "state": "VALIDATED",
        "schema_version": 1,
        "created_at": at(seconds),
        "updated_at": at(seconds),
    } | changes


def batch(batch_id: str, start: float = 0, end: float = 3600, **changes) -> dict:
    return {
        "batch_id": batch_id,
        "account_id": "alpha",
        "currency": "INR",
        "window_start": at(start),
        "window_end": at(end),
        "total_minor": 5000,
        "txn_count": 1,
        "status": "PENDING",
        "created_at": at(end),
    } | changes


def bank_line(
    confirmation_id: int, batch_id: str | None, seconds: float = 0, **changes
) -> dict:
    return {
        "confirmation_id": confirmation_id,
        "batch_id": batch_id,
        "account_id": "alpha",
        "currency": "INR",
        "amount_minor": 5000,
        "confirmed_at": at(seconds),
    } | changes


def outbox_row(outbox_id: int, **changes) -> dict:
    return {
        "outbox_id": outbox_id,
        "aggregate_id": f"p{outbox_id}",
        "topic": Topic.RECEIVED,
        "partition_key": "alpha",
        "payload": make_event(f"p{outbox_id}"),
        "created_at": START,
    } | changes


def request(
    request_id: int, payment_id: str | None, transition: str, seconds: float = 0
) -> dict:
    from_state, to_state = transition.split(">")
    return {
        "request_id": request_id,
        "payment_id": payment_id,
        "from_state": from_state,
        "to_state": to_state,
        "requested_at": at(seconds),
    }


def as_json(**fields) -> str:
    return json.dumps(fields, default=datetime.isoformat)


def make_event(payment_id: str, seconds: float = 0, **changes) -> str:
    return as_json(**payment(payment_id, seconds, **changes))


def record(
    record_id: int, payload: str | None, topic: str = Topic.RECEIVED, **changes
) -> dict:
    return {
        "record_id": record_id,
        "topic": topic,
        "partition_no": 0,
        "record_key": "alpha",
        "payload": payload,
        "appended_at": START,
    } | changes


def make_dead_letter(record_id: int, original_payload: str | None, **changes) -> dict:
    envelope = {
        "original_topic": Topic.RECEIVED,
        "original_key": "alpha",
        "original_payload": original_payload,
        "error": "cannot decode",
        "attempts": 1,
        "failed_at": START,
        "consumer_group": "ledger-consumer",
    }
    return record(record_id, as_json(**envelope | changes), Topic.DEAD_LETTERS)


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_df(spark: SparkSession, table: Table | str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows, using a table's schema or a DDL string."""
    ddl = table if isinstance(table, str) else table.schema
    return spark.createDataFrame(pa.Table.from_pylist(rows, _arrow_schema(ddl)), ddl)


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _arrow_schema(table.schema)), path)


def make_store(spark: SparkSession, store_dir: Path, **tables: list[dict]) -> Store:
    store_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_rows(store_dir / f"{name}.parquet", ALL_TABLES[name], rows)
    return Store(spark, store_dir)


class FileFeed:
    """A streaming file source for tests. Added files have increasing modification times."""

    def __init__(self, spark, base_dir, table, step_bytes=None):
        self.folder = base_dir / table.name
        self.table = table
        self.folder.mkdir()
        self.stream = stream_feed(spark, table, str(self.folder), step_bytes)

    def add(self, *rows):
        staging_path = self.folder / "_incoming"
        write_rows(staging_path, self.table, list(rows))
        time.sleep(0.01)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def make_runner(store: Store, **options) -> StreamRunner:
    return StreamRunner(store, f"{store.root.path}-progress", **options)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = df.select(*columns or ["*"]).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its value or tuple of values, asserting that keys are unique."""
    rows = collect_tuples(df, key, *columns)
    result = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def snapshot_store(store: Store) -> dict[str, list[tuple]]:
    """Collect every table in the store, so tests can assert that a run changed nothing."""
    existing_tables = [table for table in ALL_TABLES.values() if store.has(table)]
    return {table.name: collect_tuples(store.read(table)) for table in existing_tables}


def explain_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def bytes_read(spark: SparkSession) -> int:
    """Return the number of bytes this application has read from files so far."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return max(stats.getBytesRead() for stats in fs_stats)


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in ALL_TABLES:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _row_multiset(actual)
    expected_rows = _row_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def _row_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(
            f"{value:.10g}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


@contextmanager
def stopped_before_commit(job: str = ""):
    """Fail the given job (any job by default) after it stages its writes but before it commits."""
    original_publish = Store._publish

    def failing_publish(store, staged):
        if staged.name.startswith(job):
            raise OSError("stopped on purpose")
        original_publish(store, staged)

    with patch.object(Store, "_publish", failing_publish), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
