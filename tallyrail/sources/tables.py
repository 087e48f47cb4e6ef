"""Explicit schemas for all tables. Reads never use schema inference."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    left,
    lit,
    nvl2,
    regexp_replace,
    trunc,
    when,
)

from tallyrail.functions.json import STRING_MAP
from tallyrail.functions.money import WIDE_DECIMAL_TYPE
from tallyrail.functions.times import utc_day
from tallyrail.model import CONSUMER_GROUPS, WAITING

# Partition values for unpartitioned tables and for unpublished outbox rows.
ONLY_PART = "all-rows"
PENDING = "pending"


@dataclass(frozen=True)
class Table:
    """A table definition: name, primary key, schema and storage layout.

    ``mutable`` lists the columns that can be updated after insert. ``serial`` names an increasing
    id column that the store assigns on append. ``parted_by`` builds the partition expression,
    which separates rows that may still be updated from the rest. Files are sorted by the first
    ``searched_by`` column and have a Bloom filter on each string column in ``searched_by``.
    ``is_bucketed`` buckets the table by its primary key.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    mutable: tuple[str, ...] = ()
    serial: str | None = None
    parted_by: Callable[[], Column] | None = None
    searched_by: tuple[str, ...] = ()
    is_bucketed: bool = False

    @property
    def is_figures(self) -> bool:
        """Whether all non-key columns are mutable, so that updates can be applied as upserts."""
        return len(self.key) + len(self.mutable) == len(self.columns)

    @property
    def part(self) -> Column:
        """The expression for a row's partition value."""
        return lit(ONLY_PART) if self.parted_by is None else self.parted_by()

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, rows: DataFrame, column_names: tuple[str, ...] = ()) -> DataFrame:
        """Select the given columns (all by default) and cast them to their declared types."""
        return rows.selectExpr(
            *[
                f"CAST({name} AS {self.columns[name]}) AS {name}"
                for name in column_names or self.columns
            ]
        )

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [
            partition for (partition,) in rows.select(self.part).distinct().collect()
        ]

    def of_rows(self, spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
        """Create a DataFrame from a small collection of Python rows, such as model weights."""
        rows = list(rows)
        values = {
            name: [row[index] for row in rows]
            for index, name in enumerate(self.columns)
        }
        return spark.createDataFrame(pa.table(values), self.schema)


def _parse_ddl_columns(ddl: str) -> dict[str, str]:
    return dict(definition.split() for definition in " ".join(ddl.split()).split(", "))


def _aggregate_table(name: str, key: str, metrics: str, **layout) -> Table:
    """Define a table of running aggregates that are upserted by key."""
    keys = _parse_ddl_columns(key)
    values = _parse_ddl_columns(metrics)
    return Table(name, tuple(keys), keys | values, mutable=tuple(values), **layout)


def _sanitize_partition_value(text: Column | str) -> Column:
    """Convert a string to a safe directory name. Values that collide share a partition."""
    return regexp_replace(left(coalesce(text, lit("")), lit(80)), r"[^\w.]", "_")


def _day(date: Column) -> Column:
    return _sanitize_partition_value(date.cast("string"))


# External feeds and reference data.

SUBMISSIONS = Table(
    "submissions",
    ("seq",),
    _parse_ddl_columns(
        f"""seq bigint, submitted_at timestamp, call_id bigint, idempotency_key string,
        source string, external_txn_id string, account_id string, amount_minor bigint,
        currency string, schema_version int, metadata {STRING_MAP}"""
    ),
)
ACCOUNTS = Table(
    "accounts", ("account_id",), _parse_ddl_columns("account_id string, status string")
)
AMOUNT_LIMITS = Table(
    "amount_limits",
    ("account_id", "currency"),
    _parse_ddl_columns("account_id string, currency string, limit_minor bigint"),
)
TRANSITION_REQUESTS = Table(
    "transition_requests",
    ("request_id",),
    _parse_ddl_columns(
        """request_id bigint, payment_id string, from_state string, to_state string,
        requested_at timestamp"""
    ),
)
STATUS_REQUESTS = Table(
    "status_requests",
    ("request_id",),
    _parse_ddl_columns(
        "request_id bigint, payment_id string, idempotency_key string, requested_at timestamp"
    ),
)
BANK_CONFIRMATIONS = Table(
    "bank_confirmations",
    ("confirmation_id",),
    _parse_ddl_columns(
        """confirmation_id bigint, batch_id string, account_id string, currency string,
        amount_minor bigint, confirmed_at timestamp"""
    ),
)
FRAUD_REVIEWS = Table(
    "fraud_reviews",
    ("review_id",),
    _parse_ddl_columns(
        """review_id bigint, payment_id string, reviewed_by string, reviewed_at timestamp,
        is_fraud boolean"""
    ),
)

# Topic records. ``origin_id`` references the source outbox row or record, and ``addressee``
# restricts a replayed record to a single consumer. ``message_key`` identifies a message that has
# no outbox row.

TOPIC_RECORDS = Table(
    "topic_records",
    ("topic", "record_id"),
    _parse_ddl_columns(
        """record_id bigint, topic string, partition_no int, record_key string, payload string,
        appended_at timestamp, origin_id bigint, addressee string, message_key string"""
    ),
)
PARTITIONED_RECORDS = Table(
    "partitioned_records",
    ("topic", "record_id"),
    _parse_ddl_columns(
        """record_id bigint, topic string, partition_no int, record_offset bigint,
        record_key string, payload string, appended_at timestamp, origin_id bigint,
        addressee string"""
    ),
    parted_by=lambda: concat_ws(
        "-", _sanitize_partition_value("topic"), "partition_no"
    ),
    searched_by=("record_offset",),
)
PARTITION_ENDS = _aggregate_table(
    "partition_ends",
    "topic string, partition_no int",
    "end_offset bigint, last_record_id bigint",
)

# Core payment and ledger tables. ``submission_seq`` references a payment's source submission, and
# ``captures`` is the feed of payments as they become CAPTURED. Columns missing from the initial
# load are read as null.

PAYMENTS = Table(
    "payments",
    ("payment_id",),
    _parse_ddl_columns(
        f"""payment_id string, idempotency_key string, source string, external_txn_id string,
        account_id string, amount_minor bigint, currency string, state string,
        schema_version int, metadata {STRING_MAP}, created_at timestamp, updated_at timestamp,
        submission_seq bigint"""
    ),
    mutable=("state", "updated_at"),
    parted_by=lambda: _sanitize_partition_value("state"),
    searched_by=("payment_id", "idempotency_key"),
)
OUTBOX = Table(
    "outbox",
    ("outbox_id",),
    _parse_ddl_columns(
        """outbox_id bigint, aggregate_id string, topic string, partition_key string,
        payload string, created_at timestamp, published_at timestamp"""
    ),
    mutable=("published_at",),
    serial="outbox_id",
    parted_by=lambda: nvl2("published_at", lit("published"), lit(PENDING)),
)
STATE_TRANSITIONS = Table(
    "state_transitions",
    ("transition_id",),
    _parse_ddl_columns(
        """transition_id bigint, payment_id string, from_state string, to_state string,
        created_at timestamp, batch_id string"""
    ),
    serial="transition_id",
)
LEDGER_ENTRIES = Table(
    "ledger_entries",
    ("payment_id", "direction"),
    _parse_ddl_columns(
        """entry_id bigint, payment_id string, account string, direction string,
        amount_minor bigint, currency string, created_at timestamp"""
    ),
    serial="entry_id",
    searched_by=("payment_id",),
)
POSTED_LEGS = Table(
    "posted_legs",
    LEDGER_ENTRIES.key,
    _parse_ddl_columns("payment_id string, direction string, entry_id bigint"),
    is_bucketed=True,
)
CAPTURES = Table(
    "captures",
    ("payment_id",),
    _parse_ddl_columns(
        """payment_id string, account_id string, amount_minor bigint, currency string,
        state string, created_at timestamp, updated_at timestamp"""
    ),
)
SETTLEMENT_BATCHES = Table(
    "settlement_batches",
    ("batch_id",),
    _parse_ddl_columns(
        """batch_id string, account_id string, currency string, window_start timestamp,
        window_end timestamp, total_minor bigint, txn_count bigint, status string,
        created_at timestamp"""
    ),
    mutable=("status",),
    parted_by=lambda: _sanitize_partition_value("status"),
)
FRAUD_SCORES = Table(
    "fraud_scores",
    ("payment_id",),
    _parse_ddl_columns(
        """payment_id string, account_id string, velocity_count bigint, score double,
        risk_level string, signals array<string>, reviewed_by string, reviewed_at timestamp,
        created_at timestamp, slice_no bigint"""
    ),
    mutable=("reviewed_by", "reviewed_at"),
    parted_by=lambda: _day(trunc(utc_day("created_at"), "month")),
    searched_by=("payment_id",),
)
FRAUD_MODEL = Table(
    "fraud_model", ("term",), _parse_ddl_columns("term string, weight double")
)
RULE_WEIGHTS = Table(
    "rule_weights", ("term",), {**FRAUD_MODEL.columns, "examples": "bigint"}
)
REDACTED_PAYMENTS = Table(
    "redacted_payments",
    ("payment_id",),
    {**PAYMENTS.columns, "dropped": "int", "day": "date"},
)
PAYMENT_JOURNEYS = Table(
    "payment_journeys",
    ("payment_id",),
    _parse_ddl_columns(
        """payment_id string, state string, booked_at timestamp, published_at timestamp,
        delivered_at timestamp, posted_at timestamp, batch_id string, payout_sent_at timestamp,
        confirmed_at timestamp, total_micros bigint"""
    ),
)
NOTIFICATIONS = Table(
    "notifications",
    ("payment_id",),
    _parse_ddl_columns(
        """payment_id string, record_id bigint, account_id string, amount_minor bigint,
        currency string, created_at timestamp"""
    ),
    searched_by=("payment_id",),
)

# Responses to requests. Jobs also use these tables to skip requests they have already processed.

ACKNOWLEDGEMENTS = Table(
    "acknowledgements",
    ("seq",),
    _parse_ddl_columns(
        """seq bigint, call_id bigint, outcome string, idempotency_key string, holder_seq bigint,
        booked_payment_id string, payment_id string, state string, received_at timestamp"""
    ),
)
CLAIM_ANSWERS = Table(
    "claim_answers",
    ("seq",),
    _parse_ddl_columns(
        """seq bigint, idempotency_key string, claimed boolean, winner_seq bigint,
        claimed_at timestamp"""
    ),
    searched_by=("idempotency_key",),
)
TRANSITION_OUTCOMES = Table(
    "transition_outcomes",
    ("request_id",),
    {**TRANSITION_REQUESTS.columns, "outcome": "string", "state_after": "string"},
)
STATUS_ANSWERS = Table(
    "status_answers",
    ("request_id",),
    _parse_ddl_columns(
        "request_id bigint, outcome string, payment_id string, state string, updated_at timestamp"
    ),
)
LIVE_ANSWERS = Table(
    "live_answers",
    ("request_id",),
    {**STATUS_ANSWERS.columns, "changes_seen": "bigint"},
)
REPLAYED_LETTERS = Table(
    "replayed_letters",
    ("letter_key",),
    _parse_ddl_columns(
        """letter_key string, record_id bigint, consumer_group string, topic string,
        record_key string, payload string, corrected boolean, letters bigint"""
    ),
)
REDRIVEN_LETTERS = Table(
    "redriven_letters",
    ("record_id",),
    _parse_ddl_columns(
        "record_id bigint, consumer_group string, outcome string, payment_id string, legs_added int"
    ),
)
IMPORTED_LETTERS = Table(
    "imported_letters",
    ("record_id",),
    _parse_ddl_columns(
        """record_id bigint, form string, consumer_group string, original_topic string,
        original_key string, original_payload string, error string, attempts int,
        failed_at timestamp"""
    ),
)

# Quarantined and rejected rows, with their reasons.

QUARANTINED_LINES = Table(
    "quarantined_lines",
    ("file", "line"),
    _parse_ddl_columns("file string, line string"),
)
QUARANTINED_AMOUNTS = Table(
    "quarantined_amounts",
    ("seq",),
    _parse_ddl_columns("seq bigint, amount_text string, reason string"),
)
REJECTED_SUBMISSIONS = Table(
    "rejected_submissions",
    ("seq",),
    {**SUBMISSIONS.columns, "reason": "string", "limit_minor": "bigint"},
)
UNREADABLE_RECORDS = Table(
    "unreadable_records",
    ("topic", "record_id"),
    _parse_ddl_columns(
        "topic string, record_id bigint, record_key string, payload string, reason string"
    ),
)
UNROUTABLE_LETTERS = Table(
    "unroutable_letters", REPLAYED_LETTERS.key, REPLAYED_LETTERS.columns
)
DISORDERED_RECORDS = Table(
    "disordered_records",
    ("reader", "topic", "record_id"),
    _parse_ddl_columns(
        "reader string, topic string, record_id bigint, after_record_id bigint"
    ),
)
REFUSED_TRANSITIONS = Table(
    "refused_transitions",
    ("request_id",),
    {**TRANSITION_REQUESTS.columns, "outcome": "string"},
)
UNPOSTABLE_PAYMENTS = Table(
    "unpostable_payments",
    ("payment_id",),
    _parse_ddl_columns(
        "payment_id string, account_id string, amount_minor bigint, currency string, reason string"
    ),
)
LATE_CAPTURES = Table("late_captures", ("payment_id",), CAPTURES.columns)
REFUSED_GROUPS = Table(
    "refused_groups",
    ("account_id", "currency", "window_start", "window_end"),
    _parse_ddl_columns(
        """account_id string, currency string, window_start timestamp, window_end timestamp,
        txn_count bigint, reason string"""
    ),
)
BANK_EXCEPTIONS = Table(
    "bank_exceptions",
    ("confirmation_id",),
    _parse_ddl_columns(
        """confirmation_id bigint, fault string, batch_id string, amount_minor bigint,
        expected_minor bigint"""
    ),
)

# Streaming state persisted between micro-batches, and incrementally maintained aggregates.

BOOKED_KEYS = Table(
    "booked_keys",
    ("idempotency_key",),
    _parse_ddl_columns(
        "idempotency_key string, created_at timestamp, payment_id string, submission_seq bigint"
    ),
    searched_by=("idempotency_key",),
)
APPLIED_CHANGES = Table(
    "applied_changes",
    ("request_id",),
    _parse_ddl_columns(
        """request_id bigint, payment_id string, from_state string, from_time timestamp,
        to_state string, to_time timestamp"""
    ),
    searched_by=("payment_id",),
)
OPEN_CAPTURES = Table(
    "open_captures",
    ("payment_id",),
    {**CAPTURES.columns, "window_start": "timestamp", "window_end": "timestamp"},
)
CAPTURE_CLOCK = Table("capture_clock", (), _parse_ddl_columns("reached timestamp"))
SETTLEMENT_CLOCK = Table(
    "settlement_clock", (), _parse_ddl_columns("reached timestamp")
)
CLAIM_CLOCK = Table("claim_clock", (), _parse_ddl_columns("reached timestamp"))
FRAUD_ARRIVALS = Table(
    "fraud_arrivals",
    ("payment_id",),
    _parse_ddl_columns(
        """payment_id string, account_id string, amount_minor bigint, created_at timestamp,
        is_new boolean, slice_no bigint, place bigint, newest timestamp, session_start timestamp,
        session_place bigint, is_last boolean"""
    ),
    searched_by=("payment_id",),
)
ACCOUNT_BALANCES = _aggregate_table(
    "account_balances",
    "account string, currency string",
    """entry_count bigint, debit_minor bigint, credit_minor bigint, balance_minor bigint,
    last_entry_at timestamp""",
)
COUNTED_PAYMENTS = Table(
    "counted_payments",
    ("payment_id",),
    _parse_ddl_columns("payment_id string, created_at timestamp"),
    searched_by=("payment_id",),
)
EVENT_VOLUME = _aggregate_table(
    "event_volume",
    "window_start timestamp, currency string",
    f"txn_count bigint, total_minor {WIDE_DECIMAL_TYPE}",
    parted_by=lambda: _day(utc_day("window_start")),
)
COUNTED_BATCHES = Table(
    "counted_batches",
    ("batch_id",),
    _parse_ddl_columns("batch_id string, created_at timestamp"),
    searched_by=("batch_id",),
)
SETTLED_TOTALS = _aggregate_table(
    "settled_totals",
    "account_id string, currency string, day date",
    f"batch_count bigint, payment_count {WIDE_DECIMAL_TYPE}, settled_minor {WIDE_DECIMAL_TYPE}",
    parted_by=lambda: _day(col("day")),
)
SEEN_PAYOUTS = Table(
    "seen_payouts",
    ("payout_id",),
    _parse_ddl_columns("payout_id string, created_at timestamp"),
    searched_by=("payout_id",),
)
SEEN_BANK_LINES = Table(
    "seen_bank_lines",
    ("confirmation_id",),
    BANK_CONFIRMATIONS.columns,
    parted_by=lambda: _day(utc_day("confirmed_at")),
    searched_by=("batch_id",),
)
PAYOUT_STATUSES = _aggregate_table(
    "payout_statuses",
    "payout_id string, batch_id string",
    """currency string, total_minor bigint, sent_at timestamp, line_count bigint, status string,
    confirmed_at timestamp""",
    parted_by=lambda: when(col("status") == WAITING, WAITING).otherwise(
        _day(utc_day("sent_at"))
    ),
    searched_by=("batch_id",),
)


def receipts(consumer_group: str) -> Table:
    """Define a consumer group's progress table: one row per record delivery, with any error.

    ``key_hash`` is the hash of the record key, and is null for replayed records.
    """
    return Table(
        f"{consumer_group.replace('-', '_')}_receipts",
        ("record_id",),
        _parse_ddl_columns(
            """record_id bigint, partition_no int, key_hash bigint, payment_id string,
            error string, attempts int"""
        ),
    )


ALL_TABLES = {
    table.name: table
    for table in (*globals().values(), *map(receipts, CONSUMER_GROUPS))
    if isinstance(table, Table)
}
