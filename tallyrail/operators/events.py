"""Serialize each topic's events to outbox rows and decode them from topic records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

from tallyrail.functions.columns import (
    ColumnOrName,
    with_columns_no_pushdown,
    first_matching_label,
    is_true,
)
from tallyrail.functions.ids import stable_uuid
from tallyrail.functions.json import (
    STRING_MAP,
    is_json_null,
    json_object,
    with_json_fields,
)
from tallyrail.functions.text import is_non_empty, empty_to_null
from tallyrail.model import Topic
from tallyrail.plans.decoding import Transform, materialize_decoded
from tallyrail.plans.groups import first_per_key
from tallyrail.sources.scratch import held

RECEIVED_EVENT_TYPE = "payment.received"
RECEIVED_EVENT_VERSION = 1

# The payload schema of each topic, with fields in serialization order.
RECEIVED_FIELDS = {
    "event_id": "string",
    "event_type": "string",
    "schema_version": "bigint",
    "payment_id": "string",
    "idempotency_key": "string",
    "source": "string",
    "external_txn_id": "string",
    "account_id": "string",
    "amount_minor": "bigint",
    "currency": "string",
    "state": "string",
    "created_at": "timestamp",
    "metadata": STRING_MAP,
}
SETTLED_FIELDS = {
    "batch_id": "string",
    "account_id": "string",
    "currency": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "total_minor": "bigint",
    "txn_count": "bigint",
}
PAYOUT_FIELDS = {
    "payout_id": "string",
    "batch_id": "string",
    "account_id": "string",
    "currency": "string",
    "total_minor": "bigint",
    "requested_at": "timestamp",
}
DEAD_LETTER_FIELDS = {
    "original_topic": "string",
    "original_key": "string",
    "original_payload": "string",
    "error": "string",
    "attempts": "int",
    "failed_at": "timestamp",
    "consumer_group": "string",
}
TOPIC_FIELDS: Mapping[str, Mapping[str, str]] = {
    Topic.RECEIVED: RECEIVED_FIELDS,
    Topic.SETTLED: SETTLED_FIELDS,
    Topic.PAYOUTS: PAYOUT_FIELDS,
    Topic.DEAD_LETTERS: DEAD_LETTER_FIELDS,
}

# Validation results for records on the received topic.
VALID = "VALID"
MALFORMED = "MALFORMED"
UNPARSEABLE = "UNPARSEABLE"


def received_events(payments: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build one pending outbox row per payment, omitting an empty external ID or metadata map."""
    overrides = {
        "event_id": stable_uuid("event", "payment_id"),
        "event_type": lit(RECEIVED_EVENT_TYPE),
        "schema_version": lit(RECEIVED_EVENT_VERSION),
        "external_txn_id": empty_to_null("external_txn_id"),
        "metadata": when(size("metadata") > 0, col("metadata")),
    }
    return payments.select(
        *_outbox_columns("payment_id", _build_message(Topic.RECEIVED, overrides)),
        *passthrough_columns,
    )


def payout_id() -> Column:
    """Return the deterministic ID of a batch's single payout."""
    return stable_uuid("payout", "batch_id")


def build_settlement_events(batches: DataFrame) -> DataFrame:
    """Build two pending outbox rows per batch: a settled event and a payout request for its total."""
    payout_overrides = {"payout_id": payout_id(), "requested_at": col("created_at")}
    messages = explode(
        array(
            _build_message(Topic.SETTLED, {}),
            _build_message(Topic.PAYOUTS, payout_overrides),
        )
    )
    return batches.withColumn("message", messages).select(
        *_outbox_columns("batch_id", col("message"))
    )


def decode(
    records: DataFrame,
    topic: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Filter records to a topic and parse the given payload fields into columns.

    ``readable`` is true when all required fields are present with the expected types.
    """
    fields = {name: TOPIC_FIELDS[topic][name] for name in (*required, *optional)}
    decoded = with_json_fields(records.filter(col("topic") == topic), "payload", fields)
    readable = expr(" AND ".join(f"{name} IS NOT NULL" for name in required))
    return decoded.withColumn("readable", readable).drop("well_formed")


def screen(records: DataFrame) -> DataFrame:
    """Parse and validate records on the received topic, adding ``verdict`` and the event fields.

    A payload is UNPARSEABLE if it is not strict JSON with the expected types, and MALFORMED if it
    lacks a payment ID, account ID or currency. Event fields are null unless the record is VALID.
    A missing amount defaults to 0, and a missing ``created_at`` defaults to ``appended_at``.
    """
    received = records.filter(col("topic") == Topic.RECEIVED)
    return _with_verdict(with_json_fields(received, "payload", RECEIVED_FIELDS))


def materialize_validated_events(
    records: DataFrame, columns: Sequence[ColumnOrName], materialize: Transform = held
) -> DataFrame:
    """Materialize selected columns of the ``screen`` output, reading and parsing records once."""
    received = records.filter(col("topic") == Topic.RECEIVED)
    return materialize_decoded(
        received, "payload", RECEIVED_FIELDS, columns, _with_verdict, materialize
    )


def is_valid() -> Column:
    """Check whether a record passed validation."""
    return col("verdict") == VALID


def deduplicate_events(validated: DataFrame) -> DataFrame:
    """Keep each payment's first valid event. Redeliveries are dropped even if they differ."""
    return first_per_key(validated.filter(is_valid()), ["payment_id"], "record_id")


def _with_verdict(decoded: DataFrame) -> DataFrame:
    is_complete = (
        is_non_empty("payment_id")
        & is_non_empty("account_id")
        & is_non_empty("currency")
    )
    verdict = first_matching_label(
        [
            (VALID, col("well_formed") & is_complete),
            (MALFORMED, col("well_formed") | is_true(is_json_null("payload"))),
        ],
        otherwise=UNPARSEABLE,
    )
    values = {name: col(name) for name in RECEIVED_FIELDS} | {
        "amount_minor": coalesce("amount_minor", lit(0)),
        "created_at": coalesce("created_at", "appended_at"),
    }
    validated = with_columns_no_pushdown(decoded, verdict=verdict)
    is_valid_event = is_valid()
    return validated.withColumns(
        {name: when(is_valid_event, values[name]) for name in values}
    ).drop("well_formed")


def _build_message(topic: str, overrides: Mapping[str, Column]) -> Column:
    """Build a (topic, payload) struct, taking fields from ``overrides`` or the row's columns."""
    fields = [
        overrides[name].alias(name) if name in overrides else name
        for name in TOPIC_FIELDS[topic]
    ]
    return struct(lit(topic).alias("topic"), json_object(*fields).alias("payload"))


def _outbox_columns(aggregate_id: str, message: Column) -> list[Column]:
    return [
        col(aggregate_id).alias("aggregate_id"),
        message["topic"].alias("topic"),
        col("account_id").alias("partition_key"),
        message["payload"].alias("payload"),
        col("created_at"),
        lit(None).cast("timestamp").alias("published_at"),
    ]
