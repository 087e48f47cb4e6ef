"""Topic maintenance jobs: quarantine invalid records, replay dead letters and apply retention."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallyrail.functions.json import json_object
from tallyrail.functions.times import timestamp_literal
from tallyrail.model import Topic
from tallyrail.operators import dead_letters, events, monitoring
from tallyrail.operators.dead_letters import UNREADABLE, ReplayFilter
from tallyrail.sources.folders import Folder
from tallyrail.sources.scratch import held, kept
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import (
    DISORDERED_RECORDS,
    IMPORTED_LETTERS,
    OUTBOX,
    REPLAYED_LETTERS,
    UNREADABLE_RECORDS,
    UNROUTABLE_LETTERS,
)
from tallyrail.sources.topics import Topics

_LOG = logging.getLogger(__name__)


def validate_events(store: Store, records: DataFrame) -> DataFrame:
    """Quarantine received records without a valid event, and return all validation results."""
    report_columns = [
        "payment_id",
        "account_id",
        "currency",
        "amount_minor",
        "created_at",
    ]
    invalid_record = when(
        ~events.is_valid(), struct("topic", "record_key", "payload")
    ).alias("bad")
    validated = events.materialize_validated_events(
        records, ["record_id", "verdict", *report_columns, invalid_record], kept
    )
    with store.commit("screen-events") as commit:
        failed = validated.dropna(subset="bad").select("record_id", "verdict", "bad.*")
        quarantine_records(commit, failed, col("verdict"))
    return validated.drop("bad").distinct()


def quarantine_records(commit: Commit, records: DataFrame, reason: Column) -> None:
    """Deduplicate and store unreadable records, preserving their raw payloads."""
    conformed = UNREADABLE_RECORDS.conform(records.withColumn("reason", reason))
    commit.append_new(UNREADABLE_RECORDS, conformed.distinct())


def report_out_of_order(commit: Commit, out_of_order: DataFrame) -> None:
    """Store records that a consumer received out of order, and log a warning if there are any."""
    out_of_order = held(DISORDERED_RECORDS.conform(out_of_order))
    if count := out_of_order.count():
        _LOG.warning(
            "%d records came out of order; see %s", count, DISORDERED_RECORDS.name
        )
        commit.append(DISORDERED_RECORDS, out_of_order)


def replay_dead_letters(
    store: Store,
    records: DataFrame,
    topics: Topics,
    as_of: datetime,
    replay_filter: ReplayFilter = ReplayFilter(),
    repairs: DataFrame | None = None,
) -> None:
    """Republish the selected dead letters to their original topic, addressed to the failed consumer.

    Duplicates are replayed only once, including across runs. ``repairs`` holds approved rows from
    ``propose_repairs``. Unreadable envelopes and unroutable dead letters are quarantined.
    """
    with store.commit("replay") as commit:
        parsed = held(dead_letters.parse_dead_letters(records))
        quarantine_records(commit, parsed.filter(~col("readable")), lit(UNREADABLE))
        selected = parsed.filter(replay_filter.condition())
        replays = dead_letters.build_replay_records(
            selected, store.read(OUTBOX), repairs
        )
        if replay_filter.routes is not None:
            replays = held(replays)
            commit.append_new(
                UNROUTABLE_LETTERS, replays.filter(~replay_filter.is_routable())
            )
        commit.append_new(REPLAYED_LETTERS, replays.filter(replay_filter.is_routable()))
        messages = commit.staged(REPLAYED_LETTERS).select(
            "topic",
            col("letter_key").alias("message_key"),
            "record_key",
            "payload",
            col("record_id").alias("origin_id"),
            col("consumer_group").alias("addressee"),
        )
        topics.publish(
            messages, timestamp_literal(as_of), commit.begin_sending("replay")
        )


def import_dead_letters(store: Store, records: DataFrame, topics: Topics) -> None:
    """Import dead letters whose event is a JSON string or nested object, and quarantine unreadable ones.

    Readable records are published to the dead-letter topic with their original ids and the event as
    a JSON string, so they can be summarized, repaired and replayed like any other dead letter.
    """
    with store.commit("import-letters") as commit:
        dlq_records = records.filter(col("topic") == Topic.DEAD_LETTERS).distinct()
        parsed = held(
            dead_letters.parse_envelopes(commit.absent(IMPORTED_LETTERS, dlq_records))
        )
        is_unreadable = col("form") == UNREADABLE
        commit.append(IMPORTED_LETTERS, parsed)
        quarantine_records(commit, parsed.filter(is_unreadable), lit(UNREADABLE))
        envelope_json = json_object(*events.DEAD_LETTER_FIELDS)
        readable = parsed.filter(~is_unreadable).withColumn("payload", envelope_json)
        topics.publish(
            readable, col("appended_at"), commit.begin_sending("import-letters")
        )


def expire_records(records: DataFrame, output_path: str, as_of: datetime) -> Topics:
    """Write and return the distinct records that are within their topic's retention period.

    The output is a complete set of topics in a subdirectory of ``output_path`` named after ``as_of``.
    """
    spark = records.sparkSession
    snapshot_dir = (
        Folder(spark, output_path) / f"{as_of.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"
    )
    retained = Topics(spark, snapshot_dir.path)
    retained.add(records.filter(~monitoring.is_expired(as_of)).distinct())
    return retained
