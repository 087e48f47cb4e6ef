"""Consumers of the received topic. Each receives every event and tracks its own progress."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tallyrail.functions.columns import all_matching_labels, first_matching_label
from tallyrail.functions.times import timestamp_literal
from tallyrail.jobs.lifecycle import capture_on_delivery
from tallyrail.jobs.topics import report_out_of_order
from tallyrail.model import MAX_ATTEMPTS, ConsumerGroup, Topic
from tallyrail.operators import dead_letters, events, fraud, ledger, monitoring
from tallyrail.operators.delivery import RetryPolicy, Sink, write_with_retries
from tallyrail.operators.fraud import FraudRules
from tallyrail.operators.lifecycle import NOT_FOUND
from tallyrail.plans.groups import Groups, first_per_key, join_lookup
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import (
    CAPTURES,
    FRAUD_ARRIVALS,
    FRAUD_SCORES,
    LEDGER_ENTRIES,
    NOTIFICATIONS,
    PAYMENTS,
    Table,
    receipts,
)
from tallyrail.sources.topics import Topics

_RECORD_COLUMNS = ("record_id", "partition_no", "key_hash", "appended_at", "verdict")
_PAYMENT_FIELDS = ("payment_id", "account_id", "amount_minor", "currency", "created_at")
_RAW_RECORD_COLUMNS = ("topic", "record_key", "payload")
EVENT_COLUMNS = _RECORD_COLUMNS + _PAYMENT_FIELDS


@dataclass(frozen=True)
class Consumer:
    """A consumer group and its handler for valid events.

    ``handle`` receives the commit and the events, which may contain duplicates. The events have
    ``EVENT_COLUMNS`` plus the ``extras`` columns, which can be derived from any event field. A
    handler that can fail individual events returns all events with ``error`` and ``attempts``.
    ``writes_once`` lists the tables it checks by payment id to keep its writes idempotent.
    """

    group: str
    handle: Callable[[Commit, DataFrame], DataFrame | None] = lambda commit, valid: None
    extras: Callable[[], Mapping[str, Column]] = dict
    changes_payments: bool = False
    writes_once: Sequence[Table] = ()
    feed_name: str | None = None

    @property
    def receipts(self) -> Table:
        """The table that tracks processed records. Each named feed has a separate table."""
        return receipts(
            f"{self.group}-{self.feed_name}" if self.feed_name else self.group
        )


@dataclass(frozen=True)
class FraudConsumer(Consumer):
    """The fraud consumer. In streaming mode, a second stream scores payments using ``rules``."""

    rules: FraudRules = FraudRules()


def ledger_consumer(
    build_legs: Callable[[DataFrame], DataFrame] = ledger.legs,
    capture: Callable[[Commit, DataFrame], None] = capture_on_delivery,
) -> Consumer:
    """Build a consumer that posts each payment's first postable event and captures the payment.

    ``build_legs`` converts payments to ledger legs. Unknown payments are still posted, but are
    also reported as errors.
    """

    def handle(commit: Commit, valid: DataFrame) -> DataFrame:
        booked = commit.related(PAYMENTS, valid).select(
            "payment_id",
            struct(*CAPTURES.columns).dropFields("payment_id").alias("booked"),
        )
        postable = events.deduplicate_events(valid.filter(ledger.is_postable()))
        enriched = held(postable.join(booked, "payment_id", "left"))
        commit.append_new(LEDGER_ENTRIES, build_legs(enriched))
        posted = enriched.dropna(subset="booked").select(
            "payment_id", "booked.*", "record_id", "appended_at"
        )
        commit.alongside(capture, commit, posted)
        return with_ledger_errors(valid, enriched.filter(col("booked").isNull()))

    return Consumer(
        ConsumerGroup.LEDGER,
        handle,
        changes_payments=True,
        writes_once=[LEDGER_ENTRIES],
    )


def with_ledger_errors(valid: DataFrame, unbooked: DataFrame) -> DataFrame:
    """Add the ledger ``error`` (null on success) and ``attempts`` to each valid event.

    ``unbooked`` has one row per referenced payment that is missing from the payments table.
    """
    unknown = held(unbooked.select("payment_id", lit(True).alias("is_unknown")))
    error = first_matching_label(
        [
            (ledger.AMOUNT_NOT_POSITIVE, ~ledger.is_postable()),
            (NOT_FOUND, col("is_unknown")),
        ]
    )
    flagged = join_lookup(valid, unknown, ["payment_id"])
    attempts = when(error.isNull(), 1).otherwise(MAX_ATTEMPTS)
    return flagged.withColumns({"error": error, "attempts": attempts})


def fraud_consumer(rules: FraudRules = FraudRules()) -> FraudConsumer:
    """Build a consumer that scores payments once, in arrival order, and tracks account velocity."""
    gap = rules.velocity_gap

    def handle(commit: Commit, valid: DataFrame) -> None:
        store_slice(commit, valid, rules)
        arrivals = commit.staged(FRAUD_ARRIVALS)
        history = commit.related(FRAUD_ARRIVALS, arrivals, ["account_id"])
        enriched = join_lookup(
            arrivals, fraud.merge_velocity_counters(history, gap), ["account_id"]
        )
        scored = fraud.with_scores(fraud.apply_prior_velocity(enriched, gap), rules)
        commit.append(FRAUD_SCORES, fraud.with_empty_review_fields(scored))

    return FraudConsumer(
        ConsumerGroup.FRAUD,
        handle,
        lambda: {"is_new": fraud.is_new_account()},
        writes_once=[FRAUD_ARRIVALS, FRAUD_SCORES],
        rules=rules,
    )


def store_slice(commit: Commit, valid: DataFrame, rules: FraudRules) -> None:
    """Append payments new to the fraud consumer, with velocity counts, as the next slice."""
    unseen = events.deduplicate_events(valid).drop(
        "partition_no", "key_hash", "verdict"
    )
    for table in (FRAUD_ARRIVALS, FRAUD_SCORES):
        unseen = unseen.join(commit.related(table, valid), "payment_id", "left_anti")
    slice_no = lit(commit.store.ceiling(FRAUD_ARRIVALS, "slice_no") + 1)
    arrivals = fraud.compute_slice_velocity(held(unseen), rules.velocity_gap)
    commit.append(FRAUD_ARRIVALS, arrivals.withColumn("slice_no", slice_no))


def notification_consumer() -> Consumer:
    """Build a consumer that stores exactly one notification per payment."""

    def handle(commit: Commit, valid: DataFrame) -> None:
        commit.append(
            NOTIFICATIONS,
            events.deduplicate_events(commit.absent(NOTIFICATIONS, valid)),
        )

    return Consumer(ConsumerGroup.NOTIFICATION, handle, writes_once=[NOTIFICATIONS])


def forwarding_consumer(
    group: str, sink: Sink, policy: RetryPolicy = RetryPolicy()
) -> Consumer:
    """Build a consumer that writes each event to an external sink, retrying transient failures."""

    def handle(commit: Commit, valid: DataFrame) -> DataFrame:
        return write_with_retries(
            first_per_key(valid, ["record_id"], "appended_at"), sink, policy
        )

    return Consumer(group, handle)


def standard_consumers(rules: FraudRules = FraudRules()) -> list[Consumer]:
    """Return the ledger, fraud and notification consumers."""
    return [ledger_consumer(), fraud_consumer(rules), notification_consumer()]


def run_consumers(
    store: Store,
    records: DataFrame,
    consumers: Sequence[Consumer],
    topics: Topics,
    as_of: datetime,
) -> None:
    """Run the consumers on their unprocessed records in one commit, decoding each record once."""
    with store.commit("consumers") as commit:
        consume(commit, records, consumers, topics, timestamp_literal(as_of))


def consume(
    commit: Commit,
    records: DataFrame,
    consumers: Sequence[Consumer],
    topics: Topics,
    now: Column,
) -> DataFrame:
    """Dispatch unprocessed records of the received topic to each consumer and dead-letter failures.

    Reports records that are out of order relative to an earlier run. Returns the new receipts.
    """
    received = records.filter(col("topic") == Topic.RECEIVED)
    extras = {name: value for c in consumers for name, value in c.extras().items()}
    key_hash = when(col("addressee").isNull(), xxhash64("record_key"))
    pending = _with_pending_groups(commit, received, consumers).withColumn(
        "key_hash", key_hash
    )
    extra_cols = [value.alias(name) for name, value in extras.items()]
    raw_record = when(~events.is_valid(), struct(*_RAW_RECORD_COLUMNS)).alias(
        "evidence"
    )
    validated = events.materialize_validated_events(
        pending, ["audience", *EVENT_COLUMNS, *extra_cols, raw_record]
    )
    for future in [
        commit.alongside(_dispatch_to_consumer, commit, validated, c) for c in consumers
    ]:
        future.result()
    outcomes = _union_consumer_receipts(consumers, commit.staged)
    commit.alongside(_check_record_order, commit, consumers)
    failures = held(
        outcomes.dropna(subset="error").drop("partition_no", "key_hash").distinct()
    )
    failed_count, failed_valid_count = failures.agg(
        count("*"), count("payment_id")
    ).first()
    if not failed_count:
        return outcomes
    # Invalid records already include their raw payload, so only failed valid events are re-read.
    originals = validated.dropna(subset="evidence").select("record_id", "evidence.*")
    if failed_valid_count:
        fetched = received.join(
            failures.dropna(subset="payment_id"), "record_id", "left_semi"
        )
        originals = originals.unionByName(
            fetched.select("record_id", *_RAW_RECORD_COLUMNS)
        )
    envelopes = dead_letters.build_envelopes(
        originals.distinct().join(failures, "record_id"), now
    )
    topics.publish(envelopes, now, commit.begin_sending(*[c.group for c in consumers]))
    return outcomes


def progress(store: Store, consumers: Sequence[Consumer]) -> DataFrame:
    """Summarize received, processed and failed records per consumer and partition."""
    return monitoring.compute_consumer_progress(
        _union_consumer_receipts(consumers, store.read).distinct()
    )


def _check_record_order(commit: Commit, consumers: Sequence[Consumer]) -> None:
    """Report out-of-order records. Earlier receipts are not read while ids keep increasing."""
    store, late_dfs = commit.store, []
    for consumer in consumers:
        if not store.has(table := consumer.receipts):
            continue
        staged = commit.staged(table)
        (min_id,) = (
            staged.filter(col("key_hash").isNotNull()).agg(F.min("record_id")).first()
        )
        if min_id is not None and store.ceiling(table, "record_id", min_id) > min_id:
            late_df = monitoring.find_out_of_order_receipts(
                staged, store.read(table).filter(col("record_id") > min_id)
            )
            late_dfs.append(late_df.withColumn("reader", lit(consumer.group)))
    if late_dfs:
        late_df = reduce(DataFrame.unionByName, late_dfs)
        report_out_of_order(commit, late_df.withColumn("topic", lit(Topic.RECEIVED)))


def _dispatch_to_consumer(
    commit: Commit, screened: DataFrame, consumer: Consumer
) -> None:
    """Run a consumer's handler on its valid events and write a receipt for each of its records."""
    assigned = screened.filter(array_contains("audience", consumer.group))
    valid = assigned.filter(events.is_valid()).select(
        *EVENT_COLUMNS, *consumer.extras()
    )
    handled = consumer.handle(commit, valid)
    if handled is None:
        handled = valid.withColumn("attempts", lit(1))
    invalid = assigned.filter(~events.is_valid()).selectExpr(
        "*", "verdict AS error", "1 AS attempts"
    )
    commit.append(
        consumer.receipts, invalid.unionByName(handled, allowMissingColumns=True)
    )


def _with_pending_groups(
    commit: Commit, records: DataFrame, consumers: Sequence[Consumer]
) -> DataFrame:
    """Return pending records, with ``audience`` listing the groups that still need each one."""
    flagged, cases = records, []
    for consumer in consumers:
        table = consumer.receipts
        is_pending = coalesce("addressee", lit(consumer.group)) == consumer.group
        if commit.store.has(table):
            seen = commit.related(table, records).select(
                "record_id", lit(True).alias(table.name)
            )
            flagged = (
                Groups.of(flagged, ["record_id"], like=records)
                .join(seen.distinct())
                .rows()
            )
            is_pending &= col(table.name).isNull()
        cases.append((consumer.group, is_pending))
    return flagged.withColumn("audience", all_matching_labels(cases)).filter(
        size("audience") > 0
    )


def _union_consumer_receipts(
    consumers: Sequence[Consumer], read_table: Callable
) -> DataFrame:
    """Union the consumers' receipts, adding a ``consumer_group`` column."""
    receipt_dfs = [
        read_table(c.receipts).withColumn("consumer_group", lit(c.group))
        for c in consumers
    ]
    return reduce(DataFrame.unionByName, receipt_dfs)
