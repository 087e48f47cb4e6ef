"""Reconcile batches with payout requests and bank confirmations, and report outstanding amounts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from tallyrail.functions.columns import first_matching_label, is_true
from tallyrail.functions.money import exact_sum, try_cast_to_long
from tallyrail.functions.text import is_non_empty
from tallyrail.functions.times import (
    WEEK,
    timestamp_literal,
    micros_between,
    add_duration,
    intervals_between,
    utc_day,
)
from tallyrail.model import CLEARING_ACCOUNT, CREDIT, WAITING, BatchStatus, State, Topic
from tallyrail.operators import events
from tallyrail.operators.settlement import BATCH_KEY, PAYEE_KEY
from tallyrail.plans.groups import Groups
from tallyrail.plans.intervals import sum_within_windows, with_covering_window
from tallyrail.plans.scans import last_non_null, running_min, running_sum
from tallyrail.sources.scratch import checkpoint_dataframe

CONFIRMATION_DEADLINE = timedelta(hours=48)

CONFIRMED = "CONFIRMED"
MISMATCH = "MISMATCH"
OVERDUE = "OVERDUE"


def advance_batches(
    batches: DataFrame, outbox: DataFrame, confirmations: DataFrame
) -> DataFrame:
    """Return each batch with ``old_status``, ``new_status`` and its first bank confirmation time.

    A batch is sent once its payout request is published, and reconciled once it is sent and the
    bank has confirmed its exact total. Statuses never regress.
    """
    sent_batches = (
        outbox.filter((col("topic") == Topic.PAYOUTS) & col("published_at").isNotNull())
        .select(col("aggregate_id").alias("batch_id"), lit(True).alias("sent"))
        .distinct()
    )
    status = col("status")
    is_sent = (status == BatchStatus.PAYOUT_SENT) | (
        (status == BatchStatus.PENDING) & col("sent")
    )
    next_status = first_matching_label(
        [
            (BatchStatus.RECONCILED, is_sent & col("confirmed_at").isNotNull()),
            (BatchStatus.PAYOUT_SENT, is_sent),
        ]
    )
    return with_confirmation(
        batches.join(sent_batches, "batch_id", "left"), confirmations
    ).select(
        "batch_id",
        *BATCH_KEY,
        status.alias("old_status"),
        coalesce(next_status, status).alias("new_status"),
        "confirmed_at",
    )


def get_reconciled_payments(transitions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per SETTLED payment in a newly RECONCILED batch, with its ``batch_id``."""
    with_batch = with_covering_window(
        _filter_settled(payments),
        _filter_newly_reconciled(transitions),
        PAYEE_KEY,
        "created_at",
        "payment_id",
        "batch_id",
    )
    return with_batch.dropna(subset="batch_id")


def build_reconciliation_report(
    transitions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Report each batch's status transition and the number of payments it reconciles."""
    payment_counts = sum_within_windows(
        _filter_newly_reconciled(transitions),
        _filter_settled(payments),
        PAYEE_KEY,
        "created_at",
        "payment_id",
        {"payments_moved": lit(1).cast("bigint")},
    )
    return (
        transitions.drop(*BATCH_KEY)
        .join(payment_counts.drop(*BATCH_KEY), "batch_id", "left")
        .fillna(0, "payments_moved")
    )


def bank_exceptions(confirmations: DataFrame, batches: DataFrame) -> DataFrame:
    """Find bank confirmations that fail validation, with the first failed check as ``fault``."""
    bank_lines = confirmations.drop("account_id").distinct()
    expected = batches.filter(is_non_empty("batch_id")).selectExpr(
        "batch_id", "currency AS expected_currency", "total_minor AS expected_minor"
    )
    currency_matches = is_true(col("currency") == col("expected_currency"))
    amount_matches = is_true(col("amount_minor") == col("expected_minor"))
    sort_key = struct("confirmed_at", "confirmation_id")
    joined = (
        Groups.of(bank_lines, ["batch_id"], like=confirmations)
        .join(expected)
        .with_totals(
            first_good=F.min(when(currency_matches & amount_matches, sort_key))
        )
        .rows()
    )
    fault = first_matching_label(
        [
            ("NO_REFERENCE", ~is_non_empty("batch_id")),
            ("UNKNOWN_BATCH", col("expected_minor").isNull()),
            ("WRONG_CURRENCY", ~currency_matches),
            ("WRONG_AMOUNT", ~amount_matches),
            ("PAID_TWICE", sort_key > col("first_good")),
        ]
    )
    return joined.select(
        "confirmation_id",
        fault.alias("fault"),
        "batch_id",
        "amount_minor",
        "expected_minor",
    ).dropna(subset="fault")


def match_unreferenced(confirmations: DataFrame, batches: DataFrame) -> DataFrame:
    """Match each bank line with no batch id to the oldest open batch of the same payee and amount.

    Matching is FIFO: batches are enqueued on creation and each line dequeues one, if available.
    The queue length is a running sum clamped at zero, so a line is unmatched exactly when the
    unclamped running sum reaches a new minimum. This avoids iterating over the lines.
    """
    match_keys = [*PAYEE_KEY, "amount_minor"]
    referenced_ids = confirmations.select("batch_id").distinct()
    open_batches = (
        batches.filter(col("status") != BatchStatus.RECONCILED)
        .join(referenced_ids, "batch_id", "left_anti")
        .selectExpr(
            *PAYEE_KEY, "total_minor AS amount_minor", "created_at AS at", "batch_id"
        )
    )
    bank_lines = (
        confirmations.filter(~is_non_empty("batch_id"))
        .selectExpr(*match_keys, "confirmed_at AS at", "confirmation_id")
        .distinct()
    )
    is_line = col("confirmation_id").isNotNull()
    timeline = checkpoint_dataframe(
        Groups.of(
            checkpoint_dataframe(
                open_batches.unionByName(bank_lines, allowMissingColumns=True)
            ),
            match_keys,
        )
        .ordered_by("at", "confirmation_id", "batch_id")
        .with_scans(
            offered=running_sum((~is_line).cast("bigint")),
            asked=running_sum(is_line.cast("bigint")),
        )
        .with_scans(low=running_min(col("offered") - col("asked"), inclusive=False))
        .rows()
    )
    position = col("asked") + least("low", lit(0))
    matched = timeline.filter(is_line & (position <= col("offered"))).select(
        *match_keys,
        position.alias("ticket"),
        "confirmation_id",
        col("at").alias("confirmed_at"),
    )
    queue = timeline.filter(~is_line).selectExpr(
        *match_keys, "offered AS ticket", "batch_id", "at"
    )
    pairs = matched.join(queue, [*match_keys, "ticket"]).select(
        "confirmation_id",
        "batch_id",
        micros_between("at", "confirmed_at").alias("wait_micros"),
    )
    unmatched = timeline.filter(is_line & (position > col("offered"))).select(
        "confirmation_id"
    )
    return pairs.unionByName(unmatched, allowMissingColumns=True)


def find_payout_violations(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Find batches that were not sent for payout exactly once and for their full total."""
    request_stats = (
        events.decode(records, Topic.PAYOUTS, ("payout_id", "batch_id", "total_minor"))
        .filter("readable")
        .groupBy("batch_id")
        .agg(
            count_distinct("payout_id").alias("payouts"),
            F.min("total_minor").alias("least"),
            F.max("total_minor").alias("greatest"),
        )
    )
    num_payouts = col("payouts")
    total = col("total_minor")
    fault = first_matching_label(
        [
            ("UNKNOWN_BATCH", total.isNull()),
            ("NO_PAYOUT", num_payouts == 0),
            ("ISSUED_TWICE", num_payouts > 1),
            ("WRONG_TOTAL", (col("least") != total) | (col("greatest") != total)),
        ]
    )
    return (
        batches.join(request_stats, "batch_id", "full")
        .fillna(0, "payouts")
        .select("batch_id", fault.alias("fault"), num_payouts, total)
        .dropna(subset="fault")
    )


def payout_statuses(
    payouts: DataFrame,
    bank_lines: DataFrame,
    deadline: timedelta = CONFIRMATION_DEADLINE,
) -> DataFrame:
    """Match distinct payouts with the distinct bank lines of their batch up to the deadline.

    Adds ``line_count``, ``confirmed_at`` and a ``status`` of CONFIRMED, MISMATCH or WAITING. Both
    sides may repeat a batch many times, so they are unioned and sorted to avoid a join fan-out.
    """
    windows = payouts.withColumns(
        {
            "window_start": col("sent_at"),
            "window_end": add_duration("sent_at", deadline + timedelta(microseconds=1)),
        }
    )
    measures = {"line_count": lit(1).cast("bigint")}
    with_counts = sum_within_windows(
        windows, bank_lines, ["batch_id"], "confirmed_at", "confirmation_id", measures
    )
    match_keys = ["batch_id", "currency", "total_minor"]
    confirmations = bank_lines.withColumnRenamed("amount_minor", "total_minor").select(
        *match_keys, "confirmed_at", "confirmation_id"
    )
    # Sort by descending time, so the last line scanned before a payout is the earliest after it.
    timeline = with_counts.unionByName(
        confirmations, allowMissingColumns=True
    ).withColumn("countdown", -unix_micros(coalesce("sent_at", "confirmed_at")))
    all_keys = payouts.select(*match_keys).unionByName(
        confirmations.select(*match_keys)
    )
    matched = (
        Groups.of(timeline, match_keys, like=all_keys)
        .ordered_by("countdown", "payout_id", "confirmation_id")
        .with_scans(next_line_at=last_non_null("confirmed_at"))
        .rows()
        .dropna(subset="payout_id")
    )
    is_on_time = col("next_line_at") < col("window_end")
    status = first_matching_label(
        [(CONFIRMED, is_on_time), (MISMATCH, col("line_count") > 0)], WAITING
    )
    return matched.select(
        *payouts.columns,
        "line_count",
        status.alias("status"),
        when(is_on_time, col("next_line_at")).alias("confirmed_at"),
    )


def build_aging_report(
    batches: DataFrame, confirmations: DataFrame, as_of: datetime
) -> DataFrame:
    """Report amounts awaiting bank confirmation at ``as_of``, by currency, status and age."""
    cutoff = timestamp_literal(as_of)
    unreconciled = batches.filter(
        (col("created_at") <= cutoff) & (col("status") != BatchStatus.RECONCILED)
    )
    return (
        with_confirmation(
            unreconciled, confirmations.filter(col("confirmed_at") <= cutoff)
        )
        .filter(col("confirmed_at").isNull())
        .groupBy(
            "currency",
            "status",
            intervals_between("created_at", cutoff, WEEK).alias("age_weeks"),
        )
        .agg(
            count("*").alias("batch_count"),
            count_distinct("account_id").alias("account_count"),
            try_cast_to_long(exact_sum("total_minor")).alias("outstanding_minor"),
        )
    )


def clearing_position(
    entries: DataFrame, batches: DataFrame, confirmations: DataFrame
) -> DataFrame:
    """Compute daily credited, batched and confirmed totals and running balances per currency."""
    credits = entries.filter(
        (col("account") == CLEARING_ACCOUNT) & (col("direction") == CREDIT)
    )
    bank_lines = confirmations.select(
        "confirmation_id", "currency", "amount_minor", "confirmed_at"
    )

    def select_flow(
        df: DataFrame, time_col: str, amount_col: str, name: str
    ) -> DataFrame:
        return df.select(
            "currency", utc_day(time_col).alias("day"), col(amount_col).alias(name)
        )

    flows = (
        select_flow(credits, "created_at", "amount_minor", "credited")
        .unionByName(select_flow(batches, "created_at", "total_minor", "batched"), True)
        .unionByName(
            select_flow(
                bank_lines.dropna().distinct(), "confirmed_at", "amount_minor", "paid"
            ),
            True,
        )
    )
    daily_totals = flows.groupBy("currency", "day").agg(
        *[exact_sum(name).alias(name) for name in ("credited", "batched", "paid")]
    )
    # After aggregation there is one row per currency and day, so window partitions are small.
    running_window = Window.partitionBy("currency").orderBy("day")
    credited = col("credited")
    batched = col("batched")
    paid = col("paid")
    return daily_totals.select(
        "currency",
        "day",
        try_cast_to_long(credited).alias("credited_minor"),
        try_cast_to_long(batched).alias("batched_minor"),
        try_cast_to_long(paid).alias("confirmed_minor"),
        try_cast_to_long(F.sum(credited - batched).over(running_window)).alias(
            "unbatched_minor"
        ),
        try_cast_to_long(F.sum(batched - paid).over(running_window)).alias(
            "unconfirmed_minor"
        ),
    )


def with_confirmation(batches: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Add ``confirmed_at``: when the bank first reported the batch's currency and total."""
    join_keys = ["batch_id", "currency", "total_minor"]
    first_confirmations = (
        confirmations.withColumnRenamed("amount_minor", "total_minor")
        .groupBy(*join_keys)
        .agg(F.min("confirmed_at").alias("confirmed_at"))
    )
    return batches.join(first_confirmations, join_keys, "left")


def _filter_newly_reconciled(transitions: DataFrame) -> DataFrame:
    reconciled = BatchStatus.RECONCILED
    is_newly_reconciled = (col("new_status") == reconciled) & (
        col("old_status") != reconciled
    )
    return transitions.filter(is_newly_reconciled).select("batch_id", *BATCH_KEY)


def _filter_settled(payments: DataFrame) -> DataFrame:
    settled = payments.filter(col("state") == State.SETTLED)
    return settled.select("payment_id", *PAYEE_KEY, "created_at")
