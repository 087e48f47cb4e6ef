"""End-to-end payment tracing, from booking to bank confirmation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from tallyrail.functions.times import micros_between
from tallyrail.model import BATCHED_STATES, CREDIT, DEBIT, Topic
from tallyrail.operators import events
from tallyrail.operators.payouts import with_confirmation
from tallyrail.operators.settlement import PAYEE_KEY
from tallyrail.plans.groups import join_lookup
from tallyrail.plans.intervals import with_covering_window
from tallyrail.sources.scratch import held


def trace(
    payments: DataFrame,
    outbox: DataFrame,
    records: DataFrame,
    entries: DataFrame,
    batches: DataFrame,
    confirmations: DataFrame,
) -> DataFrame:
    """Return one row per payment with the earliest timestamp of each stage, or null if not reached.

    Each stage is aggregated to one row per payment or batch before the join, so redeliveries and
    overlapping batches do not duplicate rows. Later stages are reported even if one is missing.
    """

    def get_first_published(topic: str, key_col: str, output_col: str) -> DataFrame:
        grouped_messages = outbox.filter(col("topic") == topic).groupBy(
            col("aggregate_id").alias(key_col)
        )
        return grouped_messages.agg(F.min("published_at").alias(output_col))

    def first_posted_at(direction: str) -> Column:
        return F.min(when(col("direction") == direction, col("created_at")))

    valid_events = events.screen(records).filter(events.is_valid())
    delivered = valid_events.groupBy("payment_id").agg(
        F.min("appended_at").alias("delivered_at")
    )
    debited_at = first_posted_at(DEBIT)
    credited_at = first_posted_at(CREDIT)
    posted_at = when(
        debited_at.isNotNull() & credited_at.isNotNull(),
        greatest(debited_at, credited_at),
    )
    posted = entries.groupBy("payment_id").agg(posted_at.alias("posted_at"))

    batch_payments = payments.filter(col("state").isin(*BATCHED_STATES))
    batch_payments = batch_payments.select("payment_id", *PAYEE_KEY, "created_at")
    with_batch_id = with_covering_window(
        batch_payments, batches, PAYEE_KEY, "created_at", "payment_id", "batch_id"
    )
    payout_times = (
        with_confirmation(batches, confirmations)
        .join(
            get_first_published(Topic.PAYOUTS, "batch_id", "payout_sent_at"),
            "batch_id",
            "left",
        )
        .select("batch_id", "payout_sent_at", "confirmed_at")
    )
    batch_assignments = held(with_batch_id.select("payment_id", "batch_id").dropna())
    batched = join_lookup(batch_assignments, payout_times, ["batch_id"])

    traces = payments.select(
        "payment_id", "state", col("created_at").alias("booked_at")
    )
    published = get_first_published(Topic.RECEIVED, "payment_id", "published_at")
    for stage in (published, delivered, posted, batched):
        traces = traces.join(stage, "payment_id", "left")
    return traces.withColumn(
        "total_micros", micros_between("booked_at", "confirmed_at")
    )
