"""Group captured payments into settlement batches and reconcile batches from earlier runs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyrail.functions.columns import ColumnOrName
from tallyrail.functions.ids import stable_uuid
from tallyrail.functions.money import to_wide_decimal, exact_sum, try_cast_to_long
from tallyrail.functions.times import HOUR, floor_time, timestamp_literal, add_duration
from tallyrail.model import BATCHED_STATES, BatchStatus, State
from tallyrail.plans.intervals import (
    find_overlapping_pairs,
    sum_within_windows,
    with_covering_window,
)
from tallyrail.plans.ranks import concat_pages, paginate
from tallyrail.sources.scratch import checkpoint_dataframe
from tallyrail.sources.tables import SETTLEMENT_BATCHES

PAYEE_KEY = ["account_id", "currency"]
BATCH_KEY = [*PAYEE_KEY, "window_start", "window_end"]


@dataclass(frozen=True)
class Schedule:
    """Tumbling windows of length ``size``, aligned to the Unix epoch plus ``offset``.

    A window is due ``buffer`` after its end, a grace period for in-flight captures. It closes at
    the first multiple of ``tick`` at or after its due time.
    """

    size: timedelta = HOUR
    buffer: timedelta = timedelta(minutes=5)
    offset: timedelta = timedelta(0)
    tick: timedelta = timedelta.resolution

    def __post_init__(self):
        if min(self.size, self.tick) <= timedelta(0) or self.buffer < timedelta(0):
            raise ValueError(
                "a window needs a positive size and tick, and no negative buffer"
            )

    def window_start(self, timestamp: ColumnOrName) -> Column:
        """Return the start of the window containing ``timestamp``."""
        return floor_time(timestamp, self.size, self.offset)

    def with_windows(
        self, df: DataFrame, timestamp: ColumnOrName = "created_at"
    ) -> DataFrame:
        """Add ``window_start`` and ``window_end`` for the window containing ``timestamp``."""
        with_start = df.withColumn("window_start", self.window_start(timestamp))
        return with_start.withColumn(
            "window_end", add_duration("window_start", self.size)
        )

    def is_due(self, as_of: datetime) -> Column:
        """Return whether a row's window is eligible for settlement at ``as_of``."""
        return col("window_end") <= self.closed_by(timestamp_literal(as_of))

    def closed_by(self, timestamp: Column) -> Column:
        """Return the end of the latest closed window as of ``timestamp``."""
        return self.window_start(
            add_duration(floor_time(timestamp, self.tick), -self.buffer)
        )

    def closes_at(self) -> Column:
        """Return the tick at which a row's window closes."""
        upper_bound = add_duration(
            "window_end", self.buffer + self.tick - timedelta.resolution
        )
        return floor_time(upper_bound, self.tick)

    def is_late(self) -> Column:
        """Return whether a payment was captured at or after its window's closing time."""
        return col("updated_at") >= self.closes_at()


def filter_captured(payments: DataFrame) -> DataFrame:
    """Return captured payments, which are awaiting settlement."""
    return payments.filter(col("state") == State.CAPTURED)


def batch_aggregates() -> list[Column]:
    """Return the aggregate expressions for a batch. The total is null on 64-bit overflow."""
    return [
        try_cast_to_long(exact_sum("amount_minor")).alias("total_minor"),
        count("*").alias("txn_count"),
    ]


def batch_id() -> Column:
    """Return a deterministic batch ID derived from the account, currency and window."""
    return stable_uuid(
        "batch", *PAYEE_KEY, unix_micros("window_start"), unix_micros("window_end")
    )


def to_pending_batches(batch_totals: DataFrame, created_at: Column) -> DataFrame:
    """Convert aggregated totals to PENDING rows conforming to the batches table schema."""
    batch_columns = {
        "batch_id": batch_id(),
        "status": lit(BatchStatus.PENDING),
        "created_at": created_at,
    }
    return SETTLEMENT_BATCHES.conform(batch_totals.withColumns(batch_columns))


def paginate_period_payments(
    payments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Paginate the sorted IDs of a period's captured payments per account and currency."""
    return paginate(
        _filter_period_payments(payments, start, end),
        PAYEE_KEY,
        "payment_id",
        "payment_id",
    )


def compute_period_totals(
    payments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return total, count and sorted IDs of a period's captured payments per account and currency.

    All IDs for an account must fit in one row. Use ``paginate_period_payments`` if they might not.
    """
    payment_ids = concat_pages(
        paginate_period_payments(payments, start, end), PAYEE_KEY, "payment_ids"
    )
    return (
        _filter_period_payments(payments, start, end)
        .groupBy(*PAYEE_KEY)
        .agg(*batch_aggregates())
        .join(payment_ids, PAYEE_KEY)
    )


def assign_capture_windows(
    payments: DataFrame, transition_log: DataFrame, schedule: Schedule
) -> DataFrame:
    """Assign captured payments to windows by their first logged capture time."""
    first_captures = (
        transition_log.filter(col("to_state") == State.CAPTURED)
        .groupBy("payment_id")
        .agg(F.min("created_at").alias("captured_at"))
    )
    with_capture_time = filter_captured(payments).join(
        first_captures, "payment_id", "left"
    )
    return schedule.with_windows(
        with_capture_time, coalesce("captured_at", "updated_at")
    )


def assign_open_windows(
    payments: DataFrame, batches: DataFrame, schedule: Schedule
) -> DataFrame:
    """Assign each captured payment to its earliest eligible window.

    An eligible window does not precede the payment's creation, was not yet due at capture time,
    and starts at or after the settlement watermark.
    """
    round_up_offset = schedule.size - timedelta(microseconds=1)
    earliest_eligible = greatest(
        "created_at",
        add_duration("updated_at", -schedule.buffer),
        add_duration(_get_settlement_watermark(batches), round_up_offset),
    )
    return schedule.with_windows(filter_captured(payments), earliest_eligible)


def find_missed_payments(payments: DataFrame, batches: DataFrame) -> DataFrame:
    """Find captured payments behind the settlement watermark, with their covering batch, if any."""
    missed = (
        filter_captured(payments)
        .filter(col("created_at") < _get_settlement_watermark(batches))
        .select("payment_id", *PAYEE_KEY, "amount_minor", "created_at")
    )
    with_batch = with_covering_window(
        missed, batches, PAYEE_KEY, "created_at", "payment_id", "batch_id"
    )
    cause = when(col("batch_id").isNull(), "NO_BATCH").otherwise("MISSED_BATCH")
    return with_batch.select(*missed.columns, cause.alias("cause"), "batch_id")


def find_total_mismatches(payments: DataFrame, batches: DataFrame) -> DataFrame:
    """Find batches whose count or total does not match the settled payments in their window."""
    recomputed = sum_within_windows(
        batches.select("batch_id", *BATCH_KEY, "txn_count", "total_minor"),
        payments.filter(col("state").isin(*BATCHED_STATES)),
        PAYEE_KEY,
        "created_at",
        "payment_id",
        {
            "member_count": lit(1).cast("bigint"),
            "member_minor": to_wide_decimal("amount_minor"),
        },
    )
    return recomputed.filter(
        "txn_count <> member_count OR total_minor <> member_minor"
    ).select(
        "batch_id",
        "txn_count",
        "member_count",
        "total_minor",
        try_cast_to_long("member_minor").alias("member_minor"),
    )


def find_overlapping_batches(payments: DataFrame, batches: DataFrame) -> DataFrame:
    """Find batch pairs with overlapping windows and count the payments both could have paid."""
    overlaps = find_overlapping_pairs(batches, PAYEE_KEY, "batch_id").selectExpr(
        "least(earlier.batch_id, later.batch_id) AS batch_id",
        "greatest(earlier.batch_id, later.batch_id) AS other_batch_id",
        *PAYEE_KEY,
        "later.window_start AS window_start",
        "least(earlier.window_end, later.window_end) AS window_end",
    )
    return sum_within_windows(
        checkpoint_dataframe(overlaps),
        payments.filter(col("state").isin(*BATCHED_STATES)),
        PAYEE_KEY,
        "created_at",
        "payment_id",
        {"shared_payments": lit(1).cast("bigint")},
    ).withColumnsRenamed({"window_start": "overlap_start", "window_end": "overlap_end"})


def _filter_period_payments(
    payments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return captured payments created in the half-open interval ``[start, end)``."""
    created_at = col("created_at")
    return filter_captured(payments).filter(
        (created_at >= timestamp_literal(start)) & (created_at < timestamp_literal(end))
    )


def _get_settlement_watermark(batches: DataFrame) -> Column:
    """Return the latest batch ``window_end`` as a literal, or null if there are no batches."""
    watermark_micros = batches.agg(F.max(unix_micros("window_end"))).first()[0]
    return timestamp_micros(lit(watermark_micros).cast("bigint"))
