"""Rule-based fraud scoring. Scores are for analyst review and never block a payment."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from tallyrail.functions.columns import (
    all_matching_labels,
    first_matching_label,
    is_true,
)
from tallyrail.functions.text import entry
from tallyrail.functions.times import to_micros, micros_between
from tallyrail.plans.groups import Groups
from tallyrail.plans.scans import following, last_non_null, row_number, lag, running_max

RULE_NAMES = ("large_amount", "high_velocity", "new_account")

# The minimum score for each risk level above LOW, in descending order.
RISK_THRESHOLDS = {
    "CRITICAL": Decimal("0.8"),
    "HIGH": Decimal("0.5"),
    "MEDIUM": Decimal("0.2"),
}
ALERT_LEVELS = ("HIGH", "CRITICAL")


@dataclass(frozen=True)
class FraudRules:
    """Thresholds and weights for the three rules. A rule triggers strictly above its threshold."""

    amount_limit: int = 1_000_000
    amount_weight: float = 0.4
    velocity_limit: int = 10
    velocity_gap: timedelta = timedelta(seconds=60)
    velocity_weight: float = 0.5
    new_account_limit: int = 500_000
    new_account_weight: float = 0.3

    def flags(self) -> dict[str, Column]:
        """Build a flag for each rule from ``amount_minor``, ``velocity_count`` and ``is_new``."""
        amount = col("amount_minor")
        return {
            "large_amount": amount > self.amount_limit,
            "high_velocity": col("velocity_count") > self.velocity_limit,
            "new_account": col("is_new") & (amount > self.new_account_limit),
        }

    def score(self) -> Column:
        """Sum the weights of the triggered rules as decimals, capped at 1."""
        weights = (self.amount_weight, self.velocity_weight, self.new_account_weight)
        rule_scores = [
            when(col(name), lit(Decimal(str(weight)))).otherwise(0)
            for name, weight in zip(RULE_NAMES, weights)
        ]
        return least(sum(rule_scores), lit(1))

    def signals(self) -> Column:
        """Return the descriptions of the triggered rules, in rule order."""
        descriptions = (
            "amount exceeds threshold",
            f"velocity: >{self.velocity_limit} txns/min for account",
            "new account with large transaction",
        )
        return all_matching_labels(zip(descriptions, map(col, RULE_NAMES)))


def is_new_account() -> Column:
    """Check whether the metadata shows that the account was opened on the day of the payment."""
    return is_true(entry("account_age_days") == "0")


def select_rule_inputs(
    payments: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Select only the rule inputs and passthrough columns, so that metadata is never shuffled."""
    fields = ["payment_id", "account_id", "amount_minor", "created_at"]
    return payments.select(
        *fields, is_new_account().alias("is_new"), *passthrough_columns
    )


def build_velocity_groups(payments: DataFrame, gap: timedelta) -> Groups:
    """Sessionize each account's payments by time, adding ``session_start`` and ``velocity_count``.

    A session ends when the account is inactive for longer than ``gap``. The count is the payment's
    position within its session.
    """
    is_same_session = micros_between("_before", "created_at") <= to_micros(gap)
    session_boundary = when(
        ~is_true(is_same_session), struct("created_at", "account_position")
    )
    return (
        Groups.of(payments, ["account_id"])
        .ordered_by("created_at", "payment_id")
        .with_scans(account_position=row_number(), _before=lag("created_at"))
        .with_scans(_session=last_non_null(session_boundary))
        .with_columns(
            session_start=col("_session.created_at"),
            velocity_count=col("account_position")
            - col("_session.account_position")
            + 1,
        )
    )


def with_velocity(payments: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``session_start`` and ``velocity_count``, as described in ``build_velocity_groups``."""
    sessionized = build_velocity_groups(payments, gap).rows()
    return sessionized.select(*payments.columns, "session_start", "velocity_count")


def compute_slice_velocity(events: DataFrame, gap: timedelta) -> DataFrame:
    """Count each account's events within a slice in ``record_id`` order, ignoring prior state.

    A session starts when an event is more than ``gap`` past the latest timestamp seen so far, so
    late-arriving events add to the count. Adds ``place`` (the account's row number in the slice),
    ``newest`` (the running maximum timestamp), ``session_start``, ``session_place`` and
    ``is_last``. The account's last row holds all the state that later slices need.
    """
    is_same_session = micros_between("_newest", "created_at") <= to_micros(gap)
    session_boundary = when(~is_true(is_same_session), struct("created_at", "place"))
    return (
        Groups.of(events, ["account_id"])
        .ordered_by("record_id")
        .with_scans(
            place=row_number(),
            _newest=running_max("created_at", inclusive=False),
            _next=following("record_id"),
        )
        .with_scans(_session=last_non_null(session_boundary))
        .rows()
        .select(
            *events.columns,
            "place",
            greatest("_newest", "created_at").alias("newest"),
            col("_session.created_at").alias("session_start"),
            (col("place") - col("_session.place") + 1).alias("session_place"),
            col("_next").isNull().alias("is_last"),
        )
    )


def merge_velocity_counters(slices: DataFrame, gap: timedelta) -> DataFrame:
    """Merge slices in ``slice_no`` order into ``latest_at`` and ``velocity_count`` per account."""
    window = Window.partitionBy("account_id").orderBy("slice_no")
    prior_latest_at = F.max("newest").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(prior_latest_at, "session_start") <= to_micros(gap)
    session_offset = when(
        ~is_true(is_same_session), F.sum("place").over(window) - col("session_place")
    )
    return (
        slices.filter("is_last")
        .withColumn("uncounted", session_offset)
        .groupBy("account_id")
        .agg(
            F.max("newest").alias("latest_at"),
            (F.sum("place") - F.max("uncounted")).alias("velocity_count"),
        )
    )


def apply_prior_velocity(events: DataFrame, gap: timedelta) -> DataFrame:
    """Compute the final ``velocity_count`` for rows from ``compute_slice_velocity``.

    Each row must include its account's counter from before the slice, or nulls if there is none.
    A session in the slice is new only if it also starts more than ``gap`` after that counter's
    ``latest_at``.
    """
    is_same_session = micros_between("latest_at", "session_start") <= to_micros(gap)
    count = when(is_same_session, col("velocity_count") + col("place"))
    return events.withColumn("velocity_count", count.otherwise(col("session_place")))


def with_scores(rule_inputs: DataFrame, rules: FraudRules) -> DataFrame:
    """Add the rule flags, the decimal ``score``, ``risk_level`` and ``signals``."""
    risk_level = first_matching_label(
        [
            (name, col("score") >= threshold)
            for name, threshold in RISK_THRESHOLDS.items()
        ],
        otherwise="LOW",
    )
    return (
        rule_inputs.withColumns(rules.flags())
        .withColumns({"score": rules.score(), "signals": rules.signals()})
        .withColumn("risk_level", risk_level)
    )


def score(payments: DataFrame, rules: FraudRules = FraudRules()) -> DataFrame:
    """Score every payment, computing velocity in ``created_at`` order."""
    return with_scores(
        with_velocity(select_rule_inputs(payments), rules.velocity_gap), rules
    )


def with_empty_review_fields(scored: DataFrame) -> DataFrame:
    """Prepare scores for insertion by adding missing review columns and ``slice_no`` as nulls."""
    missing_columns = {"reviewed_by", "reviewed_at", "slice_no"} - set(scored.columns)
    return scored.withColumns({name: lit(None) for name in sorted(missing_columns)})
