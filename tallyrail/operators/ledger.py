"""Double-entry ledger: postings, balances and reconciliation against payments.

The clearing account holds half of all entries. To avoid skew, entries are always aggregated or
sliced before being sorted or joined by account.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tallyrail.functions.columns import all_matching_labels, map_of
from tallyrail.functions.money import to_wide_decimal, exact_sum, try_cast_to_long
from tallyrail.functions.times import utc_day
from tallyrail.model import CLEARING_ACCOUNT, CREDIT, DEBIT, POSTED_STATES
from tallyrail.plans.groups import Groups
from tallyrail.plans.scans import row_number, running_sum

AMOUNT_NOT_POSITIVE = "AMOUNT_NOT_POSITIVE"

_BALANCE_KEYS = ["account", "currency"]


def is_postable() -> Column:
    """Return whether the amount is positive and can therefore be posted."""
    return col("amount_minor") > 0


def legs(payments: DataFrame, clearing_account: str = CLEARING_ACCOUNT) -> DataFrame:
    """Build two legs per postable payment: debit its account and credit the clearing account."""
    account_by_direction = map_of({DEBIT: "account_id", CREDIT: lit(clearing_account)})
    return payments.filter(is_postable()).select(
        "payment_id",
        explode(account_by_direction).alias("direction", "account"),
        "amount_minor",
        "currency",
        "created_at",
    )


def get_posted_payment_ids(entries: DataFrame) -> DataFrame:
    """Return the ids of payments that have both a debit and a credit."""
    has_both_legs = F.max(_has_direction(DEBIT)) & F.max(_has_direction(CREDIT))
    return (
        entries.groupBy("payment_id")
        .agg(has_both_legs.alias("both"))
        .filter("both")
        .drop("both")
    )


def check_payment_balances(entries: DataFrame) -> DataFrame:
    """Check that each payment and currency has exactly one debit and one credit netting to zero."""
    debit_count = count_if(_has_direction(DEBIT))
    credit_count = count_if(_has_direction(CREDIT))
    net = exact_sum(_signed_amount())
    return (
        _filter_legs(entries)
        .groupBy("payment_id", "currency")
        .agg(
            debit_count.alias("debit_legs"),
            credit_count.alias("credit_legs"),
            try_cast_to_long(net).alias("net_minor"),
            ((debit_count == 1) & (credit_count == 1) & (net == 0)).alias("balanced"),
        )
    )


def find_posting_mismatches(payments: DataFrame, entries: DataFrame) -> DataFrame:
    """Reconcile ledger entries with payments, returning one row per payment and mismatch type."""
    observed = {
        "amounts": col("amount_minor"),
        "currencies": col("currency"),
        "debited": when(_has_direction(DEBIT), col("account")),
        "credited": when(_has_direction(CREDIT), col("account")),
    }
    # Some leg differs from the expected value if and only if the min or the max does.
    ranges = [
        struct(F.min(value).alias("least"), F.max(value).alias("greatest")).alias(name)
        for name, value in observed.items()
    ]
    posted = _filter_legs(entries).groupBy("payment_id").agg(*ranges)

    def has_mismatch(name: str, expected: Column) -> Column:
        return (col(f"{name}.least") != expected) | (
            col(f"{name}.greatest") != expected
        )

    has_leg = col("amounts").isNotNull()
    is_missing_leg = col("debited.least").isNull() | col("credited.least").isNull()
    requires_legs = col("state").isin(*POSTED_STATES)
    wrong_debit_account = has_mismatch("debited", col("account_id"))
    wrong_credit_account = has_mismatch("credited", lit(CLEARING_ACCOUNT))
    mismatches = all_matching_labels(
        [
            ("UNKNOWN_PAYMENT", col("state").isNull()),
            ("MISSING_LEG", requires_legs & is_missing_leg),
            ("UNEXPECTED_LEG", ~requires_legs & has_leg),
            ("WRONG_AMOUNT", has_mismatch("amounts", col("amount_minor"))),
            ("WRONG_CURRENCY", has_mismatch("currencies", col("currency"))),
            (
                "WRONG_ACCOUNT",
                col("state").isNotNull() & (wrong_debit_account | wrong_credit_account),
            ),
        ]
    )
    joined = payments.join(posted, "payment_id", "full")
    return joined.select("payment_id", explode(mismatches).alias("fault"))


def build_statements(entries: DataFrame) -> DataFrame:
    """Build account statements with a line number and running balance for each entry."""
    lines = _filter_legs(entries).select(
        "entry_id",
        *_BALANCE_KEYS,
        "payment_id",
        "created_at",
        _signed_amount().alias("signed"),
    )
    return (
        Groups.of(lines, _BALANCE_KEYS)
        .ordered_by("created_at", "entry_id")
        .with_scans(line_no=row_number(), balance=running_sum("signed"))
        .rows()
        .select(
            "entry_id",
            *_BALANCE_KEYS,
            "payment_id",
            "line_no",
            try_cast_to_long("signed").alias("signed_minor"),
            try_cast_to_long("balance").alias("balance_minor"),
        )
    )


def compute_trial_balance(entries: DataFrame) -> DataFrame:
    """Compute debits, credits and balance per account and currency. Supports streaming input."""
    debits = _sum_by_direction(DEBIT)
    credits = _sum_by_direction(CREDIT)
    return (
        _filter_legs(entries)
        .groupBy(*_BALANCE_KEYS)
        .agg(
            count("*").alias("entry_count"),
            try_cast_to_long(debits).alias("debit_minor"),
            try_cast_to_long(credits).alias("credit_minor"),
            try_cast_to_long(credits - debits).alias("balance_minor"),
            F.max("created_at").alias("last_entry_at"),
        )
    )


def daily_balances(entries: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute daily movements and opening and closing balances from each account's first entry."""
    # Roll earlier entries up into the day before the period, leaving at most one row per account,
    # currency and day.
    booked_on = greatest(utc_day("created_at"), date_sub(lit(first_day), 1))
    daily_totals = (
        _filter_legs(entries)
        .filter(booked_on <= last_day)
        .groupBy(*_BALANCE_KEYS, booked_on.alias("booked_on"))
        .agg(
            _sum_by_direction(DEBIT).alias("debits"),
            _sum_by_direction(CREDIT).alias("credits"),
        )
    )
    balance_window = Window.partitionBy(*_BALANCE_KEYS).orderBy("booked_on")
    balance_intervals = daily_totals.withColumns(
        {
            "closing": F.sum(col("credits") - col("debits")).over(balance_window),
            "until": coalesce(
                date_sub(lead("booked_on").over(balance_window), 1), lit(last_day)
            ),
        }
    )
    has_activity = col("day") == col("booked_on")
    debits = when(has_activity, col("debits")).otherwise(0)
    credits = when(has_activity, col("credits")).otherwise(0)
    return (
        balance_intervals.withColumn("day", explode(sequence("booked_on", "until")))
        .filter(col("day") >= first_day)
        .select(
            *_BALANCE_KEYS,
            "day",
            try_cast_to_long(col("closing") - credits + debits).alias("opening_minor"),
            try_cast_to_long(debits).alias("debit_minor"),
            try_cast_to_long(credits).alias("credit_minor"),
            try_cast_to_long("closing").alias("closing_minor"),
        )
    )


def _has_direction(direction: str) -> Column:
    return col("direction") == direction


def _filter_legs(entries: DataFrame) -> DataFrame:
    return entries.filter(col("direction").isin(DEBIT, CREDIT))


def _signed_amount() -> Column:
    amount = to_wide_decimal("amount_minor")
    return when(_has_direction(CREDIT), amount).otherwise(-amount)


def _sum_by_direction(direction: str) -> Column:
    return exact_sum(when(_has_direction(direction), col("amount_minor")))
