"""Validate normalized submissions against field rules and account status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, lower, when

from tallyrail.functions.columns import with_columns_no_pushdown, first_matching_label
from tallyrail.functions.text import entry, is_blank, strip_whitespace
from tallyrail.model import INSTRUMENT_ENTRIES
from tallyrail.plans.groups import join_reference

# A rule pairs a rejection reason with the condition that triggers it.
Rule = tuple[str, Column]

# Values that the account status cache uses for active and inactive accounts.
ACTIVE_STATUSES = ("1", "true", "active", "enabled")
INACTIVE_STATUSES = ("0", "false", "inactive", "disabled")

CURRENCY_LENGTH = 3
AMOUNT_OVER_LIMIT = "AMOUNT_OVER_LIMIT"


def field_rules() -> list[Rule]:
    """Return rules requiring a currency, a positive amount and the payment rail's instrument."""
    return [
        ("CURRENCY_REQUIRED", is_blank("currency")),
        ("AMOUNT_NOT_POSITIVE", col("amount_minor") <= 0),
        *[
            (
                f"{name.upper()}_REQUIRED",
                (col("source") == rail) & is_blank(entry(name)),
            )
            for rail, name in INSTRUMENT_ENTRIES.items()
        ],
    ]


def account_rules() -> list[Rule]:
    """Return rules requiring a known, active account."""
    status = col("account_status")
    return [
        ("ACCOUNT_REQUIRED", is_blank("account_id")),
        ("ACCOUNT_UNKNOWN", status.isNull()),
        ("ACCOUNT_INACTIVE", status.isin(*INACTIVE_STATUSES)),
        ("ACCOUNT_STATUS_INVALID", ~status.isin(*ACTIVE_STATUSES)),
    ]


def standard_rules() -> list[Rule]:
    """Return the field rules, the account rules and the currency code length check."""
    currency_length_rule = ("CURRENCY_TOO_LONG", length("currency") > CURRENCY_LENGTH)
    return [*field_rules(), *account_rules(), currency_length_rule]


def validate(
    normalized: DataFrame, accounts: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Set each submission's ``reason`` from the first rule it fails, keeping any existing reason.

    Rules can reference the normalized columns and ``account_status`` (trimmed and lowercased).
    """
    statuses = accounts.select(
        "account_id", lower(strip_whitespace("status")).alias("account_status")
    )
    rejection_reason = first_matching_label(
        standard_rules() if rules is None else rules
    )
    joined = join_reference(normalized, statuses, ["account_id"])
    return with_columns_no_pushdown(
        joined, reason=coalesce("reason", rejection_reason)
    ).drop("account_status")


def enforce_limits(validated: DataFrame, limits: DataFrame | None) -> DataFrame:
    """Add ``limit_minor`` to valid submissions and reject those whose amount exceeds it.

    ``limits`` has ``account_id``, ``currency`` and ``limit_minor``; a null key is a wildcard.
    An account's limit for a currency takes precedence, then the currency limit, then the default.
    For duplicate keys the lowest limit applies. If nothing matches, no limit is enforced.
    """
    if limits is None:
        return validated.withColumn("limit_minor", lit(None).cast("bigint"))
    min_limit = F.min("limit_minor")
    global_limits = limits.filter(col("account_id").isNull())
    default_limit = (
        global_limits.filter(col("currency").isNull()).select(min_limit).scalar()
    )
    account_limits = limits.groupBy("account_id", "currency").agg(
        min_limit.alias("own_limit")
    )
    currency_limits = global_limits.groupBy("currency").agg(
        min_limit.alias("currency_limit")
    )
    joined = join_reference(validated, account_limits, ["account_id", "currency"])
    joined = join_reference(joined, currency_limits, ["currency"])
    effective_limit = when(
        col("reason").isNull(), coalesce("own_limit", "currency_limit", default_limit)
    )
    over_limit_reason = when(
        col("amount_minor") > col("limit_minor"), AMOUNT_OVER_LIMIT
    )
    with_limit = joined.withColumn("limit_minor", effective_limit).drop(
        "own_limit", "currency_limit"
    )
    return with_limit.withColumn("reason", coalesce("reason", over_limit_reason))
