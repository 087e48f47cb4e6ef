"""Look up, restore, audit and sample booked payments."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    nvl2,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
)

from tallyrail.functions.columns import ceil_div, first_matching_label, map_of
from tallyrail.functions.money import exact_sum, try_cast_to_long
from tallyrail.functions.text import (
    payment_instrument,
    is_non_empty,
    null_to_empty,
    empty_to_null,
)
from tallyrail.functions.times import to_micros, micros_between, utc_day
from tallyrail.model import STATES, State
from tallyrail.operators.idempotency import KEY_COLUMN
from tallyrail.operators.normalize import drop_map_keys
from tallyrail.plans.groups import Groups, join_lookup
from tallyrail.plans.scans import lag
from tallyrail.sources.scratch import held
from tallyrail.sources.tables import PAYMENTS

BY_PAYMENT_ID = "PAYMENT_ID"
BY_IDEMPOTENCY_KEY = "IDEMPOTENCY_KEY"
BOOKED = "BOOKED"

REPEAT_CHARGE_SPAN = timedelta(minutes=5)


class PaymentLookup(Protocol):
    """Fetches payments by payment id or idempotency key."""

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Return the full payment rows whose ``payment_id`` appears in ``df``."""

    def holding(self, df: DataFrame) -> DataFrame:
        """Look up payments by idempotency key, returning at least key, id and ``created_at``."""


def find_payments(requests: DataFrame, payments: PaymentLookup) -> DataFrame:
    """Return one row per request and key, with ``key_kind``, ``found`` and all payment columns."""
    keys = map_of({BY_PAYMENT_ID: lower("payment_id"), BY_IDEMPOTENCY_KEY: KEY_COLUMN})
    lookups = requests.select("request_id", explode(keys).alias("key_kind", "key"))
    joined = _join_payments_by_key(lookups.filter(is_non_empty("key")), payments)
    return joined.withColumn("found", col("payment_id").isNotNull()).drop("key")


def get_statuses(requests: DataFrame, payments: PaymentLookup) -> DataFrame:
    """Return each request's payment state. Payment id takes precedence over idempotency key."""
    kind = when(is_non_empty("payment_id"), BY_PAYMENT_ID).otherwise(BY_IDEMPOTENCY_KEY)
    key = coalesce(empty_to_null(lower("payment_id")), empty_to_null(KEY_COLUMN))
    lookups = requests.select("request_id", kind.alias("key_kind"), key.alias("key"))
    outcome = first_matching_label(
        [("NO_KEY", col("key").isNull()), ("FOUND", col("payment_id").isNotNull())],
        otherwise="NOT_FOUND",
    )
    return _join_payments_by_key(lookups, payments).select(
        "request_id", outcome.alias("outcome"), "payment_id", "state", "updated_at"
    )


def get_statuses_as_of_request(
    statuses: DataFrame, prior_changes: DataFrame, new_changes: DataFrame
) -> DataFrame:
    """Adjust ``get_statuses`` results to the state as of each request and add ``changes_seen``.

    ``statuses`` reflects ``prior_changes`` but not ``new_changes``. A payment changes at most a few
    times, so its history fits in one row regardless of how many requests reference it.
    """
    change = struct(
        "request_id",
        "is_new",
        struct(col("from_state").alias("state"), col("from_time").alias("at")).alias(
            "was"
        ),
        struct(col("to_state").alias("state"), col("to_time").alias("at")).alias(
            "became"
        ),
    )
    all_changes = prior_changes.selectExpr("*", "false AS is_new").unionByName(
        new_changes.selectExpr("*", "true AS is_new")
    )
    sorted_changes = sort_array(collect_list(change))
    histories = all_changes.groupBy("payment_id").agg(sorted_changes.alias("changes"))
    visible = F.filter("changes", lambda x: x["request_id"] <= col("request_id"))
    last_change = try_element_at(visible, lit(-1))
    next_change = get("changes", F.size(visible))
    snapshot = coalesce(
        next_change["was"], when(last_change["is_new"], last_change["became"])
    )
    return join_lookup(statuses, histories, ["payment_id"]).withColumns(
        {
            "state": coalesce(snapshot["state"], "state"),
            "updated_at": coalesce(snapshot["at"], "updated_at"),
            "changes_seen": nvl2(
                "payment_id", greatest(F.size(visible), lit(0)), lit(None)
            ),
        }
    )


def evaluate_restores(first_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Determine whether each payment's first event can be booked without duplicating a key."""
    existing_ids = payments.select("payment_id", lit(True).alias("id_booked"))
    existing_keys = payments.select(
        KEY_COLUMN, lit(True).alias("key_booked")
    ).distinct()
    keyed = first_events.withColumn(KEY_COLUMN, null_to_empty(KEY_COLUMN))
    is_new = col("id_booked").isNull()
    candidates = (
        Groups.of(
            keyed.join(existing_ids, "payment_id", "left"), [KEY_COLUMN], like=keyed
        )
        .with_totals(first_record=F.min(when(is_new, col("record_id"))))
        .join(existing_keys)
        .rows()
    )
    outcome = first_matching_label(
        [
            ("ID_BOOKED", col("id_booked")),
            ("KEY_BOOKED", col("key_booked")),
            ("KEY_REPEATED", col("record_id") > col("first_record")),
        ],
        otherwise=BOOKED,
    )
    return candidates.select(*keyed.columns, outcome.alias("outcome"))


def events_to_payments(valid_events: DataFrame) -> DataFrame:
    """Convert valid received events to the payments table schema."""
    state = col("state")
    return PAYMENTS.conform(
        valid_events.withColumns(
            {
                KEY_COLUMN: null_to_empty(KEY_COLUMN),
                "source": null_to_empty("source"),
                "state": when(state.isin(*STATES), state).otherwise(State.VALIDATED),
                "schema_version": coalesce(
                    col("schema_version").try_cast("int"), lit(1)
                ),
                "updated_at": col("created_at"),
                "submission_seq": lit(None),
            }
        )
    )


def find_duplicate_bookings(payments: DataFrame) -> DataFrame:
    """Find payments that duplicate a rail transaction already booked under another key."""
    txn_keys = ["source", "external_txn_id", "account_id", "amount_minor", "currency"]
    booked = payments.filter(is_non_empty("external_txn_id")).select(
        *txn_keys, "created_at", "payment_id"
    )
    first_booking = F.min(struct("created_at", "payment_id"))
    with_original = (
        Groups.of(booked, txn_keys).with_totals(original=first_booking).rows()
    )
    return _with_earlier_payment(
        with_original.filter("payment_id <> original.payment_id"), "original"
    )


def find_repeat_charges(
    payments: DataFrame, within: timedelta = REPEAT_CHARGE_SPAN
) -> DataFrame:
    """Find repeat charges of the same amount to an instrument less than ``within`` apart."""
    charge_keys = ["account_id", "instrument", "amount_minor", "currency"]
    charges = (
        payments.filter(col("state") != State.FAILED)
        .withColumn("instrument", payment_instrument())
        .select(*charge_keys, "created_at", "payment_id")
        .dropna(subset="instrument")
    )
    ordered = Groups.of(charges, charge_keys).ordered_by("created_at", "payment_id")
    lagged = ordered.with_scans(previous=lag(struct("created_at", "payment_id"))).rows()
    return _with_earlier_payment(lagged, "previous").filter(
        col("gap_micros") < to_micros(within)
    )


def sample_for_audit(
    payments: DataFrame, one_in_n: int = 50, salt: str = "audit:"
) -> DataFrame:
    """Take a deterministic sample, stratified by rail and state, of the lowest salted id hashes.

    Hashes are uniformly distributed, so counting rows per hash prefix locates each stratum's
    cutoff. Only payments up to that cutoff are shuffled and ranked.
    """
    stratum_keys = ["source", "state"]
    bucket_keys = [*stratum_keys, "digits"]
    hashed = payments.withColumn("hash", sha2(concat(lit(salt), "payment_id"), 256))
    hashed = hashed.withColumn("digits", substring("hash", 1, 4))
    stratum_window = Window.partitionBy(*stratum_keys)
    size = F.sum("count").over(stratum_window)
    offset = F.sum("count").over(stratum_window.orderBy("digits")) - col("count")
    buckets = (
        hashed.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {"stratum_size": size, "before": offset, "quota": ceil_div(size, one_in_n)}
        )
        .filter(col("before") < col("quota"))
    )
    rank = col("before") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("hash")
    )
    weight = (col("stratum_size") / col("quota")).alias("weight")
    return (
        hashed.join(held(buckets), bucket_keys)
        .withColumn("place", rank)
        .filter(col("place") <= col("quota"))
        .select(
            "payment_id",
            *stratum_keys,
            "amount_minor",
            "currency",
            "stratum_size",
            weight,
        )
    )


def redact_metadata(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the given metadata keys, adding ``day`` and a count of ``dropped`` entries."""
    redacted = drop_map_keys(col("metadata"), keys)
    num_dropped = coalesce(F.size("metadata") - F.size(redacted), lit(0))
    return payments.withColumns(
        {"metadata": redacted, "dropped": num_dropped, "day": utc_day("created_at")}
    )


def count_by_state(payments: DataFrame) -> DataFrame:
    """Return the payment count, total amount and oldest update per state, rail and currency."""
    return payments.groupBy("state", "source", "currency").agg(
        count("*").alias("payment_count"),
        try_cast_to_long(exact_sum("amount_minor")).alias("total_minor"),
        F.min("updated_at").alias("oldest_change_at"),
    )


def _join_payments_by_key(lookups: DataFrame, payments: PaymentLookup) -> DataFrame:
    """Left join ``(key_kind, key)`` rows to their matching payment.

    Idempotency keys are resolved to payment ids first, so full payment rows are joined only once.
    """
    first_id = F.min(struct("created_at", "payment_id"))["payment_id"].alias(
        "payment_id"
    )
    is_id = col("key_kind") == BY_PAYMENT_ID
    keys = held(lookups.filter(~is_id).select(col("key").alias(KEY_COLUMN)).distinct())
    ids_by_key = (
        payments.holding(keys).groupBy(col(KEY_COLUMN).alias("key")).agg(first_id)
    )
    by_id = lookups.filter(is_id).withColumn("payment_id", col("key"))
    resolved = held(
        by_id.unionByName(join_lookup(lookups.filter(~is_id), ids_by_key, ["key"]))
    )
    matched = payments.with_ids(resolved)
    matched_id = when(col("state").isNotNull(), col("payment_id"))
    return join_lookup(resolved, matched, ["payment_id"]).withColumn(
        "payment_id", matched_id
    )


def _with_earlier_payment(df: DataFrame, struct_col: str) -> DataFrame:
    """Select each payment with the id of, and time since, the earlier payment in ``struct_col``."""
    return df.select(
        "payment_id",
        col(f"{struct_col}.payment_id").alias(f"{struct_col}_payment_id"),
        "account_id",
        "amount_minor",
        "currency",
        micros_between(f"{struct_col}.created_at", "created_at").alias("gap_micros"),
    )
