"""Submission intake: classify each submission as rejected, accepted, duplicate or key conflict."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nvl2,
    struct,
    when,
)

from tallyrail.functions.columns import first_matching_label
from tallyrail.functions.ids import stable_uuid
from tallyrail.functions.text import null_to_empty
from tallyrail.functions.times import HOUR, floor_time, add_duration
from tallyrail.model import RAILS, State
from tallyrail.operators.idempotency import KEY_COLUMN, KEY_TTL, assign_keys
from tallyrail.operators.normalize import (
    CANONICAL_FIELDS,
    NORMALIZERS,
    NormalizerRegistry,
    normalize,
    build_raw_map,
    drop_map_keys,
)
from tallyrail.operators.validate import Rule, enforce_limits, standard_rules, validate
from tallyrail.plans.groups import Groups
from tallyrail.plans.hot_keys import find_hot_keys
from tallyrail.plans.ranks import PAGE_SIZE, concat_pages, paginate

ACCEPTED = "ACCEPTED"
DEDUPLICATED = "DEDUPLICATED"
KEY_CONFLICT = "KEY_CONFLICT"


@dataclass(frozen=True)
class IntakePolicy:
    """Configuration for submission intake.

    ``rules`` builds the validation rules; pass ``list`` to disable validation. With
    ``metadata_wins``, a metadata entry overrides the column of the same name. ``dropped_entries``
    are available for validation but are neither stored nor published. ``precedence`` is the sort
    order for submissions that share a key. ``limits`` is passed to ``enforce_limits``; jobs default
    to the store's ``amount_limits``.
    """

    normalizers: NormalizerRegistry = field(default_factory=lambda: NORMALIZERS)
    rules: Callable[[], Sequence[Rule]] = standard_rules
    key_lifetime: timedelta = KEY_TTL
    metadata_wins: bool = True
    dropped_entries: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ("submitted_at", "seq")
    limits: DataFrame | None = None

    def by_arrival(self) -> Self:
        """Return a copy in which keys are claimed in arrival order rather than timestamp order."""
        return replace(self, precedence=("seq", "submitted_at"))


def keys_of(submissions: DataFrame, policy: IntakePolicy = IntakePolicy()) -> DataFrame:
    """Return each submission's key (a placeholder if normalization fails) and ``submitted_at``."""
    normalized = normalize(submissions, policy.normalizers, policy.metadata_wins)
    return assign_keys(normalized).select(
        coalesce(KEY_COLUMN, F.hex("seq")).alias(KEY_COLUMN), "submitted_at"
    )


def prepare_submissions(
    submissions: DataFrame, accounts: DataFrame, policy: IntakePolicy = IntakePolicy()
) -> DataFrame:
    """Normalize and validate submissions and assign their keys. Failed rows get a ``reason``.

    ``sent`` holds the original fields of rows that failed or had a canonical field modified.
    """
    fields = struct(*CANONICAL_FIELDS)
    with_originals = submissions.withColumn("sent", fields)
    normalized = normalize(
        with_originals, policy.normalizers, policy.metadata_wins
    ).withColumn("normalized", col("reason").isNull())
    validated = enforce_limits(
        validate(normalized, accounts, policy.rules()), policy.limits
    )
    keyed = assign_keys(validated).drop("derived")
    is_valid_and_unchanged = col("reason").isNull() & (col("sent") == fields)
    return keyed.withColumns(
        {
            "sent": when(~is_valid_and_unchanged, col("sent")),
            "metadata": drop_map_keys(col("metadata"), policy.dropped_entries),
        }
    )


def assign_outcomes(
    submissions: DataFrame,
    accounts: DataFrame,
    payments: DataFrame,
    policy: IntakePolicy = IntakePolicy(),
    keep_metadata: bool = True,
) -> DataFrame:
    """Validate each submission and add its ``outcome`` and acknowledgement columns.

    A key is held by the booked payment that uses it, or else by its first valid submission, which
    is accepted. Other submissions with that key are duplicates within the holder's TTL and
    conflicts after it. Rejected submissions do not claim a key, so a corrected retry can succeed.
    ``holder_seq`` identifies the holder, or ``booked_payment_id`` if its submission is unknown.
    """
    prepared = prepare_submissions(submissions, accounts, policy)
    if not keep_metadata:
        prepared = prepared.drop("metadata")
    is_valid = col("reason").isNull()
    # Give each rejected row a unique key so that they do not form one skewed group.
    keyed = prepared.withColumn(
        KEY_COLUMN, when(is_valid, col(KEY_COLUMN)).otherwise(F.hex("seq"))
    )
    earliest_payment = F.min(
        struct("created_at", "payment_id", "submission_seq")
    ).alias("booked")
    booked = payments.groupBy(KEY_COLUMN).agg(earliest_payment)
    hot_keys = find_hot_keys(submissions, [KEY_COLUMN], partial(keys_of, policy=policy))
    with_candidates = (
        Groups.of(keyed, [KEY_COLUMN], like=hot_keys)
        .with_totals(first=F.min(when(is_valid, struct(*policy.precedence))))
        .join(booked)
        .rows()
    )
    holder_seq = nvl2("booked", "booked.submission_seq", "first.seq")
    with_holder = with_candidates.withColumns(
        {
            KEY_COLUMN: when(is_valid, col(KEY_COLUMN)),
            "holder_seq": when(is_valid, holder_seq),
            "booked_payment_id": when(
                is_valid & holder_seq.isNull(), col("booked.payment_id")
            ),
        }
    )
    claimed_at = coalesce("booked.created_at", "first.submitted_at")
    dedup_outcome = first_matching_label(
        [
            (ACCEPTED, col("booked").isNull() & (col("first.seq") == col("seq"))),
            (
                DEDUPLICATED,
                col("submitted_at") < add_duration(claimed_at, policy.key_lifetime),
            ),
        ],
        otherwise=KEY_CONFLICT,
    )
    is_acknowledged = col("outcome").isin(ACCEPTED, DEDUPLICATED)
    payment_id = coalesce(
        "booked.payment_id", stable_uuid("payment", KEY_COLUMN, "holder_seq")
    )
    return (
        with_holder.withColumn("outcome", coalesce("reason", dedup_outcome))
        .withColumns(
            {
                "payment_id": when(is_acknowledged, payment_id),
                "state": when(is_acknowledged, State.RECEIVED),
                "received_at": when(is_acknowledged, col("submitted_at")),
            }
        )
        .drop("reason", "first", "booked")
    )


def get_accepted_payments(
    outcomes: DataFrame, policy: IntakePolicy = IntakePolicy()
) -> DataFrame:
    """Convert accepted submissions to VALIDATED payments, using the raw map as their metadata."""
    accepted = outcomes.filter(col("outcome") == ACCEPTED)
    return _restore_original_fields(
        accepted.withColumn("canonical", struct(*CANONICAL_FIELDS))
    ).select(
        "payment_id",
        "canonical.*",
        lit(State.VALIDATED).alias("state"),
        "schema_version",
        drop_map_keys(
            build_raw_map(policy.metadata_wins), policy.dropped_entries
        ).alias("metadata"),
        col("submitted_at").alias("created_at"),
        col("submitted_at").alias("updated_at"),
        col("seq").alias("submission_seq"),
    )


def get_rejected_submissions(outcomes: DataFrame) -> DataFrame:
    """Return submissions that have no payment id, with their original fields and ``reason``."""
    rejected = outcomes.filter(col("payment_id").isNull())
    return _restore_original_fields(rejected).withColumnRenamed("outcome", "reason")


def paginate_batch_calls(
    acknowledgements: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each batch call's payment ids in arrival order."""
    batch_payments = acknowledgements.dropna(subset=["call_id", "payment_id"])
    return paginate(batch_payments, ["call_id"], "seq", "payment_id", page_size)


def summarize_batch_calls(acknowledgements: DataFrame) -> DataFrame:
    """Return each batch call's outcome counts and its payment ids in arrival order.

    All ids for a call must fit in one row. Use ``paginate_batch_calls`` for larger calls.
    """
    batch_acks = acknowledgements.filter(col("call_id").isNotNull())
    outcome = col("outcome")
    counts = batch_acks.groupBy("call_id").agg(
        count_if(outcome == ACCEPTED).alias("accepted"),
        count_if(outcome == DEDUPLICATED).alias("deduplicated"),
        count_if(~outcome.isin(ACCEPTED, DEDUPLICATED)).alias("rejected"),
    )
    payment_ids = concat_pages(
        paginate_batch_calls(batch_acks), ["call_id"], "payment_ids"
    )
    return counts.join(payment_ids, "call_id", "left").withColumn(
        "payment_ids", null_to_empty("payment_ids")
    )


def compute_hourly_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute submission, failure and deduplication counts and rates per hour and rail."""
    rail = (
        when(col("source").isin(*RAILS), col("source")).otherwise("OTHER").alias("rail")
    )
    hour_start = floor_time("submitted_at", HOUR).alias("hour_start")
    outcome = col("outcome")
    submitted = col("submitted")
    is_valid = outcome.isin(ACCEPTED, DEDUPLICATED, KEY_CONFLICT)
    counts = (
        _restore_original_fields(outcomes)
        .groupBy(hour_start, rail)
        .agg(
            count("*").alias("submitted"),
            count_if(outcome == ACCEPTED).alias("accepted"),
            count_if(outcome == DEDUPLICATED).alias("deduplicated"),
            count_if(outcome == KEY_CONFLICT).alias("key_conflicts"),
            count_if(~col("normalized")).alias("normalize_failures"),
            count_if(col("normalized") & ~is_valid).alias("validation_failures"),
        )
    )
    return counts.withColumns(
        {
            "per_second": submitted / HOUR.total_seconds(),
            "validation_failure_rate": col("validation_failures") / submitted,
            "dedup_rate": col("deduplicated") / submitted,
        }
    )


def _restore_original_fields(prepared: DataFrame) -> DataFrame:
    original_fields = coalesce("sent", struct(*CANONICAL_FIELDS))
    return prepared.withColumns(
        {name: original_fields[name] for name in CANONICAL_FIELDS}
    )
