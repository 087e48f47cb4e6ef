"""Payment lifecycle: validate and apply state transitions, and analyze the audit log."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tallyrail.functions.columns import (
    all_matching_labels,
    first_matching_label,
    is_true,
)
from tallyrail.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    micros_between,
    intervals_between,
    utc_day,
)
from tallyrail.model import NEXT_STATES, UNPOSTED_STATES, State, Topic
from tallyrail.operators.ledger import get_posted_payment_ids
from tallyrail.plans.groups import Groups
from tallyrail.plans.ranks import percentile, rank_values
from tallyrail.plans.scans import following, row_number, lag
from tallyrail.sources.scratch import checkpoint_dataframe
from tallyrail.sources.tables import TRANSITION_REQUESTS

APPLIED = "APPLIED"
ILLEGAL = "ILLEGAL"
NOT_FOUND = "NOT_FOUND"
REPEAT = "REPEAT"
STALE = "STALE"

BY_REQUEST_TIME = ("requested_at", "request_id")
BY_ARRIVAL = ("request_id",)

_LOG_ORDER = ("created_at", "transition_id")


def is_legal() -> Column:
    """Return whether the transition from ``from_state`` to ``to_state`` is allowed. Never null."""
    legal = lit(False)
    for state, targets in NEXT_STATES.items():
        legal |= (col("from_state") == state) & col("to_state").isin(*targets)
    return is_true(legal)


def check_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add a ``legal`` flag, ignoring the payment's current state."""
    transitions = requests.select("request_id", "from_state", "to_state").distinct()
    return transitions.withColumn("legal", is_legal())


def evaluate_transition_requests(
    requests: DataFrame, payments: DataFrame, order: tuple[str, ...] = BY_REQUEST_TIME
) -> DataFrame:
    """Evaluate each payment's requests in order as compare-and-set operations on its state.

    Adds ``outcome`` and ``state_after``. The state machine is acyclic, so only a few requests per
    payment can apply. Each is the first eligible request after the previously applied one, found
    with a min aggregate. Requests are never collected into a list, even during a retry storm.
    """
    deduplicated = TRANSITION_REQUESTS.conform(requests).distinct()
    stored_states = payments.select("payment_id", col("state").alias("stored_state"))
    groups = (
        Groups.of(deduplicated, ["payment_id"], like=requests)
        .join(stored_states)
        .with_columns(legal=is_legal(), turn=struct(*order))
    )
    sort_key = col("turn")
    state = col("stored_state")
    is_later = lit(True)
    state_after, is_applied = state, lit(False)
    for step in range(_longest_path(State.RECEIVED)):
        is_eligible = col("legal") & is_later & (col("from_state") == state)
        step_col = f"step_{step}"
        groups = groups.with_totals(
            **{step_col: F.min(when(is_eligible, struct(sort_key, "to_state")))}
        )
        state = col(f"{step_col}.to_state")
        applied_sort_key = col(f"{step_col}.turn")
        is_later = sort_key > applied_sort_key
        is_applied |= sort_key == applied_sort_key
        state_after = when(sort_key >= applied_sort_key, state).otherwise(state_after)
    outcome = first_matching_label(
        [
            (ILLEGAL, ~col("legal")),
            (NOT_FOUND, col("stored_state").isNull()),
            (APPLIED, is_applied),
        ],
        otherwise=STALE,
    )
    return groups.rows().select(
        *TRANSITION_REQUESTS.columns,
        outcome.alias("outcome"),
        state_after.alias("state_after"),
    )


def applied_changes(evaluated_requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Return applied requests with each state's start time. Assumes ``BY_ARRIVAL`` evaluation."""
    applied = evaluated_requests.filter(col("outcome") == APPLIED)
    previous_requested_at = F.lag("requested_at").over(
        Window.partitionBy("payment_id").orderBy(*BY_ARRIVAL)
    )
    return applied.join(
        payments.select("payment_id", "updated_at"), "payment_id"
    ).withColumns(
        {
            "from_time": coalesce(previous_requested_at, "updated_at"),
            "to_time": col("requested_at"),
        }
    )


def evaluate_captures(
    payments: DataFrame, entries: DataFrame, failed_writes: DataFrame
) -> DataFrame:
    """Evaluate transitions to CAPTURED for posted payments and to FAILED for failed ledger writes.

    Only VALIDATED payments transition. A successful posting takes precedence over a failed write.
    """
    posted = get_posted_payment_ids(entries).withColumn("posted", lit(True))
    target_expr = when(F.max("posted"), State.CAPTURED).otherwise(State.FAILED)
    targets = (
        posted.unionByName(
            failed_writes.select("payment_id", lit(False).alias("posted"))
        )
        .groupBy("payment_id")
        .agg(target_expr.alias("target_state"))
    )
    state = col("state")
    target_state = col("target_state")
    can_transition = state == State.VALIDATED
    outcome = first_matching_label(
        [
            (NOT_FOUND, state.isNull()),
            (APPLIED, can_transition),
            (REPEAT, state == target_state),
        ],
        otherwise=STALE,
    )
    return targets.join(payments, "payment_id", "left").select(
        "payment_id",
        target_state,
        outcome.alias("outcome"),
        when(can_transition, target_state).otherwise(state).alias("state_after"),
    )


def changes(
    payments: DataFrame,
    from_state: str,
    to_state: Column | str,
    changed_at: Column,
    batch_id_col: str | None = None,
) -> DataFrame:
    """Build a state transition audit row for each payment, optionally with a batch id."""
    return payments.select(
        "payment_id",
        lit(from_state).alias("from_state"),
        lit(to_state).alias("to_state"),
        changed_at.alias("created_at"),
        (col(batch_id_col) if batch_id_col else lit(None).cast("string")).alias(
            "batch_id"
        ),
    )


def build_timelines(audit_log: DataFrame) -> DataFrame:
    """Build each payment's state history, with a step number and validity interval per row."""
    transitions = _group_by_payment(audit_log, "to_state").with_scans(
        step_no=row_number(), valid_to=following("created_at")
    )
    return transitions.rows().selectExpr(
        "transition_id",
        "payment_id",
        "step_no",
        "to_state AS state",
        "created_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def find_log_violations(audit_log: DataFrame, payments: DataFrame) -> DataFrame:
    """Check the audit log against the state machine and stored payment states.

    Returns one row per payment and violation type.
    """
    transitions = _group_by_payment(audit_log, "from_state", "to_state").with_scans(
        before=lag("to_state")
    )
    from_state = col("from_state")
    previous_state = col("before")
    log_summary = (
        transitions.rows()
        .groupBy("payment_id")
        .agg(
            F.max(from_state.isNotNull() & ~is_legal()).alias("illegal"),
            F.max(
                previous_state.isNotNull() & ~from_state.eqNullSafe(previous_state)
            ).alias("broken"),
            max_by("to_state", struct(*_LOG_ORDER)).alias("last_state"),
        )
    )
    violations = all_matching_labels(
        [
            ("NO_LOG", col("last_state").isNull()),
            ("UNKNOWN_PAYMENT", col("state").isNull()),
            ("ILLEGAL_STEP", col("illegal")),
            ("BROKEN_CHAIN", col("broken")),
            ("STATE_MISMATCH", col("last_state") != col("state")),
        ]
    )
    joined = log_summary.join(payments, "payment_id", "full")
    return joined.select("payment_id", explode(violations).alias("fault"))


def compute_daily_state_counts(
    audit_log: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count payments by their end-of-day state in the audit log for each day of the period."""
    day = greatest(utc_day("created_at"), lit(first_day))
    end_of_day_states = (
        audit_log.filter(day <= last_day)
        .groupBy("payment_id", day.alias("since"))
        .agg(max_by("to_state", struct(*_LOG_ORDER)).alias("state"))
    )
    # Each payment now has at most one row per day, so the window partitions are small.
    next_change = lead("since").over(Window.partitionBy("payment_id").orderBy("since"))
    state_intervals = end_of_day_states.withColumn(
        "until", coalesce(date_sub(next_change, 1), lit(last_day))
    )
    return (
        state_intervals.groupBy("state", "since", "until")
        .count()
        .withColumn("day", explode(sequence("since", "until")))
        .groupBy("day", "state")
        .agg(F.sum("count").alias("payment_count"))
    )


def compute_dwell_times(audit_log: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute frequencies and exact dwell time percentiles per rail and state transition."""
    with_previous = (
        _group_by_payment(audit_log, "to_state")
        .with_scans(before=lag(struct("to_state", "created_at")))
        .join(payments.select("payment_id", "source"), "inner")
        .rows()
    )
    transitions = with_previous.filter(col("before").isNotNull()).select(
        "transition_id",
        "source",
        col("before.to_state").alias("state"),
        col("to_state").alias("next_state"),
        micros_between("before.created_at", "created_at").alias("wait"),
    )
    group_keys = ["source", "state", "next_state"]
    count = F.count("*")
    return (
        rank_values(
            Groups.of(checkpoint_dataframe(transitions), group_keys),
            "wait",
            "transition_id",
        )
        .rows()
        .groupBy(*group_keys)
        .agg(
            count.alias("moves"),
            (count / F.sum(count).over(Window.partitionBy("source", "state"))).alias(
                "move_share"
            ),
            percentile("wait", 50).alias("p50_micros"),
            percentile("wait", 95).alias("p95_micros"),
            F.max("wait").alias("max_micros"),
        )
    )


def stuck_payments(
    payments: DataFrame,
    outbox: DataFrame,
    entries: DataFrame,
    as_of: datetime,
    idle_timeout: timedelta = DAY,
) -> DataFrame:
    """Find payments still uncaptured after ``idle_timeout`` and the ``stage`` each is stuck at."""
    stuck = payments.filter(
        col("state").isin(*UNPOSTED_STATES)
        & (col("updated_at") < timestamp_literal(as_of - idle_timeout))
    )
    publish_counts = (
        outbox.filter(col("topic") == Topic.RECEIVED)
        .groupBy(col("aggregate_id").alias("payment_id"))
        .agg(F.count("published_at").alias("published"))
    )
    posted = get_posted_payment_ids(entries).withColumn("posted", lit(True))
    stage = first_matching_label(
        [
            ("NO_OUTBOX_ROW", col("published").isNull()),
            ("NOT_PUBLISHED", col("published") == 0),
            ("NOT_POSTED", col("posted").isNull()),
        ],
        otherwise="NOT_CAPTURED",
    )
    idle_hours = intervals_between("updated_at", timestamp_literal(as_of), HOUR).alias(
        "idle_hours"
    )
    return (
        stuck.join(publish_counts, "payment_id", "left")
        .join(posted, "payment_id", "left")
        .select("payment_id", "account_id", "state", idle_hours, stage.alias("stage"))
    )


def _group_by_payment(audit_log: DataFrame, *columns: str) -> Groups:
    transitions = audit_log.select("payment_id", *_LOG_ORDER, *columns)
    return Groups.of(transitions, ["payment_id"]).ordered_by(*_LOG_ORDER)


def _longest_path(state: str) -> int:
    return max(
        (1 + _longest_path(target) for target in NEXT_STATES.get(state, ())), default=0
    )
