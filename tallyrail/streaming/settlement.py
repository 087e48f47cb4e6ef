"""Streaming settlement of payments as their windows close.

Captures are buffered in ``open_captures`` until event time, or a clock, is ``schedule.buffer`` past
their window. Those still CAPTURED are then aggregated exactly once. No watermark is used, so
nothing is dropped: every capture ends up settled, in an open window, or quarantined.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyrail.functions.columns import is_true
from tallyrail.functions.times import MINUTE, timestamp_literal, add_duration
from tallyrail.jobs.clocks import (
    micros_to_timestamp,
    max_time_micros,
    get_clock,
    set_clock,
)
from tallyrail.jobs.settlement import store_batches, with_rejection_reason
from tallyrail.model import State
from tallyrail.operators import settlement
from tallyrail.operators.settlement import BATCH_KEY, Schedule
from tallyrail.plans.groups import first_per_key, join_lookup
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import (
    CAPTURES,
    LATE_CAPTURES,
    OPEN_CAPTURES,
    PAYMENTS,
    SETTLEMENT_BATCHES,
    SETTLEMENT_CLOCK,
)
from tallyrail.sources.topics import Topics
from tallyrail.streaming.events import stream_relay
from tallyrail.streaming.runner import (
    StreamRunner,
    await_all,
    multiplex_streams,
    demultiplex_batch,
)

EVERY_MINUTE = Schedule(tick=MINUTE)


def capture_feed(store: Store) -> DataFrame:
    """Stream payments as they are captured, after backfilling those that are already CAPTURED."""
    if store.has(PAYMENTS):
        with store.commit("announce-captures") as commit:
            commit.append_new(CAPTURES, _read_unsettled_captures(store))
    return store.stream(CAPTURES)


def stream_settlement(
    runner: StreamRunner, payments: DataFrame, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Settle each payment in its booking window, and record late captures separately.

    Event time is the earlier of an on-time payment's booking and capture times, so a future-dated
    booking cannot close a window early. Late payments stay CAPTURED for
    ``settle_with_carry_forward``.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        windowed = held(schedule.with_windows(batch_df))
        event_time = when(~schedule.is_late(), least("created_at", "updated_at"))
        previous_cutoff = get_clock(commit.store, SETTLEMENT_CLOCK)
        new_cutoff = max_time_micros(windowed, schedule.closed_by(event_time))
        _advance_windows(
            commit, windowed, schedule, previous_cutoff, new_cutoff, runner.now()
        )

    return runner.start(
        "settlement", _to_captures(payments), process_batch, takes_turns=True
    )


def stream_carried_settlement(
    runner: StreamRunner, payments: DataFrame, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Settle each payment in its earliest eligible open window, carrying late captures forward."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        previous_cutoff = get_clock(commit.store, SETTLEMENT_CLOCK)
        now = runner.now()
        buffer_start = add_duration("updated_at", -schedule.buffer)
        effective_time = greatest(
            "created_at", buffer_start, micros_to_timestamp(previous_cutoff)
        )
        windowed = held(schedule.with_windows(batch_df, effective_time))
        new_cutoff = max_time_micros(
            windowed, schedule.closed_by(least("updated_at", now))
        )
        _advance_windows(commit, windowed, schedule, previous_cutoff, new_cutoff, now)

    return runner.start(
        "settlement", _to_captures(payments), process_batch, takes_turns=True
    )


def stream_clock_payouts(
    runner: StreamRunner,
    topics: Topics,
    payments: DataFrame,
    schedule: Schedule = EVERY_MINUTE,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> list[StreamingQuery]:
    """Close windows on processing time and relay their payouts, even when the input is idle.

    A window closes at its scheduled tick with the payments captured before then, and its batches
    are stamped with that tick even if the job runs later. The clock is read before input files are
    listed, so data that arrived by a tick is never missed. This requires each micro-batch to read
    all available files. Late payments are recorded separately. Returns the settlement and relay
    queries.
    """
    spark = runner.store.spark
    query_name = "clock-settlement"
    clock_snapshot = runner.before_listing(query_name, clock)

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        with clock_snapshot() as now:
            captures = demultiplex_batch(batch_df)["captures"]
            previous_cutoff = get_clock(commit.store, SETTLEMENT_CLOCK)
            new_cutoff = now and max_time_micros(
                spark.range(1), schedule.closed_by(timestamp_literal(now))
            )
            if new_cutoff != previous_cutoff or not captures.isEmpty():
                windowed = held(schedule.with_windows(captures))
                _advance_windows(
                    commit,
                    windowed,
                    schedule,
                    previous_cutoff,
                    new_cutoff,
                    schedule.closes_at(),
                )

    # This source emits one row per trigger, so a micro-batch runs even when there is no new data.
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    stream_df = multiplex_streams({"captures": _to_captures(payments), "ticks": ticks})
    settlement_query = runner.start(
        query_name, stream_df, process_batch, takes_turns=True
    )
    if runner.every is None:
        await_all([settlement_query])
    return [settlement_query, stream_relay(runner, topics)]


def close_windows(
    store: Store, as_of: datetime, schedule: Schedule = Schedule()
) -> None:
    """Settle the open windows that are due at ``as_of``, for a stream that has ended or is idle."""
    with store.commit("close-windows") as commit:
        previous_cutoff = get_clock(store, SETTLEMENT_CLOCK)
        now = timestamp_literal(as_of)
        new_cutoff = max_time_micros(store.spark.range(1), schedule.closed_by(now))
        _advance_windows(
            commit,
            store.read(OPEN_CAPTURES).limit(0),
            schedule,
            previous_cutoff,
            new_cutoff,
            now,
        )


def _to_captures(payments: DataFrame) -> DataFrame:
    return CAPTURES.conform(settlement.filter_captured(payments))


def _read_unsettled_captures(store: Store) -> DataFrame:
    return settlement.filter_captured(store.read(PAYMENTS, [State.CAPTURED]))


def _advance_windows(
    commit: Commit,
    captures: DataFrame,
    schedule: Schedule,
    previous_cutoff: int | None,
    new_cutoff: int | None,
    now: Column,
) -> None:
    """Buffer windowed captures, and settle all windows that end by the later of the two cutoffs."""
    cutoff = max(
        (micros for micros in (previous_cutoff, new_cutoff) if micros is not None),
        default=None,
    )
    is_due = is_true(col("window_end") <= micros_to_timestamp(cutoff))
    late = captures.filter(schedule.is_late())
    on_time = captures.filter(~schedule.is_late())
    if cutoff == previous_cutoff and on_time.filter(is_due).isEmpty():
        commit.append(OPEN_CAPTURES, on_time)
    else:
        pending = commit.store.read(OPEN_CAPTURES).unionByName(on_time)
        set_clock(commit, SETTLEMENT_CLOCK, cutoff)
        commit.replace(OPEN_CAPTURES, pending.filter(~is_due))
        late = late.unionByName(
            _settle_due_payments(commit, pending.filter(is_due), now)
        )
    if not late.isEmpty():
        commit.append_new(
            LATE_CAPTURES, first_per_key(late, ["payment_id"], "updated_at")
        )


def _settle_due_payments(
    commit: Commit, due_captures: DataFrame, now: Column
) -> DataFrame:
    """Batch payments that are still CAPTURED, and return those whose window already has a batch."""
    payments = first_per_key(due_captures, ["payment_id"], "window_start")
    payments = held(
        payments.join(_read_unsettled_captures(commit.store), "payment_id", "left_semi")
    )
    batches = payments.groupBy(*BATCH_KEY).agg(*settlement.batch_aggregates())
    is_recent = col("window_start") >= payments.select(F.min("window_start")).scalar()
    existing_batches = commit.store.read(SETTLEMENT_BATCHES).filter(is_recent)
    existing_keys = existing_batches.select(
        *BATCH_KEY, lit(True).alias("taken")
    ).distinct()
    batches = held(
        with_rejection_reason(batches.join(existing_keys, BATCH_KEY, "left"))
    )
    store_batches(commit, batches.filter("taken IS NULL"), payments, now)
    return join_lookup(
        payments, batches.filter("taken").select(*BATCH_KEY), BATCH_KEY, "left_semi"
    )
