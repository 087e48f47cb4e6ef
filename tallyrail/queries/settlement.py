"""Queries for settling captured payments and auditing settlement batches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_if

from tallyrail.functions.columns import first_matching_label
from tallyrail.functions.times import DAY, utc
from tallyrail.jobs import end_to_end
from tallyrail.jobs import settlement as jobs
from tallyrail.model import State, Topic
from tallyrail.operators import events, settlement
from tallyrail.operators.settlement import BATCH_KEY, Schedule
from tallyrail.plans.groups import join_lookup
from tallyrail.queries import fragments
from tallyrail.queries.common import MONTH_END, SETTLEMENT_TIME, SandboxStore, read
from tallyrail.queries.intake import DECIDED, DECIDED_BY_ARRIVAL
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    LEDGER_ENTRIES,
    OUTBOX,
    PAYMENTS,
    REFUSED_GROUPS,
    SETTLEMENT_BATCHES,
    STATE_TRANSITIONS,
    SUBMISSIONS,
    TOPIC_RECORDS,
)
from tallyrail.streaming import end_to_end as all_streams
from tallyrail.streaming import settlement as streams
from tallyrail.streaming.runner import StreamRunner, await_all

# Daily windows that end at midnight India Standard Time.
BUSINESS_DAYS = Schedule(size=DAY, offset=timedelta(hours=18, minutes=30))

UNSETTLED_PERIOD = (utc("2025-02-16"), utc("2025-02-25 11:00"))

_BATCH = [*BATCH_KEY, "total_minor", "txn_count", "status"]

_AS_OF = "TIMESTAMPTZ '2025-02-25 12:03:00Z'"
_DUE = f"window_end + INTERVAL 5 MINUTES <= {_AS_OF}"
_GROUP = "account_id, currency, window_start, window_end"
_BATCH_ID = fragments.uuid(
    "batch", "account_id", "currency", "epoch_us(window_start)", "epoch_us(window_end)"
)
_CAPTURED = """
captured AS (
    SELECT *, date_trunc('hour', created_at) AS window_start,
        window_start + INTERVAL 1 HOUR AS window_end
    FROM payments WHERE state = 'CAPTURED')"""


def intake_to_payout(
    spark: SparkSession, data_dir: str, *, as_of: datetime = utc("2025-03-08")
) -> DataFrame:
    """Process submissions end to end and return the batches sent for payout.

    The run writes to a separate store. Existing payments are only used for idempotency checks.
    """
    sandbox = SandboxStore.of(spark, data_dir)
    source_store = sandbox.source
    target_store = Store(spark, sandbox.scratch.new_path())
    end_to_end.intake_to_payout(
        target_store,
        sandbox.topics,
        source_store.read(SUBMISSIONS),
        as_of,
        earlier_books=source_store,
    )
    payout_id = events.payout_id().alias("payout_id")
    return target_store.read(SETTLEMENT_BATCHES).select(*_BATCH, "batch_id", payout_id)


INTAKE_TO_PAYOUT_SQL = f"""
WITH {DECIDED}
SELECT *, 'PENDING' AS status, {_BATCH_ID} AS batch_id,
    {fragments.uuid("payout", "batch_id")} AS payout_id
FROM (
    SELECT account_id, currency, date_trunc('hour', submitted_at) AS window_start,
        window_start + INTERVAL 1 HOUR AS window_end, {fragments.BATCH_AGGREGATES}
    FROM decided WHERE outcome = 'ACCEPTED' GROUP BY account_id, currency, window_start)
WHERE total_minor IS NOT NULL
    AND window_end + INTERVAL 5 MINUTES <= TIMESTAMPTZ '2025-03-08 00:00:00Z'
"""


def stream_intake_to_payout(
    spark: SparkSession, data_dir: str, *, as_of: datetime = utc("2025-03-08")
) -> DataFrame:
    """Stream submissions from intake to payout, carrying late arrivals forward.

    The run writes to a separate store. Existing payments are only used for idempotency checks.
    """
    sandbox = SandboxStore.of(spark, data_dir)
    source_store = sandbox.source
    target_store = Store(spark, sandbox.scratch.new_path())
    all_streams.stream_intake_to_payout(
        StreamRunner(target_store, sandbox.runner.progress, as_of=as_of),
        sandbox.topics,
        source_store.stream(SUBMISSIONS),
        earlier_books=source_store,
        feed_ends_at=as_of,
    )
    return summarize_carry_forward_batches(target_store)


def summarize_carry_forward_batches(store: Store) -> DataFrame:
    """Return each stored batch with its payout ID and count of carried-forward payments."""
    batches = store.read(SETTLEMENT_BATCHES)
    settled = store.read(STATE_TRANSITIONS).filter(col("to_state") == State.SETTLED)
    window_starts = batches.select("batch_id", "window_start")
    batch_payments = join_lookup(
        settled.select("payment_id", "batch_id"), window_starts, ["batch_id"]
    )
    carried_counts = (
        batch_payments.join(store.read(PAYMENTS), "payment_id")
        .groupBy("batch_id")
        .agg(count_if(col("created_at") < col("window_start")).alias("carried_count"))
    )
    payout_id = events.payout_id().alias("payout_id")
    return batches.join(carried_counts, "batch_id").select(
        *BATCH_KEY, "total_minor", "txn_count", "carried_count", "batch_id", payout_id
    )


STREAM_INTAKE_TO_PAYOUT_SQL = f"""
WITH {DECIDED_BY_ARRIVAL},
windowed AS (
    SELECT *, date_trunc('hour', greatest(
        submitted_at, max(submitted_at) OVER (ORDER BY seq) - INTERVAL 5 MINUTES)) AS window_start
    FROM decided WHERE outcome = 'ACCEPTED')
SELECT *, {_BATCH_ID} AS batch_id, {fragments.uuid("payout", "batch_id")} AS payout_id
FROM (
    SELECT account_id, currency, window_start, window_start + INTERVAL 1 HOUR AS window_end,
        {fragments.BATCH_AGGREGATES}, count(*) FILTER (submitted_at < window_start) AS carried_count
    FROM windowed GROUP BY account_id, currency, window_start)
WHERE total_minor IS NOT NULL
    AND window_end + INTERVAL 5 MINUTES <= TIMESTAMPTZ '2025-03-08 00:00:00Z'
"""


def recover_backlog(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MONTH_END
) -> DataFrame:
    """Process the backlog after an outage and return a per-payment recovery report."""
    sandbox = SandboxStore.of(spark, data_dir)
    store, topics = sandbox.store, sandbox.topics
    end_to_end.recover_backlog(store, topics, store.read(TOPIC_RECORDS), as_of)

    published_ids = topics.read(Topic.RECEIVED).selectExpr("origin_id AS outbox_id")
    sent_events = (
        store.read(OUTBOX)
        .join(published_ids, "outbox_id")
        .selectExpr("aggregate_id AS payment_id")
    )
    batches = store.added(SETTLEMENT_BATCHES).selectExpr(
        "batch_id", "window_start", "total_minor AS batch_total_minor"
    )
    batch_payments = (
        store.added(STATE_TRANSITIONS).select("payment_id", "batch_id").dropna()
    )
    report = store.read(PAYMENTS).select("payment_id", "state")
    for count_col, df in (
        ("events_sent", sent_events),
        ("legs_added", store.added(LEDGER_ENTRIES)),
    ):
        counts = df.groupBy("payment_id").agg(count("*").alias(count_col))
        report = report.join(counts, "payment_id", "left").fillna(0, count_col)
    settled = join_lookup(batch_payments, batches, ["batch_id"]).drop("batch_id")
    return report.join(settled, "payment_id", "left")


RECOVER_BACKLOG_SQL = f"""
WITH delivered AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'payments.received'),
queued AS (SELECT * FROM outbox WHERE topic = 'payments.received'),
appended AS (
    SELECT 1 AS stage, outbox_id AS place, aggregate_id AS payment_id, payload FROM queued q
    WHERE published_at IS NULL OR NOT EXISTS (FROM delivered d WHERE d.payload = q.payload)
    UNION ALL
    SELECT 2, 0, payment_id, to_json(struct_pack(payment_id, account_id, currency, amount_minor))
        ::VARCHAR
    FROM payments WHERE payment_id NOT IN (SELECT aggregate_id FROM queued)),
whole_topic AS (
    SELECT row_number() OVER (ORDER BY stage, place) AS record_id, 'payments.received' AS topic,
        payload, NULL::TIMESTAMPTZ AS appended_at
    FROM (SELECT 0 AS stage, record_id AS place, payload FROM delivered
          UNION ALL BY NAME FROM appended)),
{fragments.VALIDATED_CTES.replace("FROM topic_records", "FROM whole_topic")},
posted AS (SELECT DISTINCT payment_id FROM valid_events WHERE amount_minor > 0),
legs AS (
    FROM (SELECT payment_id, unnest(['DEBIT', 'CREDIT']) AS direction FROM posted)
    ANTI JOIN ledger_entries USING (payment_id, direction)),
recovered AS (
    SELECT * REPLACE (
        if(state = 'VALIDATED' AND payment_id IN (FROM posted), 'CAPTURED', state) AS state)
    FROM payments),
{_CAPTURED.replace("FROM payments", "FROM recovered")},
settled AS (
    SELECT payment_id, window_start,
        TRY_CAST(sum(amount_minor) OVER (PARTITION BY {_GROUP}) AS BIGINT) AS batch_total_minor
    FROM captured ANTI JOIN settlement_batches USING ({_GROUP})
    WHERE window_end + INTERVAL 5 MINUTES <= TIMESTAMPTZ '2025-03-01 00:00:00Z'
    QUALIFY batch_total_minor IS NOT NULL)
SELECT payment_id, if(window_start IS NULL, state, 'SETTLED') AS state,
    (SELECT count(*) FROM appended a WHERE a.payment_id = r.payment_id) AS events_sent,
    (SELECT count(*) FROM legs l WHERE l.payment_id = r.payment_id) AS legs_added,
    window_start, batch_total_minor
FROM recovered r LEFT JOIN settled USING (payment_id)
"""


def aggregate_captured(
    spark: SparkSession,
    data_dir: str,
    *,
    period: tuple[datetime, datetime] = UNSETTLED_PERIOD,
) -> DataFrame:
    """Return the total, count and IDs of a period's captured payments per account and currency."""
    return settlement.compute_period_totals(read(spark, data_dir, PAYMENTS), *period)


_IN_PERIOD = """state = 'CAPTURED' AND created_at >= TIMESTAMPTZ '2025-02-16 00:00:00Z'
    AND created_at < TIMESTAMPTZ '2025-02-25 11:00:00Z'"""

AGGREGATE_CAPTURED_SQL = f"""
SELECT account_id, currency, {fragments.BATCH_AGGREGATES},
    string_agg(payment_id, ',' ORDER BY payment_id) AS payment_ids
FROM payments WHERE {_IN_PERIOD} GROUP BY account_id, currency
"""


def captured_id_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    period: tuple[datetime, datetime] = UNSETTLED_PERIOD,
) -> DataFrame:
    """Paginate the payment IDs in each account's captured total to keep row sizes bounded."""
    pages = settlement.paginate_period_payments(
        read(spark, data_dir, PAYMENTS), *period
    )
    return pages.withColumn("payment_ids", array_join("items", ",")).drop("items")


CAPTURED_ID_PAGES_SQL = f"""
SELECT account_id, currency, page, string_agg(payment_id, ',' ORDER BY payment_id) AS payment_ids
FROM (
    SELECT *, (row_number() OVER (PARTITION BY account_id, currency ORDER BY payment_id) + 9999)
        // 10000 AS page
    FROM payments WHERE {_IN_PERIOD})
GROUP BY account_id, currency, page
"""


def assign_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SETTLEMENT_TIME,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Assign each captured payment to a settlement window and flag whether it is due."""
    captured = schedule.with_windows(
        settlement.filter_captured(read(spark, data_dir, PAYMENTS))
    )
    return captured.select(
        "payment_id", *BATCH_KEY, schedule.is_due(as_of).alias("due")
    )


ASSIGN_WINDOWS_SQL = (
    f"WITH {_CAPTURED} SELECT payment_id, {_GROUP}, {_DUE} AS due FROM captured"
)


def run_settlement(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SETTLEMENT_TIME
) -> DataFrame:
    """Settle captured payments in every due hourly window and return the new batches."""
    batches = _simulate_settlement(spark, data_dir, as_of).store.added(
        SETTLEMENT_BATCHES
    )
    return batches.select(*_BATCH, "created_at", "batch_id")


SETTLEMENT_RUN_SQL = f"""
WITH {_CAPTURED}
SELECT {_GROUP}, {fragments.BATCH_AGGREGATES}, 'PENDING' AS status, {_AS_OF} AS created_at,
    {_BATCH_ID} AS batch_id
FROM captured ANTI JOIN settlement_batches USING ({_GROUP})
WHERE {_DUE} GROUP BY {_GROUP} HAVING TRY_CAST(sum(amount_minor) AS BIGINT) IS NOT NULL
"""


def mark_settled(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SETTLEMENT_TIME
) -> DataFrame:
    """Run settlement and return each captured payment's outcome: SETTLED or a skip reason."""
    sandbox = _simulate_settlement(spark, data_dir, as_of)
    schedule = Schedule()
    before = schedule.with_windows(
        settlement.filter_captured(sandbox.source.read(PAYMENTS))
    )
    after = sandbox.store.read(PAYMENTS).select("payment_id", *PAYMENTS.mutable)
    outcome = first_matching_label(
        [
            (State.SETTLED, col("state") == State.SETTLED),
            ("NOT_DUE", ~schedule.is_due(as_of)),
            ("GROUP_REFUSED", col("reason").isNotNull()),
        ],
        otherwise="BATCH_EXISTS",
    )
    return (
        before.select("payment_id", *BATCH_KEY)
        .join(sandbox.store.read(REFUSED_GROUPS), BATCH_KEY, "left")
        .join(after, "payment_id")
        .select(
            "payment_id", "window_start", outcome.alias("outcome"), *PAYMENTS.mutable
        )
    )


MARK_SETTLED_SQL = f"""
WITH {_CAPTURED}
SELECT payment_id, window_start, outcome, if(outcome = 'SETTLED', 'SETTLED', state) AS state,
    if(outcome = 'SETTLED', {_AS_OF}, updated_at) AS updated_at
FROM (
    SELECT *, CASE WHEN NOT {_DUE} THEN 'NOT_DUE'
        WHEN ({_GROUP}) IN (SELECT ({_GROUP}) FROM settlement_batches) THEN 'BATCH_EXISTS'
        WHEN TRY_CAST(sum(amount_minor) OVER (PARTITION BY {_GROUP}) AS BIGINT) IS NULL
            THEN 'GROUP_REFUSED'
        ELSE 'SETTLED' END AS outcome
    FROM captured)
"""


def settlement_events(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SETTLEMENT_TIME
) -> DataFrame:
    """Run settlement and return the settled event and payout request enqueued per new batch."""
    store = _simulate_settlement(spark, data_dir, as_of).store
    batch_cols = ["currency", "window_start", "total_minor"]
    batches = store.added(SETTLEMENT_BATCHES).selectExpr(
        "batch_id AS aggregate_id", *batch_cols
    )
    queued_events = store.added(OUTBOX).join(batches, "aggregate_id")
    return queued_events.select(
        "topic", "partition_key", *batch_cols, "created_at", "aggregate_id", "payload"
    )


def stream_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream captured payments, settle each hourly window as it closes and return new batches."""
    sandbox = SandboxStore.of(spark, data_dir)
    payments = sandbox.source.stream(PAYMENTS)
    streams.stream_settlement(sandbox.runner, payments).awaitTermination()
    return sandbox.store.added(SETTLEMENT_BATCHES).select(*_BATCH)


STREAM_SETTLEMENT_SQL = f"""
WITH {_CAPTURED},
on_time AS (SELECT * FROM captured WHERE updated_at < window_end + INTERVAL 5 MINUTES)
SELECT {_GROUP}, {fragments.BATCH_AGGREGATES}, 'PENDING' AS status
FROM on_time ANTI JOIN settlement_batches USING ({_GROUP})
WHERE window_end + INTERVAL 5 MINUTES <= (SELECT max(least(created_at, updated_at)) FROM on_time)
GROUP BY {_GROUP} HAVING TRY_CAST(sum(amount_minor) AS BIGINT) IS NOT NULL
"""


def stream_clock_payouts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = utc("2025-03-01 00:05"),
    schedule: Schedule = streams.EVERY_MINUTE,
) -> DataFrame:
    """Settle and relay with the clock fixed at ``as_of`` and return the published payouts."""
    sandbox = SandboxStore.of(spark, data_dir, as_of)
    runner = sandbox.runner
    topics = sandbox.topics
    payments = sandbox.source.stream(PAYMENTS)
    await_all(
        streams.stream_clock_payouts(runner, topics, payments, schedule, lambda: as_of)
    )
    published = events.decode(
        topics.read(Topic.PAYOUTS), Topic.PAYOUTS, list(events.PAYOUT_FIELDS)
    )
    windows = sandbox.store.added(SETTLEMENT_BATCHES).select(
        "batch_id", "window_start", "window_end", "txn_count"
    )
    return published.join(windows, "batch_id").select(
        *BATCH_KEY, "total_minor", "txn_count", "requested_at", "batch_id", "payout_id"
    )


STREAM_CLOCK_PAYOUTS_SQL = f"""
WITH {_CAPTURED}
SELECT *, {_BATCH_ID} AS batch_id, {fragments.uuid("payout", "batch_id")} AS payout_id
FROM (
    SELECT {_GROUP}, {fragments.BATCH_AGGREGATES}, window_end + INTERVAL 5 MINUTES AS requested_at
    FROM captured ANTI JOIN settlement_batches USING ({_GROUP})
    WHERE updated_at < window_end + INTERVAL 5 MINUTES GROUP BY {_GROUP})
WHERE total_minor IS NOT NULL AND requested_at <= TIMESTAMPTZ '2025-03-01 00:05:00Z'
"""


def settle_by_capture_time(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SETTLEMENT_TIME,
    schedule: Schedule = BUSINESS_DAYS,
) -> DataFrame:
    """Preview settlement batches windowed by capture time instead of booking time."""
    store = Store.existing(spark, data_dir)
    payments = store.read(PAYMENTS)
    transitions = store.read(STATE_TRANSITIONS)
    groups = settlement.assign_capture_windows(payments, transitions, schedule).groupBy(
        *BATCH_KEY
    )
    return groups.agg(*settlement.batch_aggregates()).withColumn(
        "due", schedule.is_due(as_of)
    )


SETTLE_BY_CAPTURE_TIME_SQL = f"""
SELECT {_GROUP}, {fragments.BATCH_AGGREGATES}, {_DUE} AS due
FROM (
    SELECT *, time_bucket(INTERVAL 24 HOURS, coalesce(captured_at, updated_at),
            TIMESTAMPTZ '2000-01-01 18:30:00Z') AS window_start,
        window_start + INTERVAL 24 HOURS AS window_end
    FROM payments LEFT JOIN (
        SELECT payment_id, min(created_at) AS captured_at FROM state_transitions
        WHERE to_state = 'CAPTURED' GROUP BY payment_id) USING (payment_id)
    WHERE state = 'CAPTURED')
GROUP BY {_GROUP}
"""


def carry_forward_settlement(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SETTLEMENT_TIME
) -> DataFrame:
    """Run settlement, carrying payments that missed their window into the next open one."""
    return jobs.settle_with_carry_forward(SandboxStore.of(spark, data_dir).store, as_of)


CARRY_FORWARD_SETTLEMENT_SQL = f"""
SELECT {_GROUP}, {fragments.BATCH_AGGREGATES}, count(*) FILTER (created_at < window_start) AS carried_count
FROM (
    SELECT *, window_start + INTERVAL 1 HOUR AS window_end
    FROM (
        SELECT *, date_trunc('hour', greatest(created_at, updated_at - INTERVAL 5 MINUTES,
            (SELECT max(window_end) FROM settlement_batches) + to_microseconds(3599999999)))
            AS window_start
        FROM payments WHERE state = 'CAPTURED'))
WHERE {_DUE} GROUP BY {_GROUP} HAVING TRY_CAST(sum(amount_minor) AS BIGINT) IS NOT NULL
"""


def stranded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captured payments that were missed by settlement."""
    store = Store.existing(spark, data_dir)
    return settlement.find_missed_payments(
        store.read(PAYMENTS), store.read(SETTLEMENT_BATCHES)
    )


STRANDED_PAYMENTS_SQL = """
SELECT payment_id, p.account_id, p.currency, amount_minor, p.created_at,
    if(batch_id IS NULL, 'NO_BATCH', 'MISSED_BATCH') AS cause, batch_id
FROM payments p LEFT JOIN settlement_batches b
    ON b.account_id = p.account_id AND b.currency = p.currency
    AND p.created_at >= window_start AND p.created_at < window_end
WHERE state = 'CAPTURED' AND p.created_at < (SELECT max(window_end) FROM settlement_batches)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY window_start, batch_id) = 1
"""


def batch_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose stored total or count does not match their settled payments."""
    store = Store.existing(spark, data_dir)
    return settlement.find_total_mismatches(
        store.read(PAYMENTS), store.read(SETTLEMENT_BATCHES)
    )


BATCH_TOTAL_AUDIT_SQL = """
SELECT batch_id, txn_count, count(payment_id) AS member_count, total_minor,
    TRY_CAST(coalesce(sum(amount_minor), 0) AS BIGINT) AS member_minor
FROM settlement_batches b LEFT JOIN payments p
    ON b.account_id = p.account_id AND b.currency = p.currency
    AND p.created_at >= window_start AND p.created_at < window_end
    AND state IN ('SETTLED', 'RECONCILED')
GROUP BY batch_id, txn_count, total_minor
HAVING txn_count <> member_count OR total_minor IS DISTINCT FROM member_minor
"""


def overlapping_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping batch windows per account and currency, and count their shared payments."""
    store = Store.existing(spark, data_dir)
    return settlement.find_overlapping_batches(
        store.read(PAYMENTS), store.read(SETTLEMENT_BATCHES)
    )


OVERLAPPING_BATCHES_SQL = """
SELECT *, (
    SELECT count(*) FROM payments p
    WHERE p.account_id = o.account_id AND p.currency = o.currency
        AND state IN ('SETTLED', 'RECONCILED')
        AND created_at >= overlap_start AND created_at < overlap_end) AS shared_payments
FROM (
    SELECT a.batch_id, b.batch_id AS other_batch_id, account_id, currency,
        greatest(a.window_start, b.window_start) AS overlap_start,
        least(a.window_end, b.window_end) AS overlap_end
    FROM settlement_batches a JOIN settlement_batches b USING (account_id, currency)
    WHERE a.batch_id < b.batch_id AND overlap_start < overlap_end) o
"""


def _simulate_settlement(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> SandboxStore:
    sandbox = SandboxStore.of(spark, data_dir)
    jobs.settle(sandbox.store, as_of)
    return sandbox
