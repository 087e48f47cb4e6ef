"""Fraud scoring and risk analysis queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tallyrail.jobs import fraud as jobs
from tallyrail.operators import fraud, risk
from tallyrail.operators.fraud import FraudRules
from tallyrail.queries import fragments
from tallyrail.queries.common import SandboxStore, read
from tallyrail.sources.store import Store
from tallyrail.sources.tables import FRAUD_REVIEWS, FRAUD_SCORES, PAYMENTS

_COUNTED = """
gaps AS (
    SELECT *, created_at > INTERVAL 60 SECONDS
        + lag(created_at) OVER (PARTITION BY account_id ORDER BY created_at, payment_id) AS restarts
    FROM payments),
sessions AS (
    SELECT *, count(*) FILTER (restarts)
        OVER (PARTITION BY account_id ORDER BY created_at, payment_id) AS burst
    FROM gaps),
counted AS (
    SELECT *, metadata['account_age_days'] AS age, min(created_at) OVER spell AS session_start,
        row_number() OVER spell AS velocity_count
    FROM sessions
    WINDOW spell AS (PARTITION BY account_id, burst ORDER BY created_at, payment_id))"""

SCORES_OF_COUNTED = """
scored AS (
    SELECT *, amount_minor > 1000000 AS large_amount, velocity_count > 10 AS high_velocity,
        coalesce(age = '0' AND amount_minor > 500000, false) AS new_account,
        least(4 * large_amount::INT + 5 * high_velocity::INT + 3 * new_account::INT, 10) AS tenths,
        tenths / 10 AS score,
        CASE WHEN tenths >= 8 THEN 'CRITICAL' WHEN tenths >= 5 THEN 'HIGH'
            WHEN tenths >= 2 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
        concat_ws('|', if(large_amount, 'amount exceeds threshold', NULL),
            if(high_velocity, 'velocity: >10 txns/min for account', NULL),
            if(new_account, 'new account with large transaction', NULL)) AS signals
    FROM counted)"""

_SCORED = f"{_COUNTED}, {SCORES_OF_COUNTED}"


def flag_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that trigger the stateless large-amount or new-account rule."""
    flags = FraudRules().flags()
    del flags["high_velocity"]
    flagged = fraud.select_rule_inputs(read(spark, data_dir, PAYMENTS)).withColumns(
        flags
    )
    return flagged.filter("large_amount OR new_account").drop("created_at", "is_new")


FLAG_AMOUNTS_SQL = f"""
WITH {_SCORED}
SELECT payment_id, account_id, amount_minor, large_amount, new_account FROM scored
WHERE large_amount OR new_account
"""


def flag_velocity(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Number the payments in each account session and flag those above the velocity limit."""
    payments = read(spark, data_dir, PAYMENTS).select(
        "payment_id", "account_id", "created_at"
    )
    sessionized = fraud.with_velocity(payments, rules.velocity_gap)
    return sessionized.withColumn("flagged", rules.flags()["high_velocity"]).drop(
        "created_at"
    )


FLAG_VELOCITY_SQL = f"""
WITH {_COUNTED}
SELECT payment_id, account_id, session_start, velocity_count, velocity_count > 10 AS flagged
FROM counted
"""


def score_fraud(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Score all booked payments with the three fraud rules and return the stored scores."""
    store = SandboxStore.of(spark, data_dir).store
    jobs.score_payments(store, rules)
    signals = array_join("signals", "|").alias("signals")
    return store.read(FRAUD_SCORES).select(
        "payment_id", "account_id", "score", "risk_level", signals
    )


SCORE_FRAUD_SQL = f"""
WITH {_SCORED} SELECT payment_id, account_id, score, risk_level, signals FROM scored
"""


def record_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payments, update each score with its latest review, and return reviewed scores."""
    store = SandboxStore.of(spark, data_dir).store
    jobs.score_payments(store)
    jobs.record_reviews(store)
    reviewed = store.read(FRAUD_SCORES).dropna(subset="reviewed_at")
    return reviewed.select(
        "payment_id", "score", "risk_level", "reviewed_by", "reviewed_at"
    )


RECORD_REVIEWS_SQL = f"""
WITH {_SCORED}
SELECT payment_id, score, risk_level, reviewed_by, reviewed_at
FROM scored JOIN fraud_reviews USING (payment_id)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY reviewed_at DESC, review_id DESC) = 1
"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreviewed HIGH and CRITICAL risk payments, ranked oldest first."""
    return risk.review_queue(*load_scores_and_reviews(spark, data_dir))


REVIEW_QUEUE_SQL = f"""
WITH {_SCORED}
SELECT payment_id, row_number() OVER (ORDER BY created_at, payment_id) AS queue_position,
    account_id, created_at, score, risk_level
FROM scored ANTI JOIN fraud_reviews USING (payment_id) WHERE tenths >= 5
"""


def build_account_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud scores and review labels per account to identify high-risk accounts."""
    return risk.build_account_profiles(*load_scores_and_reviews(spark, data_dir))


ACCOUNT_RISK_PROFILE_SQL = f"""
WITH {_SCORED}, {fragments.LABELS_CTE}
SELECT account_id, count(*) AS payment_count, count(*) FILTER (tenths >= 5) AS alerts,
    count(*) FILTER (is_fraud) AS confirmed_frauds, sum(tenths) / 10 / count(*) AS mean_score,
    max(velocity_count) AS peak_velocity, max(created_at) FILTER (tenths >= 5) AS last_alert_at
FROM scored LEFT JOIN labels USING (payment_id) GROUP BY account_id
"""


def backtest_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each combination of triggered rules against analyst labels."""
    return risk.backtest_rules(*load_scores_and_reviews(spark, data_dir))


FRAUD_RULE_BACKTEST_SQL = f"""
WITH {_SCORED}, {fragments.LABELS_CTE}
SELECT *, frauds / nullif(labelled, 0) AS fraud_rate,
    frauds / nullif(sum(frauds) OVER (), 0) AS fraud_share
FROM (
    SELECT large_amount, high_velocity, new_account, count(*) AS payment_count,
        count(is_fraud) AS labelled, count(*) FILTER (is_fraud) AS frauds
    FROM scored LEFT JOIN labels USING (payment_id) GROUP BY ALL)
"""


def sweep_fraud_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    amount_limits: Sequence[int] = (250_000, 500_000, 1_000_000, 2_000_000),
    velocity_limits: Sequence[int] = (3, 5, 10, 20),
) -> DataFrame:
    """Compute alert volume and detected fraud for each combination of limits and alert level."""
    store = Store.existing(spark, data_dir)
    payments = store.read(PAYMENTS)
    reviews = store.read(FRAUD_REVIEWS)
    return risk.sweep_thresholds(payments, reviews, amount_limits, velocity_limits)


FRAUD_THRESHOLD_SWEEP_SQL = f"""
WITH {_SCORED}, {fragments.LABELS_CTE},
settings AS (
    SELECT *, unnest(['MEDIUM', 'HIGH', 'CRITICAL']) AS alert_level, unnest([2, 5, 8]) AS needed
    FROM (SELECT *, unnest([3, 5, 10, 20]) AS velocity_limit
          FROM (SELECT unnest([250000, 500000, 1000000, 2000000])::BIGINT AS amount_limit))),
tried AS (
    SELECT settings.*, is_fraud, 4 * (amount_minor > amount_limit)::INT
        + 5 * (velocity_count > velocity_limit)::INT + 3 * new_account::INT >= needed AS fires
    FROM settings LEFT JOIN scored ON true LEFT JOIN labels USING (payment_id))
SELECT amount_limit, velocity_limit, alert_level, count(*) FILTER (fires) AS alerts,
    count(*) FILTER (fires AND is_fraud) AS true_alerts,
    count(*) FILTER (fires AND NOT is_fraud) AS false_alerts,
    count(*) FILTER (is_fraud AND NOT fires) AS missed
FROM tried GROUP BY ALL
"""


def trailing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, count its account's payments over the trailing minute, hour and day."""
    return risk.trailing_velocity(read(spark, data_dir, PAYMENTS))


TRAILING_VELOCITY_SQL = """
SELECT payment_id, account_id,
    count(*) OVER (account RANGE 59999999 PRECEDING) AS count_minute,
    count(*) OVER (account RANGE 3599999999 PRECEDING) AS count_hour,
    count(*) OVER (account RANGE 86399999999 PRECEDING) AS count_day,
    TRY_CAST(sum(amount_minor) OVER (PARTITION BY account_id, currency
        ORDER BY epoch_us(created_at) RANGE 86399999999 PRECEDING) AS BIGINT) AS amount_day_minor,
    count_minute > 10 AS flagged
FROM payments WINDOW account AS (PARTITION BY account_id ORDER BY epoch_us(created_at))
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments far above the median amount for their account and currency."""
    return risk.amount_outliers(read(spark, data_dir, PAYMENTS))


AMOUNT_OUTLIERS_SQL = """
WITH centred AS (
    SELECT payment_id, account_id, currency, amount_minor,
        quantile_disc(amount_minor, 0.5) OVER (PARTITION BY account_id, currency) AS median_minor
    FROM payments WHERE amount_minor > 0
    QUALIFY count(*) OVER (PARTITION BY account_id, currency) >= 10)
SELECT *, quantile_disc(abs(amount_minor - median_minor), 0.5)
    OVER (PARTITION BY account_id, currency) AS spread_minor
FROM centred QUALIFY amount_minor - median_minor > 10 * spread_minor::HUGEINT
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared cards or UPI IDs."""
    return risk.find_linked_accounts(read(spark, data_dir, PAYMENTS))


_USES = f"""
uses AS (
    SELECT DISTINCT account_id, {fragments.INSTRUMENT_EXPR} AS instrument
    FROM payments WHERE account_id <> '')"""

LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE {_USES},
reach AS (
    SELECT account_id, account_id AS origin FROM uses
    UNION
    SELECT b.account_id, origin FROM reach JOIN uses a USING (account_id)
    JOIN uses b ON b.instrument = a.instrument WHERE origin < b.account_id)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY account_id
"""


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-instrument hops from each account to the nearest one with confirmed fraud."""
    store = Store.existing(spark, data_dir)
    return risk.compute_fraud_proximity(store.read(PAYMENTS), store.read(FRAUD_REVIEWS))


FRAUD_PROXIMITY_SQL = f"""
WITH RECURSIVE {_USES}, {fragments.LABELS_CTE},
walk(account_id, hops, nearest_fraud_account) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id FROM payments JOIN labels USING (payment_id)
    WHERE is_fraud AND account_id <> ''
    UNION ALL
    SELECT b.account_id, min(hops) + 1, min(nearest_fraud_account)
    FROM walk JOIN uses a USING (account_id) JOIN uses b ON b.instrument = a.instrument
    WHERE b.account_id NOT IN (SELECT account_id FROM recurring.walk)
    GROUP BY b.account_id)
SELECT * FROM walk
"""


def load_scores_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all payments scored with the default rules, along with the analyst reviews."""
    store = Store.existing(spark, data_dir)
    return fraud.score(store.read(PAYMENTS)), store.read(FRAUD_REVIEWS)
