"""Fraud score analytics: review queues, account profiles, backtests and additional risk signals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tallyrail.functions.columns import is_true, map_of
from tallyrail.functions.money import to_wide_decimal, try_cast_to_long
from tallyrail.functions.text import payment_instrument, is_non_empty
from tallyrail.functions.times import DAY, HOUR, MINUTE
from tallyrail.operators import fraud
from tallyrail.operators.fraud import (
    ALERT_LEVELS,
    RISK_THRESHOLDS,
    RULE_NAMES,
    FraudRules,
)
from tallyrail.plans import graphs
from tallyrail.plans.groups import Groups, with_row_number
from tallyrail.plans.intervals import with_trailing_sums
from tallyrail.plans.ranks import percentile, rank_values
from tallyrail.sources.scratch import checkpoint_dataframe


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` label for each reviewed payment."""
    latest_label = max_by("is_fraud", struct("reviewed_at", "review_id"))
    return (
        reviews.dropna(subset="is_fraud")
        .groupBy("payment_id")
        .agg(latest_label.alias("is_fraud"))
    )


def with_labels(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the latest ``is_fraud`` label, or null for unlabelled payments."""
    return payments.join(get_latest_labels(reviews), "payment_id", "left")


def review_queue(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return unreviewed alerts with a ``queue_position``, numbered oldest first."""
    unreviewed = (
        scored.filter(_is_alert())
        .join(reviews.select("payment_id").distinct(), "payment_id", "left_anti")
        .select("payment_id", "account_id", "created_at", "score", "risk_level")
    )
    return (
        with_row_number(
            checkpoint_dataframe(unreviewed),
            "queue_position",
            "created_at",
            "payment_id",
        )
        .withColumn("score", col("score").cast("double"))
        .select(
            "payment_id",
            "queue_position",
            "account_id",
            "created_at",
            "score",
            "risk_level",
        )
    )


def build_account_profiles(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate alerts, confirmed frauds, mean score and peak velocity per account."""
    return (
        with_labels(scored, reviews)
        .groupBy("account_id")
        .agg(
            count("*").alias("payment_count"),
            count_if(_is_alert()).alias("alerts"),
            count_if("is_fraud").alias("confirmed_frauds"),
            (F.sum("score").cast("double") / count("*")).alias("mean_score"),
            F.max("velocity_count").alias("peak_velocity"),
            F.max(when(_is_alert(), col("created_at"))).alias("last_alert_at"),
        )
    )


def backtest_rules(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the confirmed fraud rate for each combination of triggered rules (at most eight)."""
    counts = (
        with_labels(scored, reviews)
        .groupBy(*RULE_NAMES)
        .agg(
            count("*").alias("payment_count"),
            count("is_fraud").alias("labelled"),
            count_if("is_fraud").alias("frauds"),
        )
    )
    return counts.withColumns(
        {
            "fraud_rate": try_divide("frauds", "labelled"),
            "fraud_share": try_divide(
                "frauds", F.sum("frauds").over(Window.partitionBy())
            ),
        }
    )


def sweep_thresholds(
    payments: DataFrame,
    reviews: DataFrame,
    amount_limits: Sequence[int],
    velocity_limits: Sequence[int],
    rules: FraudRules = FraudRules(),
) -> DataFrame:
    """Count alerts and detected fraud for each amount limit, velocity limit and alert level.

    Payments that exceed the same limits trigger the same threshold rules in every configuration.
    They are pre-aggregated, so the parameter grid is evaluated on a few rows, not on every payment.
    """

    def max_exceeded_limit(col_name: str, limits: Sequence[int]) -> Column:
        exceeded = [
            when(col(col_name) > limit, limit) for limit in sorted(limits, reverse=True)
        ]
        return coalesce(*exceeded)

    bucket_counts = (
        with_labels(fraud.score(payments, rules), reviews)
        .groupBy(
            max_exceeded_limit("amount_minor", amount_limits).alias("amount_exceeds"),
            max_exceeded_limit("velocity_count", velocity_limits).alias(
                "velocity_exceeds"
            ),
            "new_account",
            "is_fraud",
        )
        .count()
    )
    # A zero-count placeholder row keeps every configuration in the result when the input is empty.
    placeholder = payments.sparkSession.range(0, 1, 1, 1).selectExpr("id AS count")
    min_scores = map_of(
        {level: lit(min_score) for level, min_score in RISK_THRESHOLDS.items()}
    )
    grid = (
        bucket_counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn(
            "amount_limit", explode(lit(sorted(set(amount_limits))).cast("array<long>"))
        )
        .withColumn("velocity_limit", explode(lit(sorted(set(velocity_limits)))))
        .select("*", explode(min_scores).alias("alert_level", "floor"))
        .withColumns(
            {
                "large_amount": col("amount_exceeds") >= col("amount_limit"),
                "high_velocity": col("velocity_exceeds") >= col("velocity_limit"),
            }
        )
    )
    is_alert = rules.score() >= col("floor")
    is_fraud = col("is_fraud")

    def count_payments_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return grid.groupBy("amount_limit", "velocity_limit", "alert_level").agg(
        count_payments_if(is_alert).alias("alerts"),
        count_payments_if(is_alert & is_fraud).alias("true_alerts"),
        count_payments_if(is_alert & ~is_fraud).alias("false_alerts"),
        count_payments_if(~is_alert & is_fraud).alias("missed"),
    )


def trailing_velocity(
    payments: DataFrame, rules: FraudRules = FraudRules()
) -> DataFrame:
    """For each payment, count its account's payments over the trailing minute, hour and day.

    ``amount_day_minor`` is the account's trailing one-day total in the payment's currency.
    """
    df = payments.select(
        "payment_id", "account_id", "currency", "amount_minor", "created_at"
    )
    one = lit(1).cast("bigint")
    count_specs = {
        "count_minute": (one, MINUTE),
        "count_hour": (one, HOUR),
        "count_day": (one, DAY),
    }
    with_counts = with_trailing_sums(
        Groups.of(df, ["account_id"]), "created_at", "payment_id", count_specs
    )
    with_amounts = with_trailing_sums(
        Groups.of(with_counts, ["account_id", "currency"], like=df),
        "created_at",
        "payment_id",
        {"amount_day": (to_wide_decimal("amount_minor"), DAY)},
    )
    return with_amounts.select(
        "payment_id",
        "account_id",
        *count_specs,
        try_cast_to_long("amount_day").alias("amount_day_minor"),
        (col("count_minute") > rules.velocity_limit).alias("flagged"),
    )


def amount_outliers(
    payments: DataFrame, mad_threshold: int = 10, min_history: int = 10
) -> DataFrame:
    """Find payments over ``mad_threshold`` median absolute deviations above the account median."""
    keys = ["account_id", "currency"]
    amount = col("amount_minor")
    df = payments.filter(amount > 0).select("payment_id", *keys, amount)
    with_deviation = (
        rank_values(Groups.of(df, keys), "amount_minor", "payment_id")
        .with_totals(median_minor=percentile("amount_minor", 50), history=count(amount))
        .with_columns(deviation=F.abs(amount - col("median_minor")))
    )
    with_mad = rank_values(with_deviation, "deviation", "payment_id").with_totals(
        spread_minor=percentile("deviation", 50)
    )
    is_outlier = (
        amount - col("median_minor") > to_wide_decimal("spread_minor") * mad_threshold
    )
    return (
        with_mad.rows()
        .filter((col("history") >= min_history) & is_outlier)
        .select(*df.columns, "median_minor", "spread_minor")
    )


def find_linked_accounts(payments: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the graph of shared instruments."""
    components = graphs.find_connected_components(
        graphs.find_shared_links(_get_account_instrument_pairs(payments))
    )
    with_sizes = (
        Groups.of(components, ["component"]).with_totals(size=count("node")).rows()
    )
    accounts = (
        payments.filter(is_non_empty("account_id"))
        .selectExpr("account_id AS node")
        .distinct()
    )
    return accounts.join(with_sizes, "node", "left").selectExpr(
        "node AS account_id",
        "coalesce(component, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def compute_fraud_proximity(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each account's distance to the nearest confirmed fraud, in shared-instrument hops."""
    frauds = with_labels(payments, reviews).filter(
        is_true("is_fraud") & is_non_empty("account_id")
    )
    seeds = checkpoint_dataframe(frauds.selectExpr("account_id AS node").distinct())
    distances = graphs.compute_shortest_distances(
        graphs.find_shared_links(_get_account_instrument_pairs(payments)), seeds
    )
    return distances.selectExpr(
        "node AS account_id", "hops", "nearest AS nearest_fraud_account"
    )


def _is_alert() -> Column:
    return col("risk_level").isin(*ALERT_LEVELS)


def _get_account_instrument_pairs(payments: DataFrame) -> DataFrame:
    pairs = payments.filter(is_non_empty("account_id")).select(
        col("account_id").alias("node"), payment_instrument().alias("link")
    )
    return checkpoint_dataframe(pairs.dropna().distinct())
