"""ML models: rule weights, fraud classification, account segmentation and volume forecasting."""

import math
from collections.abc import Mapping
from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count_distinct,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    sin,
    stddev_pop,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from tallyrail.functions.columns import floor_div
from tallyrail.functions.text import entry
from tallyrail.functions.times import (
    DAY,
    HOUR,
    WEEK,
    timestamp_literal,
    to_micros,
    intervals_between,
    utc_day,
)
from tallyrail.operators import fraud, risk
from tallyrail.operators.fraud import RULE_NAMES, FraudRules
from tallyrail.plans.scans import running_sum
from tallyrail.sources.scratch import checkpoint_dataframe
from tallyrail.sources.tables import RULE_WEIGHTS

INTERCEPT = "intercept"

_CHANNEL_BUCKETS = 16
_HOURS_PER_DAY = DAY // HOUR
_HOURS_PER_WEEK = WEEK // HOUR


def fit_rule_weights(
    scored: DataFrame, reviews: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit an L2-regularized logistic regression of the review labels on the three rule flags.

    Three flags give eight combinations. Spark aggregates the label counts for each, and these are
    sufficient statistics for an exact fit regardless of the number of payments.
    """
    label_counts = (
        risk.backtest_rules(scored, reviews).filter(col("labelled") > 0).collect()
    )
    sample_counts = np.array([row.labelled for row in label_counts])
    fraud_counts = np.array([row.frauds for row in label_counts])
    rows = []
    if 0 < fraud_counts.sum() < sample_counts.sum():
        design_matrix = np.array(
            [[1, *(row[name] for name in RULE_NAMES)] for row in label_counts]
        )
        weights = _fit_logistic(design_matrix, sample_counts, fraud_counts, l2_penalty)
        rows = list(
            zip(
                (INTERCEPT, *RULE_NAMES),
                weights.tolist(),
                (sample_counts @ design_matrix).tolist(),
            )
        )
    return RULE_WEIGHTS.of_rows(scored.sparkSession, rows)


def build_fraud_features(
    payments: DataFrame, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Build a numeric ``features`` struct per payment, using only that payment and earlier ones."""
    # Integer thousandths sum exactly, so the account mean does not depend on partitioning.
    scaled_log_amount = F.round(log1p(greatest("amount_minor", lit(0))) * 1000).cast(
        "bigint"
    )
    age_days = entry("account_age_days").try_cast("bigint")
    inputs = fraud.select_rule_inputs(
        payments,
        scaled_log_amount.alias("size"),
        when(age_days >= 0, age_days).alias("age_days"),
        pmod(xxhash64(entry("channel")), lit(_CHANNEL_BUCKETS)).alias("channel"),
        (col("source") == "CARD").alias("by_card"),
    )
    history = (
        fraud.build_velocity_groups(inputs, rules.velocity_gap)
        .with_scans(sizes_so_far=running_sum("size"))
        .rows()
    )
    log_amount = col("size") / 1000
    mean_log_amount = col("sizes_so_far") / col("account_position") / 1000
    time_of_day_angle = (
        pmod(unix_micros("created_at"), lit(to_micros(DAY))) / to_micros(DAY) * math.tau
    )
    features = {
        **rules.flags(),
        "log_amount": _clamp(log_amount, 0, math.log(100 * rules.amount_limit)),
        "above_usual": _clamp(log_amount - mean_log_amount, 0, 5),
        "log_velocity": log("velocity_count"),
        "opened_today": col("is_new"),
        "log_age": coalesce(log1p("age_days"), lit(0)),
        "age_unknown": col("age_days").isNull(),
        "by_card": col("by_card"),
        "clock_sine": sin(time_of_day_angle),
        "clock_cosine": cos(time_of_day_angle),
        **{
            f"channel_{bucket}": col("channel") == bucket
            for bucket in range(_CHANNEL_BUCKETS)
        },
    }
    feature_struct = struct(
        *[value.cast("double").alias(name) for name, value in features.items()]
    )
    return history.select(
        "payment_id", "account_id", "created_at", feature_struct.alias("features")
    )


def train_classifier(
    features: DataFrame, reviews: DataFrame, cutoff: datetime
) -> dict[str, float]:
    """Train a logistic regression on payments and reviews before ``cutoff``.

    Returns weights by feature name. If either class is missing, returns only an intercept for the
    smoothed base rate.
    """
    labels = risk.get_latest_labels(
        reviews.filter(col("reviewed_at") < timestamp_literal(cutoff))
    )
    training_data = checkpoint_dataframe(
        features.filter(col("created_at") < timestamp_literal(cutoff))
        .join(labels, "payment_id")
        .select(
            array_to_vector(array("features.*")).alias("features"),
            col("is_fraud").cast("double").alias("label"),
        )
    )
    fraud_count, non_fraud_count = training_data.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (fraud_count and non_fraud_count):
        return {INTERCEPT: math.log((fraud_count + 1) / (non_fraud_count + 1))}
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(training_data)
    feature_names = features.schema["features"].dataType.names
    return {
        INTERCEPT: model.intercept,
        **dict(zip(feature_names, model.coefficients.toArray().tolist())),
    }


def fraud_probability(weights: Mapping[str, float]) -> Column:
    """Return the predicted probability as a column expression over ``build_fraud_features`` rows."""
    terms = [
        col("features")[name] * weights[name] for name in weights if name != INTERCEPT
    ]
    return 1 / (1 + exp(-sum(terms, lit(weights[INTERCEPT]))))


def cluster_accounts(
    payments: DataFrame,
    num_segments: int = 5,
    large_amount_threshold: int = FraudRules.amount_limit,
) -> DataFrame:
    """Cluster accounts by payment count, active days, and share of card and large payments."""
    feature_names = ["payment_count", "active_days", "card_share", "large_share"]
    count = F.count("*")
    accounts = checkpoint_dataframe(
        payments.groupBy("account_id").agg(
            count.alias("payment_count"),
            count_distinct(utc_day("created_at")).alias("active_days"),
            (count_if(col("source") == "CARD") / count).alias("card_share"),
            (count_if(col("amount_minor") > large_amount_threshold) / count).alias(
                "large_share"
            ),
        )
    )
    features = [
        log("payment_count"),
        log("active_days"),
        col("card_share"),
        col("large_share"),
    ]
    stat_exprs = [
        array(F.round(avg(feature), 9), F.round(stddev_pop(feature), 9))
        for feature in features
    ]
    account_count, *feature_stats = accounts.agg(count, *stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return accounts.withColumn("segment", lit(0))
    standardized = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    vectors = accounts.withColumn("point", array_to_vector(array(*standardized)))
    # Seeded k-means initialization depends on partitioning and row order, so pin both.
    num_partitions = math.ceil(account_count / 250_000)
    partitioned = vectors.repartition(
        num_partitions, "account_id"
    ).sortWithinPartitions("account_id")
    kmeans = KMeans(
        k=num_segments,
        featuresCol="point",
        predictionCol="segment",
        seed=1,
        maxIter=50,
        tol=0.005,
    )
    model = kmeans.fit(checkpoint_dataframe(partitioned.select("point")))
    return model.transform(vectors).select("account_id", *feature_names, "segment")


def volume_forecast(payments: DataFrame, start: datetime) -> DataFrame:
    """Return hourly forecast and actual payment counts per rail for the week beginning ``start``.

    The forecast is the rail's average volume for that weekday times the hour's share of daily
    volume. Both use the rail's full history, exponentially weighted with a one-week half-life.
    """
    hourly_counts = (
        payments.filter(col("created_at") < timestamp_literal(start + WEEK))
        .groupBy(
            "source",
            intervals_between(timestamp_literal(start), "created_at", HOUR).alias(
                "hour"
            ),
        )
        .count()
    )
    hour, count = col("hour"), col("count")
    decay = when(hour < 0, F.pow(lit(2.0), floor_div(hour, _HOURS_PER_WEEK)))
    # Normalize so that the weekly weights since the rail's first payment sum to 1.
    weight = decay / (1 - F.min(decay).over(Window.partitionBy("source")))
    hour_of_week_volumes = (
        hourly_counts.withColumn("weighted", (count * weight).cast("decimal(38,20)"))
        .groupBy("source", pmod(hour, lit(_HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.sum("weighted").alias("usual"),
            F.sum(when(hour >= 0, count)).alias("actual"),
        )
    )
    week_hours = explode(
        sequence(lit(0).cast("bigint"), lit(_HOURS_PER_WEEK - 1))
    ).alias("slot")
    time_spine = (
        hourly_counts.filter(hour < 0)
        .select("source")
        .distinct()
        .select("source", week_hours)
    )
    hour_of_week = col("slot")

    def sum_baseline_over(*partition_cols: Column) -> Column:
        return (
            F.sum("usual")
            .over(Window.partitionBy("source", *partition_cols))
            .cast("double")
        )

    hour_share = try_divide(
        sum_baseline_over(hour_of_week % _HOURS_PER_DAY), sum_baseline_over()
    )
    forecast = sum_baseline_over(floor_div(hour_of_week, _HOURS_PER_DAY)) * hour_share
    hour_start = timestamp_micros(
        unix_micros(timestamp_literal(start)) + hour_of_week * to_micros(HOUR)
    )
    return time_spine.join(hour_of_week_volumes, ["source", "slot"], "left").select(
        "source",
        hour_start.alias("hour_start"),
        coalesce(forecast, lit(0.0)).alias("forecast"),
        coalesce("actual", lit(0)).alias("actual"),
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _fit_logistic(
    design_matrix: np.ndarray,
    sample_counts: np.ndarray,
    positive_counts: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Minimize mean log loss by Newton's method. The intercept (first weight) is not penalized."""
    sample_weights = sample_counts / sample_counts.sum()
    positive_rates = positive_counts / sample_counts
    ridge = 2 * l2_penalty * np.diag([0] + [1] * (design_matrix.shape[1] - 1))
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        predicted = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (sample_weights * (predicted - positive_rates))
            + ridge @ weights
        )
        hessian = (
            design_matrix.T * sample_weights * predicted * (1 - predicted)
        ) @ design_matrix + ridge
        step = np.linalg.solve(hessian, gradient)
        # Damp large steps, because the quadratic approximation only holds locally.
        weights -= step / max(1.0, np.abs(design_matrix @ step).max())
        if np.abs(step).max() < 1e-10:
            break
    return weights
