"""Jobs that score booked payments, record fraud reviews and train the classifier."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from tallyrail.functions.times import timestamp_literal
from tallyrail.operators import fraud, models
from tallyrail.operators.fraud import FraudRules
from tallyrail.plans.groups import first_per_key
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    FRAUD_ARRIVALS,
    FRAUD_MODEL,
    FRAUD_REVIEWS,
    FRAUD_SCORES,
    PAYMENTS,
)


def score_payments(store: Store, rules: FraudRules = FraudRules()) -> None:
    """Store scores for unscored payments, skipping those already queued for streaming scoring."""
    with store.commit("score-fraud") as commit:
        scored = commit.absent(FRAUD_ARRIVALS, fraud.score(store.read(PAYMENTS), rules))
        commit.append_new(FRAUD_SCORES, fraud.with_empty_review_fields(scored))


def record_reviews(store: Store) -> None:
    """Update each stored score's review fields from its payment's latest review."""
    with store.commit("record-reviews") as commit:
        latest_first = desc("reviewed_at"), desc("review_id")
        reviews = first_per_key(
            store.read(FRAUD_REVIEWS), ["payment_id"], *latest_first
        )
        review_fields = struct(*FRAUD_SCORES.mutable)
        existing = store.read(FRAUD_SCORES).select(
            "payment_id", review_fields.alias("noted")
        )
        changed = reviews.join(existing, "payment_id").filter(
            review_fields != col("noted")
        )
        commit.update(FRAUD_SCORES, changed)


def train_classifier(store: Store, cutoff: datetime) -> None:
    """Train on data available before ``cutoff`` and overwrite the stored model."""
    train_df = store.read(PAYMENTS).filter(
        col("created_at") < timestamp_literal(cutoff)
    )
    weights = models.train_classifier(
        models.build_fraud_features(train_df), store.read(FRAUD_REVIEWS), cutoff
    )
    with store.commit("train-classifier") as commit:
        commit.replace(FRAUD_MODEL, FRAUD_MODEL.of_rows(store.spark, weights.items()))


def classify(store: Store, since: datetime) -> DataFrame:
    """Return the stored model's ``fraud_probability`` for payments created at or after ``since``."""
    weights = dict(store.read(FRAUD_MODEL).collect())
    if not weights:
        raise LookupError("the store has no fraud model; train one first")
    features = models.build_fraud_features(store.read(PAYMENTS))
    return features.filter(col("created_at") >= timestamp_literal(since)).select(
        "payment_id",
        "account_id",
        models.fraud_probability(weights).alias("fraud_probability"),
    )
