"""ML model and sketch queries. Their results are approximate, so tests check their accuracy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.times import utc
from tallyrail.jobs import fraud as jobs
from tallyrail.operators import models, monitoring
from tallyrail.queries.common import SandboxStore, read
from tallyrail.queries.fraud import load_scores_and_reviews
from tallyrail.sources.store import Store
from tallyrail.sources.tables import LEDGER_ENTRIES, PAYMENTS, SUBMISSIONS


def fit_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each fraud rule, using analyst reviews as labels."""
    return models.fit_rule_weights(*load_scores_and_reviews(spark, data_dir))


def fraud_classifier(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = utc("2025-02-20")
) -> DataFrame:
    """Train and save a model on earlier labels, and predict later payments' fraud probability."""
    store = SandboxStore.of(spark, data_dir).store
    jobs.train_classifier(store, cut_off)
    return jobs.classify(store, cut_off)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by payment behavior, so limits can be set per segment."""
    return models.cluster_accounts(read(spark, data_dir, PAYMENTS))


def volume_forecast(
    spark: SparkSession, data_dir: str, *, start: datetime = utc("2025-02-22")
) -> DataFrame:
    """Return a one-week forecast of hourly payment counts per rail, with the actual counts."""
    return models.volume_forecast(read(spark, data_dir, PAYMENTS), start)


def approx_capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate booking-to-posting latency percentiles per rail and day."""
    store = Store.existing(spark, data_dir)
    return monitoring.estimate_capture_latency(
        store.read(PAYMENTS), store.read(LEDGER_ENTRIES)
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and instrument counts per rail, by day and trailing week."""
    return monitoring.estimate_active_accounts(read(spark, data_dir, PAYMENTS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequent accounts and idempotency keys in the submissions."""
    return monitoring.find_heavy_hitters(read(spark, data_dir, SUBMISSIONS))
