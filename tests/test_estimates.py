"""Tests that validate models against held-out data and sketches against exact counts."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyrail import Store
from tallyrail.functions.times import timestamp_literal, utc
from tallyrail.jobs.fraud import classify, train_classifier
from tallyrail.operators import models
from tallyrail.queries import estimates, fragments
from tallyrail.queries.fraud import FRAUD_RULE_BACKTEST_SQL
from tallyrail.sources.tables import FRAUD_REVIEWS, PAYMENTS
from tests.odd_tables import EdgeCaseTables
from tests.support import (
    START,
    at,
    make_df,
    collect_by_key,
    make_store,
    payment,
    run_sql,
    collect_tuples,
)

CUT_OFF = utc("2025-02-20")


@pytest.fixture(scope="module")
def month_dir(data_root):
    """Return the path to a realistic dataset large enough to measure model accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return make_store(
        spark, tmp_path_factory.mktemp("odd"), **EdgeCaseTables(seed=6).tables()
    ).root.path


@pytest.fixture(params=["month_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_rule_weights_minimize_regularized_loss(spark, data_dir):
    backtest = (
        run_sql(data_dir, FRAUD_RULE_BACKTEST_SQL).to_pandas().assign(intercept=True)
    )
    fitted = collect_by_key(
        estimates.fit_rule_weights(spark, data_dir), "term", "weight", "examples"
    )
    design_matrix = backtest[list(fitted)].to_numpy(float)
    weights, examples = np.array(list(fitted.values())).T
    is_rule = np.array([term != "intercept" for term in fitted])

    def loss(candidate):
        margin = design_matrix @ candidate
        log_loss = (
            backtest["labelled"] * np.logaddexp(0, margin) - backtest["frauds"] * margin
        )
        return (
            log_loss.sum() / backtest["labelled"].sum()
            + 0.0005 * (candidate[is_rule] ** 2).sum()
        )

    assert list(examples) == list(backtest["labelled"] @ design_matrix)
    perturbations = np.random.default_rng(0).normal(scale=0.001, size=(100, 4))
    assert all(loss(weights) < loss(weights + delta) for delta in perturbations)


def test_classifier_ranks_held_out_fraud_above_legitimate_payments(spark, month_dir):
    scores = collect_by_key(
        estimates.fraud_classifier(spark, month_dir), "payment_id", "fraud_probability"
    )
    holdout = sql_rows(
        month_dir,
        f"""WITH {fragments.LABELS_CTE} SELECT payment_id, is_fraud
        FROM payments LEFT JOIN labels USING (payment_id) WHERE created_at >= '{CUT_OFF}'""",
    )
    fraud_scores, legitimate_scores = (
        np.array(
            [
                scores[payment_id]
                for payment_id, label in holdout
                if label is target_label
            ]
        )
        for target_label in (True, False)
    )
    assert len(scores) == len(holdout)
    assert all(0 <= score <= 1 for score in scores.values())
    assert (fraud_scores[:, None] > legitimate_scores).mean() >= 0.72


def test_classifier_has_no_temporal_leakage(spark, data_root):
    store = Store.existing(spark, data_root / "sf0.01")
    payments_df = store.read(PAYMENTS)
    reviews_df = store.read(FRAUD_REVIEWS)
    past_payments_df = payments_df.where(
        col("created_at") < timestamp_literal(CUT_OFF)
    ).drop(*PAYMENTS.mutable)
    past_reviews_df = reviews_df.where(col("reviewed_at") < timestamp_literal(CUT_OFF))
    full_data_model = models.train_classifier(
        models.build_fraud_features(payments_df), reviews_df, CUT_OFF
    )
    past_data_model = models.train_classifier(
        models.build_fraud_features(past_payments_df), past_reviews_df, CUT_OFF
    )
    assert full_data_model == pytest.approx(past_data_model, abs=1e-6)


def test_single_class_model_is_constant_and_loads_from_store(spark, store_of):
    review = {
        "review_id": 1,
        "payment_id": "p1",
        "reviewed_at": START,
        "is_fraud": False,
    }
    payments = [payment("p1"), payment("p2", 9), payment("p3", 9, amount_minor=-1)]
    store = store_of(payments=payments, fraud_reviews=[review])
    with pytest.raises(LookupError):
        classify(store, at(5))
    train_classifier(store, at(5))
    scores = collect_by_key(
        classify(Store(spark, store.root.path), at(5)),
        "payment_id",
        "fraud_probability",
    )
    assert scores == pytest.approx({"p2": 1 / 3, "p3": 1 / 3})


def test_segments_are_compact_and_deterministic(spark, splitting_spark, data_dir):
    accounts = estimates.account_segments(spark, data_dir).toPandas()
    count_cols = ["payment_count", "active_days"]
    share_cols = ["card_share", "large_share"]
    features = np.hstack([np.log(accounts[count_cols]), accounts[share_cols]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = accounts["segment"].to_numpy()
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), segments].sum() <= 0.6 * (features**2).sum()
    )

    rerun_segments = collect_by_key(
        estimates.account_segments(splitting_spark, data_dir), "account_id", "segment"
    )
    assert rerun_segments == dict(zip(accounts["account_id"], segments))


def test_accounts_with_identical_features_share_a_segment(spark):
    payments_df = make_df(
        spark, PAYMENTS, [payment(name, account_id=name) for name in "abc"]
    )
    assert (
        len(set(collect_tuples(models.cluster_accounts(payments_df), "segment"))) == 1
    )


def test_forecast_beats_mean_baseline_without_leakage(spark, month_dir):
    start = utc("2025-02-22")
    baseline = dict(
        sql_rows(
            month_dir,
            f"""SELECT source, count(*) / 504 FROM payments
            WHERE created_at >= '2025-02-01' AND created_at < '{start}' GROUP BY source""",
        )
    )
    actual = sql_rows(
        month_dir,
        f"""SELECT source, date_trunc('hour', created_at), count(*) FROM payments
        WHERE created_at >= '{start}' AND created_at < '2025-03-01' GROUP BY ALL""",
    )
    forecasts = collect_tuples(estimates.volume_forecast(spark, month_dir))
    assert len(forecasts) == 168 * len(baseline)
    assert [
        (source, hour, count) for source, hour, _, count in forecasts if count
    ] == sorted(actual)
    error = sum(abs(forecast - count) for *_, forecast, count in forecasts)
    assert error <= 0.9 * sum(
        abs(baseline[source] - count) for source, *_, count in forecasts
    )

    history_df = (
        Store(spark, month_dir)
        .read(PAYMENTS)
        .where(col("created_at") < timestamp_literal(start))
    )
    assert collect_tuples(models.volume_forecast(history_df, start).drop("actual")) == [
        row[:3] for row in forecasts
    ]


def test_edge_case_rows_get_valid_predictions(spark, odd_dir):
    scores = collect_tuples(
        estimates.fraud_classifier(spark, odd_dir), "fraud_probability"
    )
    forecasts = collect_tuples(estimates.volume_forecast(spark, odd_dir), "forecast")
    assert scores and all(0 <= score <= 1 for (score,) in scores)
    assert len(forecasts) == 3 * 168 and all(
        0 <= count < math.inf for (count,) in forecasts
    )


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT source, created_at::DATE, list_sort(list(epoch_us(posted) - epoch_us(created_at)))
        FROM payments JOIN (SELECT payment_id, min(created_at) AS posted FROM ledger_entries
                            GROUP BY payment_id) USING (payment_id)
        GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_tuples(estimates.approx_capture_latency(spark, data_dir))
    for (*group_key, latencies), row in zip(exact, estimated, strict=True):
        assert row[:3] == (*group_key, len(latencies))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * len(latencies)), 1)
            assert (
                estimate
                in latencies[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(latencies))
                ]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = sql_rows(
        data_dir,
        f"""SELECT source, created_at::DATE + age::INT, count(*) FILTER (age = 0) AS today,
            count(DISTINCT account) FILTER (age = 0), count(DISTINCT instrument) FILTER (age = 0),
            count(DISTINCT account), count(DISTINCT instrument)
        FROM (SELECT *, nullif(account_id, '') AS account, {fragments.INSTRUMENT_EXPR} AS instrument,
                  unnest(range(7)) AS age FROM payments)
        GROUP BY 1, 2 HAVING today > 0 ORDER BY 1, 2""",
    )
    estimated = collect_tuples(estimates.approx_active_accounts(spark, data_dir))
    for expected, row in zip(exact, estimated, strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_heavy_hitters_match_keys_meeting_frequency_threshold(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT day, kind, key, count(*), total
        FROM (SELECT day, total, unnest(['ACCOUNT', 'IDEMPOTENCY_KEY']) AS kind,
                  unnest([account_id, idempotency_key]) AS key
              FROM (SELECT *, submitted_at::DATE AS day, count(*) OVER (PARTITION BY day) AS total
                    FROM submissions))
        WHERE key <> '' GROUP BY ALL HAVING count(*) * 200 >= total""",
    )
    assert collect_tuples(estimates.approx_hot_keys(spark, data_dir)) == sorted(exact)
