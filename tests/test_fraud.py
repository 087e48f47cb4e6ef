"""Tests for the fraud scoring rules."""

from datetime import timedelta
from itertools import product

import pytest

from tallyrail.jobs.fraud import score_payments
from tallyrail.operators import fraud
from tallyrail.operators.fraud import FraudRules
from tallyrail.sources.tables import FRAUD_SCORES, PAYMENTS
from tests.support import make_df, collect_by_key, payment, collect_tuples

NEW_ACCOUNT_METADATA = {"account_age_days": "0"}


def test_score_and_risk_level_for_every_rule_combination(spark):
    rules = FraudRules(new_account_limit=0)
    rows = [
        {"amount_minor": amount, "velocity_count": count, "is_new": is_new}
        for amount, count, is_new in product(
            [1_000_000, 1_000_001], [10, 11], [False, True]
        )
    ]
    features_df = make_df(
        spark, "amount_minor bigint, velocity_count bigint, is_new boolean", rows
    )
    scored = collect_tuples(
        fraud.with_scores(features_df, rules), *fraud.RULE_NAMES, "score", "risk_level"
    )
    assert [(float(score), level) for *_, score, level in scored] == [
        (0.0, "LOW"),
        (0.3, "MEDIUM"),
        (0.5, "HIGH"),
        (0.8, "CRITICAL"),
        (0.4, "MEDIUM"),
        (0.7, "HIGH"),
        (0.9, "CRITICAL"),
        (1.0, "CRITICAL"),
    ]


@pytest.mark.parametrize(("gap", "flagged"), [(59, 2), (60, 2), (60.000001, 0)])
def test_velocity_resets_only_when_gap_exceeds_one_minute(either_spark, gap, flagged):
    payments = [payment(f"p{i:02}", i * gap) for i in range(12)]
    scored_df = fraud.score(make_df(either_spark, PAYMENTS, payments))
    flags = list(collect_by_key(scored_df, "payment_id", "high_velocity").values())
    assert flags == [False] * (12 - flagged) + [True] * flagged


def test_scores_are_stored_once_with_custom_thresholds(store_of):
    store = store_of(
        payments=[
            payment("p1", amount_minor=1),
            payment("p2", 90, metadata=NEW_ACCOUNT_METADATA),
        ]
    )
    rules = FraudRules(100, 0.1, 1, timedelta(minutes=2), 0.2, 100, 0.4)
    score_payments(store, rules)
    score_payments(store)
    signals = [
        "amount exceeds threshold",
        "velocity: >1 txns/min for account",
        "new account with large transaction",
    ]
    assert collect_by_key(
        store.read(FRAUD_SCORES), "payment_id", "score", "signals", "reviewed_by"
    ) == {
        "p1": (0.0, [], None),
        "p2": (0.7, signals, None),
    }
