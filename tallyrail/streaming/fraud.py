"""Streaming fraud scoring, with each account's velocity count in Spark's keyed state.

Keyed state sends all rows for a key through one task, so the payments bypass it to avoid skew. The
fraud consumer stores each micro-batch's new payments as a *slice*, whose local counts are computed
across all tasks. An account's last row summarizes its slice. Only that row goes through the state
operator, which emits the account's count prior to the slice.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tallyrail.functions.times import to_micros
from tallyrail.operators import fraud
from tallyrail.operators.fraud import FraudRules
from tallyrail.plans.groups import join_lookup
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Commit
from tallyrail.sources.tables import FRAUD_ARRIVALS, FRAUD_SCORES
from tallyrail.streaming import keyed_state
from tallyrail.streaming.keyed_state import update_velocity_state
from tallyrail.streaming.runner import (
    StreamRunner,
    multiplex_streams,
    demultiplex_batch,
)

cloudpickle.register_pickle_by_value(keyed_state)


def stream_scores(
    runner: StreamRunner, rules: FraudRules = FraudRules()
) -> StreamingQuery:
    """Score each slice as it is stored. Slices scored by a batch job only update the counts."""
    arrivals = runner.store.stream(FRAUD_ARRIVALS)
    gap = to_micros(rules.velocity_gap)
    micros_cols = {name: unix_micros(name) for name in ("newest", "session_start")}
    summaries = arrivals.where("is_last").withColumns(micros_cols)
    prior_counts = (
        summaries.select(_account_key(), *keyed_state.SLICE_SUMMARY)
        .groupBy("account_key")
        .applyInPandasWithState(
            lambda key, pdf_iter, state: update_velocity_state(
                gap, key, pdf_iter, state
            ),
            keyed_state.VELOCITY_CARRY,
            keyed_state.VELOCITY_STATE,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("latest_at", timestamp_micros("latest_at"))
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        inputs = demultiplex_batch(held(batch_df))
        unscored = commit.absent(FRAUD_SCORES, inputs["arrivals"], ["slice_no"])
        keyed = unscored.select("*", _account_key())
        with_prior_counts = join_lookup(
            keyed, inputs["carries"], ["account_key", "slice_no"]
        )
        with_velocity = fraud.apply_prior_velocity(
            with_prior_counts, rules.velocity_gap
        )
        commit.append(
            FRAUD_SCORES,
            fraud.with_empty_review_fields(fraud.with_scores(with_velocity, rules)),
        )

    feed = multiplex_streams({"arrivals": arrivals, "carries": prior_counts})
    return runner.start("fraud-scores", feed, process_batch, "update")


def _account_key() -> Column:
    """Hash the account id, which may contain arbitrary bytes, into a fixed-size state key."""
    return sha2("account_id", 256).alias("account_key")
