"""Redrive the dead-letter topic by replaying its records to the consumers that failed them."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyrail.functions.times import timestamp_literal
from tallyrail.jobs.consumers import consume, standard_consumers
from tallyrail.jobs.topics import replay_dead_letters
from tallyrail.model import Topic
from tallyrail.operators import dead_letters
from tallyrail.operators.dead_letters import UNROUTABLE, ReplayFilter
from tallyrail.operators.fraud import FraudRules
from tallyrail.plans.groups import join_lookup
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    LEDGER_ENTRIES,
    PAYMENTS,
    REDRIVEN_LETTERS,
    UNROUTABLE_LETTERS,
)
from tallyrail.sources.topics import Topics


def redrive_dead_letters(
    store: Store,
    records: DataFrame,
    topics: Topics,
    as_of: datetime,
    replay_filter: ReplayFilter = ReplayFilter(),
    rules: FraudRules = FraudRules(),
    fixes: DataFrame | None = None,
) -> None:
    """Replay the selected dead letters in ``records`` and reprocess each with its consumer.

    The consumers only process replays. A replay that fails again becomes a new dead letter, which
    is not retried in this run. Dead letters with no matching consumer are quarantined. An
    interrupted run can be resumed by rerunning it.
    """
    consumers = standard_consumers(rules)
    routed_filter = replace(
        replay_filter, routes=tuple((Topic.RECEIVED, c.group) for c in consumers)
    )
    replay_dead_letters(store, records, topics, as_of, routed_filter, fixes)
    with store.commit("redrive", small_input=True) as commit:
        replays = topics.read(Topic.RECEIVED).filter(col("addressee").isNotNull())
        receipts = consume(commit, replays, consumers, topics, timestamp_literal(as_of))
        outcomes = dead_letters.get_replay_outcomes(
            replays, receipts, commit.staged(LEDGER_ENTRIES)
        )
        commit.append(REDRIVEN_LETTERS, outcomes)


def redrive_report(store: Store) -> DataFrame:
    """Return the outcome and current payment state for each redriven or unroutable dead letter."""
    unroutable = store.read(UNROUTABLE_LETTERS).select("record_id", "consumer_group")
    quarantined = unroutable.withColumns(
        {"outcome": lit(UNROUTABLE), "legs_added": lit(0)}
    )
    redriven = store.read(REDRIVEN_LETTERS)
    states = store.matching(PAYMENTS, redriven).selectExpr(
        "payment_id", "state AS state_after"
    )
    return join_lookup(
        redriven.unionByName(quarantined, allowMissingColumns=True),
        states,
        ["payment_id"],
    )
