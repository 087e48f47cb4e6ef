"""Streaming deduplication using idempotency key claims with a TTL.

A claim stays in Spark's keyed state until it expires. Spark calls Python once per state group, so
keys are hashed into a fixed number of buckets to bound the number of calls per micro-batch.

The state is only used to store and look up claims. ``claim_keys`` picks the winner for each key
within a micro-batch and distributes hot keys across all tasks. The state operator receives a hot
key only once per Arrow batch.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    pmod,
    sha2,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tallyrail.functions.columns import ColumnOrName, is_true
from tallyrail.functions.text import is_non_empty
from tallyrail.functions.times import timestamp_literal, to_micros, add_duration, utc
from tallyrail.jobs.clocks import (
    micros_to_timestamp,
    max_time_micros,
    get_clock,
    set_clock,
)
from tallyrail.operators.idempotency import KEY_COLUMN, KEY_TTL, claim_keys
from tallyrail.plans.groups import first_per_key, join_lookup
from tallyrail.plans.layout import filter_by_keys
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Commit, Lookups, Store
from tallyrail.sources.tables import CLAIM_ANSWERS, CLAIM_CLOCK
from tallyrail.streaming import keyed_state
from tallyrail.streaming.keyed_state import update_claims_state
from tallyrail.streaming.runner import StreamRunner

cloudpickle.register_pickle_by_value(keyed_state)

_CLAIM_COLUMNS = [KEY_COLUMN, "winner_seq", "claimed_at"]
_KEYS_PER_BUCKET = 1024

# The timestamp range supported by both Spark watermarks and pandas.
_EARLIEST = utc("1970-01-02")
_LATEST = utc("2260-01-01")


def stream_claims(
    runner: StreamRunner, submissions: DataFrame, ttl: timedelta = KEY_TTL
) -> StreamingQuery:
    """Resolve each keyed submission to its active claim, keeping only unexpired claims in state.

    A late submission, one older than a submission from a previous micro-batch, resolves to its
    key's latest claim, which is looked up in ``CLAIM_ANSWERS``.
    """

    def process_batch(commit: Commit, keyed: DataFrame) -> None:
        store = commit.store
        if store.has(CLAIM_ANSWERS):
            unprocessed = held(commit.absent(CLAIM_ANSWERS, keyed))
            claims = commit.related(CLAIM_ANSWERS, unprocessed, [KEY_COLUMN]).select(
                *_CLAIM_COLUMNS
            )
            latest_claims = first_per_key(claims, [KEY_COLUMN], desc("claimed_at"))
            joined = held(join_lookup(unprocessed, latest_claims, [KEY_COLUMN]))
            is_duplicate = is_true(
                col("submitted_at") < add_duration("claimed_at", ttl)
            )
            duplicates = joined.where(is_duplicate).withColumn("claimed", lit(False))
            results = claim_keys(joined.where(~is_duplicate), ttl)
            commit.append(
                CLAIM_ANSWERS, results.unionByName(CLAIM_ANSWERS.conform(duplicates))
            )
        else:
            commit.append(CLAIM_ANSWERS, claim_keys(keyed, ttl))
        clock_time = greatest(
            "submitted_at", micros_to_timestamp(get_clock(store, CLAIM_CLOCK))
        )
        if (high_water_mark := max_time_micros(keyed, clock_time)) is not None:
            set_clock(commit, CLAIM_CLOCK, high_water_mark)

    feed = submissions.where(is_non_empty(KEY_COLUMN)).select(
        "seq", KEY_COLUMN, "submitted_at"
    )
    num_buckets = runner.expected_keys // _KEYS_PER_BUCKET + 1
    return runner.start(
        "claims", feed, process_batch, memory=ActiveClaimsState(ttl, num_buckets)
    )


@dataclass(frozen=True)
class ActiveClaimsState:
    """A ``StateCache`` of unexpired claims."""

    lifetime: timedelta
    buckets: int

    @property
    def shape(self) -> str:
        """A signature of the settings that state compatibility depends on.

        Evicted claims could still be active under a longer TTL, and keys cannot change buckets.
        """
        return f"{to_micros(self.lifetime)}-micros-{self.buckets}-buckets"

    def replies(self, feed: DataFrame, store: Store) -> Mapping[str, DataFrame]:
        """Return the ``live`` stream of active claims for the keys in each micro-batch."""
        ttl = to_micros(self.lifetime)
        min_event_time = to_micros(_EARLIEST - utc("1970-01-01"))
        requested_keys = feed.select(_key_digest(), _clamp_event_time("submitted_at"))
        lookup_requests = requested_keys.mapInArrow(
            keyed_state.latest_per_key, requested_keys.schema
        ).selectExpr("*", "true AS asks", "0L AS claimed_at", "0L AS winner_seq")
        # A claim reaches the state one micro-batch after it is made, so its expiry is used as its
        # event time to keep it from being late. The watermark is delayed by the TTL so that these
        # event times do not advance it past the feed.
        stored_claims = store.stream(CLAIM_ANSWERS).where("claimed")
        claims = stored_claims.select(
            _key_digest(),
            _clamp_event_time(add_duration("claimed_at", self.lifetime)),
            lit(False).alias("asks"),
            unix_micros("claimed_at").alias("claimed_at"),
            "winner_seq",
        )
        live = (
            lookup_requests.unionByName(claims)
            .withWatermark("at", f"{ttl // 1000 + 2} milliseconds")
            .withColumn("bucket", pmod(xxhash64("key_digest"), lit(self.buckets)))
            .groupBy("bucket")
            .applyInPandasWithState(
                lambda _, pdf_iter, state: update_claims_state(
                    ttl, min_event_time, pdf_iter, state
                ),
                keyed_state.LIVE_CLAIM,
                keyed_state.CLAIM_STATE,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return {"live": live.withColumn("claimed_at", timestamp_micros("claimed_at"))}

    def lookups(
        self, state_outputs: Mapping[str, DataFrame], store: Store, last_run: int
    ) -> Lookups:
        """Return a lookup for the claims that may be active for a set of submissions."""
        return {
            (CLAIM_ANSWERS.name, (KEY_COLUMN,)): partial(
                _lookup_claims, state_outputs["live"], store, last_run
            )
        }


def _lookup_claims(
    live: DataFrame, store: Store, last_run: int, keyed: DataFrame
) -> DataFrame:
    claims = live.join(
        keyed.select(KEY_COLUMN, _key_digest()).distinct(), "key_digest"
    ).select(*_CLAIM_COLUMNS)
    if store.has_grown(CLAIM_ANSWERS, last_run):
        uncached_claims = (
            store.added(CLAIM_ANSWERS, last_run)
            .where("claimed")
            .select(*_CLAIM_COLUMNS)
        )
        claims = claims.union(filter_by_keys(uncached_claims, keyed, [KEY_COLUMN]))
    late = keyed.where(
        ~is_true(
            col("submitted_at") >= micros_to_timestamp(get_clock(store, CLAIM_CLOCK))
        )
    )
    if late.isEmpty():
        return claims
    return claims.union(
        store.matching(CLAIM_ANSWERS, late, [KEY_COLUMN])
        .where("claimed")
        .select(*_CLAIM_COLUMNS)
    )


def _key_digest() -> Column:
    return sha2(KEY_COLUMN, 256).alias("key_digest")


def _clamp_event_time(event_time: ColumnOrName) -> Column:
    return least(
        greatest(event_time, timestamp_literal(_EARLIEST)), timestamp_literal(_LATEST)
    ).alias("at")
