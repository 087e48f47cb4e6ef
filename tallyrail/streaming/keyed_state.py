"""Update functions for Spark's keyed state operators, called per account or per bucket of keys.

This module is pickled by value for the executors, so it must not import from ``tallyrail``. All
timestamps are microseconds since the Unix epoch.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

VELOCITY_STATE = "latest_at bigint, velocity_count bigint"
VELOCITY_CARRY = f"account_key string, slice_no bigint, {VELOCITY_STATE}"
SLICE_SUMMARY = ("slice_no", "place", "newest", "session_start", "session_place")

CLAIM_STATE = (
    "key_digests array<string>, claimed_at array<bigint>, winner_seqs array<bigint>"
)
LIVE_CLAIM = "key_digest string, claimed_at bigint, winner_seq bigint"
CLAIM_MENTION = ("key_digest", "asks", "claimed_at", "winner_seq")


def update_velocity_state(
    gap: int, key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update an account's counter from its slice summaries and emit its value before each slice."""
    counter, prior_counts = state.getOption, []
    summaries = [row for pdf in pdf_iter for row in _rows(pdf, SLICE_SUMMARY)]
    for slice_no, slice_size, slice_latest_at, session_start, session_size in sorted(
        summaries
    ):
        if counter is None:
            counter = slice_latest_at, session_size
            continue
        prior_counts.append((*key, slice_no, *counter))
        latest_at, count = counter
        is_new_session = session_start > latest_at + gap
        counter = max(latest_at, slice_latest_at), (
            session_size if is_new_session else count + slice_size
        )
    state.update(counter)
    if prior_counts:
        yield _to_pandas_df(prior_counts, VELOCITY_CARRY)


def update_claims_state(
    ttl: int, min_event_time: int, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep the latest claim for each key in a bucket, and emit the claims for requested keys.

    Expired claims are evicted on every update, and a timeout removes the bucket after its last
    claim expires. Event times are clamped to ``min_event_time``, so no claim expires before the
    watermark reaches it.
    """
    if state.hasTimedOut:
        state.remove()
        return
    claims = {claim[0]: claim for claim in zip(*state.getOption or ())}
    requested_digests = set()
    for pdf in pdf_iter:
        for digest, is_lookup, claimed_at, winner_seq in _rows(pdf, CLAIM_MENTION):
            if is_lookup:
                requested_digests.add(digest)
            else:
                claims[digest] = max(
                    (digest, claimed_at, winner_seq), claims.get(digest, ())
                )
    if not claims:
        return

    def get_expiry_millis(claim: tuple) -> int:
        return -(-max(claim[1] + ttl, min_event_time) // 1000)

    watermark = state.getCurrentWatermarkMs()
    active_claims = [
        claim for claim in claims.values() if get_expiry_millis(claim) >= watermark
    ]
    state.update(tuple(map(list, zip(*active_claims))) or ([], [], []))
    state.setTimeoutTimestamp(
        max([watermark + 1, *map(get_expiry_millis, active_claims)])
    )
    if matched_claims := [
        claim for digest, claim in claims.items() if digest in requested_digests
    ]:
        yield _to_pandas_df(matched_claims, LIVE_CLAIM)


def latest_per_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``key_digest``, keeping the latest event time ``at``."""
    for batch in batches:
        by_key = pa.table(batch).group_by("key_digest", use_threads=False)
        latest = by_key.aggregate([("at", "max")])
        yield from latest.rename_columns({"at_max": "at"}).select(
            batch.column_names
        ).to_batches()


def _to_pandas_df(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(
        rows, columns=[column.split()[0] for column in schema.split(", ")]
    )


def _rows(pdf: pd.DataFrame, column_names: tuple[str, ...]) -> Iterator[tuple]:
    return zip(*[pdf[name].tolist() for name in column_names])
