"""Bulk ledger posting.

A leg is missing if the ledger has no entry for its payment and direction. These join keys are
indexed in ``posted_legs``, which is bucketed and sorted so that joins do not shuffle the ledger's
history. Each key is shuffled once, when it is added to the index, rather than on every run.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyrail.operators import ledger
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    LEDGER_ENTRIES,
    PAYMENTS,
    POSTED_LEGS,
    UNPOSTABLE_PAYMENTS,
)


def post_ledger(store: Store) -> None:
    """Append all missing legs for booked payments. Existing legs are never overwritten."""
    unlisted = read_legs_since_bulk_run(store)
    with missing_legs(store, unlisted) as missing, store.commit(
        "post-ledger"
    ) as commit:
        unpostable = store.read(PAYMENTS).filter(~ledger.is_postable())
        commit.append_new(
            UNPOSTABLE_PAYMENTS,
            unpostable.withColumn("reason", lit(ledger.AMOUNT_NOT_POSITIVE)),
        )
        commit.append(LEDGER_ENTRIES, missing)
        posted = POSTED_LEGS.conform(commit.staged(LEDGER_ENTRIES))
        commit.append(POSTED_LEGS, unlisted.union(posted))


def read_legs_since_bulk_run(store: Store) -> DataFrame:
    """Read the entries added by other jobs since the last bulk run, skipping older files."""
    entries = POSTED_LEGS.conform(store.read(LEDGER_ENTRIES))
    if not store.has(POSTED_LEGS):
        return entries
    (max_indexed_id,) = store.read(POSTED_LEGS).agg(F.max("entry_id")).first()
    unindexed = (
        entries
        if max_indexed_id is None
        else entries.filter(col("entry_id") > max_indexed_id)
    )
    return unindexed.limit(0) if unindexed.isEmpty() else unindexed


@contextmanager
def missing_legs(store: Store, unlisted: DataFrame) -> Iterator[DataFrame]:
    """Yield the expected legs missing from the ledger. Only valid inside the ``with`` block."""
    join_keys = list(LEDGER_ENTRIES.key)
    with store.bucketed(POSTED_LEGS) as indexed:
        expected = ledger.legs(store.read(PAYMENTS))
        yield expected.join(indexed, join_keys, "left_anti").join(
            unlisted, join_keys, "left_anti"
        )
