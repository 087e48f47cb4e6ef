"""Compact and index tables so that point lookups avoid full scans."""

from collections.abc import Iterable

from tallyrail.plans.layout import range_partition_and_sort
from tallyrail.sources.store import Store
from tallyrail.sources.tables import BOOKED_KEYS, PAYMENTS, Table


def compact(store: Store, tables: Iterable[Table]) -> None:
    """Rewrite each table as a few large files, range-partitioned and sorted by its lookup key.

    Every run adds files that span the whole key range, so a lookup must check each file's Bloom
    filter. After compaction, a key is in at most one file per partition. Rows are unchanged and
    streams do not reprocess them. No other job may write to these tables concurrently.
    """
    with store.commit("compact") as commit:
        for table in filter(store.has, tables):
            df = store.read(table).withColumn("part", table.part)
            commit.replace(
                table,
                range_partition_and_sort(
                    df, "part", *(table.searched_by or table.key)[:1]
                ),
            )


def build_idempotency_key_index(store: Store) -> None:
    """Create the idempotency key index of payments if missing. Later bookings append to it."""
    if not store.has(BOOKED_KEYS):
        with store.commit("list-keys") as commit:
            keys = BOOKED_KEYS.conform(store.read(PAYMENTS))
            commit.replace(
                BOOKED_KEYS, range_partition_and_sort(keys, *BOOKED_KEYS.key)
            )


def index_payments(store: Store) -> None:
    """Optimize payments for lookups by payment id and by idempotency key."""
    compact(store, [PAYMENTS, BOOKED_KEYS])
    build_idempotency_key_index(store)
