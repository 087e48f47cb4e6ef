"""Jobs that restore, look up, trace and export payments."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyrail.jobs.intake import add_payments
from tallyrail.model import INSTRUMENT_ENTRIES
from tallyrail.operators import events, journeys, payments
from tallyrail.sources.folders import Folder, TemporaryFolder
from tallyrail.sources.scratch import held, kept
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    BOOKED_KEYS,
    LEDGER_ENTRIES,
    OUTBOX,
    PAYMENT_JOURNEYS,
    PAYMENTS,
    SETTLEMENT_BATCHES,
    STATUS_ANSWERS,
)

SENSITIVE_ENTRIES = tuple(INSTRUMENT_ENTRIES.values())


@dataclass(frozen=True)
class PaymentIndex:
    """Looks up payments by id or idempotency key, skipping pages that cannot match.

    Payments are sorted by id. Idempotency key lookups use the sorted key index if it exists, and
    the payments' Bloom filters otherwise. ``index_payments`` applies this layout to initial data.
    """

    store: Store

    def with_ids(self, keys_df: DataFrame) -> DataFrame:
        """Return the full payment rows matching a ``payment_id`` in ``keys_df``."""
        return self.store.matching(PAYMENTS, keys_df)

    def holding(self, keys_df: DataFrame) -> DataFrame:
        """Look up payments by idempotency key, returning at least key, id and ``created_at``."""
        table = BOOKED_KEYS if self.store.has(BOOKED_KEYS) else PAYMENTS
        return self.store.matching(table, keys_df, BOOKED_KEYS.key)


def restore_payments(store: Store, records: DataFrame) -> DataFrame:
    """Restore missing payments from published events, unless the id or idempotency key is in use.

    Returns the outcome for every published payment.
    """
    columns = [
        "payment_id",
        "record_id",
        "idempotency_key",
        "account_id",
        "amount_minor",
        "currency",
    ]
    with store.commit("restore-payments") as commit:
        published = held(
            events.deduplicate_events(events.screen(records)).select(*columns)
        )
        outcomes = kept(payments.evaluate_restores(published, store.read(PAYMENTS)))
        # Usually only a few payments are missing, so fully decode just their events.
        record_ids = held(
            outcomes.filter(col("outcome") == payments.BOOKED).select("record_id")
        )
        decoded = events.deduplicate_events(
            events.screen(records.join(record_ids, "record_id", "left_semi"))
        )
        add_payments(commit, payments.events_to_payments(decoded))
    return outcomes


def answer_status_requests(
    store: Store, requests: DataFrame, output: Store | None = None
) -> None:
    """Write one response per unanswered request to ``output``, which defaults to ``store``."""
    output = output or store
    with output.commit("status", small_input=True) as commit:
        pending = commit.absent(STATUS_ANSWERS, requests)
        commit.append(
            STATUS_ANSWERS, payments.get_statuses(pending, PaymentIndex(store))
        )


def trace_payments(store: Store, records: DataFrame, confirmations: DataFrame) -> None:
    """Trace every payment from booking to bank confirmation, overwriting the previous results."""
    booked = store.read(PAYMENTS)
    outbox = store.read(OUTBOX)
    entries = store.read(LEDGER_ENTRIES)
    batches = store.read(SETTLEMENT_BATCHES)
    with store.commit("trace-payments") as commit:
        traced = journeys.trace(
            booked, outbox, records, entries, batches, confirmations
        )
        commit.replace(PAYMENT_JOURNEYS, traced)


def export_redacted(
    payments_df: DataFrame,
    target: str,
    redacted_keys: Sequence[str] = SENSITIVE_ENTRIES,
) -> str | None:
    """Export payments as Parquet partitioned by ``day``, dropping ``redacted_keys`` from metadata.

    Only the exported partitions are overwritten. Their previous files are not deleted, but moved to
    the sibling directory ``<target>.superseded``, which readers of the export should not have
    access to. Those files may contain metadata that this export redacts, so their path is returned
    for the caller to purge. Returns None if no partition was replaced.
    """
    root = Folder(payments_df.sparkSession, target)
    # Rebalancing writes a few large files per day while still splitting skewed days across tasks.
    redacted = payments.redact_metadata(payments_df, redacted_keys).hint(
        "rebalance", "day"
    )
    with TemporaryFolder(root, "_pending") as temp_dir:
        staging_dir = temp_dir.folder / "days"
        superseded = Folder(
            root.spark, f"{target.rstrip('/')}.superseded/{uuid.uuid4().hex}"
        )
        redacted.write.partitionBy("day").parquet(staging_dir.path)
        for partition in staging_dir.glob("day=*"):
            if (root / partition.name).exists():
                (root / partition.name).move_to(superseded / partition.name)
            partition.move_to(root / partition.name)
    return superseded.path if superseded.exists() else None
