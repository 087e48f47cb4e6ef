"""Run a handler on every micro-batch with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tallyrail.functions.times import HOUR, timestamp_literal
from tallyrail.sources.folders import Folder
from tallyrail.sources.scratch import COMPACT_CODEC, ScratchSpace, held
from tallyrail.sources.store import Commit, Lookups, Store

BatchHandler = Callable[[Commit, DataFrame], None]

# Streaming defaults, applied unless the session overrides them. State is kept off-heap in RocksDB,
# only its changelog is uploaded, and eviction is deferred to the next micro-batch with data.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_FEED_COLUMN = "_feed"
_START_LOCK = threading.Lock()


class StateCache(Protocol):
    """Streaming state that tracks store tables so a batch handler can avoid scanning them."""

    # Part of the checkpoint path. Changing it starts a new checkpoint with empty state.
    shape: str

    def replies(self, stream_df: DataFrame, store: Store) -> Mapping[str, DataFrame]:
        """Return named streams of the cached state relevant to each micro-batch."""

    def lookups(
        self, state_outputs: Mapping[str, DataFrame], store: Store, last_run: int
    ) -> Lookups:
        """Build lookups from one micro-batch's state outputs, which are current up to ``last_run``."""


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write to ``store`` and checkpoint under ``progress``.

    If ``every`` is set, a query triggers at that interval until it is stopped. Otherwise it
    processes the available data and terminates. ``as_of`` fixes the timestamp given to records and
    batches, which defaults to the current time. ``horizon`` and ``expected_keys`` size the
    deduplication state (see ``recall``); they affect performance but never results.
    """

    store: Store
    progress: str
    every: timedelta | None = None
    as_of: datetime | None = None
    horizon: timedelta = HOUR
    expected_keys: int = 2_000_000
    _turn: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    def now(self) -> Column:
        """Return the current micro-batch's processing time as a literal."""
        return timestamp_literal(self.as_of or datetime.now(UTC))

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        takes_turns: bool = False,
        memory: StateCache | None = None,
    ) -> StreamingQuery:
        """Run ``handler`` on each micro-batch of ``stream_df``, with one commit per micro-batch.

        Spark replays an interrupted micro-batch on restart. Commits are keyed by micro-batch, so
        the replay is skipped if it was already committed. Queries that share a table must set
        ``takes_turns`` to serialize their commits. ``memory`` is an optional cache that serves the
        handler's lookups on the tables it tracks.
        """
        store = self.store
        if memory is not None:
            name, output_mode = f"{name}-{memory.shape}", "update"
            stream_df = multiplex_streams(
                {_FEED_COLUMN: stream_df, **memory.replies(stream_df, store)}
            )
        last_run_snapshot = self.before_listing(name, store.last_run)

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = store.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            run_id = f"{name}-{query_id}-{batch_id}"
            lookups = None
            with (
                last_run_snapshot() as last_cached_run,
                ScratchSpace(store.spark, COMPACT_CODEC),
            ):
                if store.has_run(run_id):
                    # Stateful operators save their state only when their output is consumed.
                    batch_df.write.format("noop").mode("append").save()
                    return
                if memory is not None:
                    state_outputs = demultiplex_batch(held(batch_df))
                    batch_df = state_outputs.pop(_FEED_COLUMN)
                    if batch_id > 0 and batch_df.isEmpty():
                        return
                    if last_cached_run is not None:
                        lookups = memory.lookups(state_outputs, store, last_cached_run)
                with self._turn if takes_turns else nullcontext():
                    with store.commit(name, run_id, batch_id > 0, lookups) as commit:
                        handler(commit, batch_df)

        trigger = {"availableNow": True}
        if self.every is not None:
            trigger = {
                "processingTime": f"{self.every // timedelta(milliseconds=1)} milliseconds"
            }
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(run_batch)
        )
        with _state_settings(stream_df.sparkSession):
            return writer.start(checkpointLocation=f"{self.progress}/{name}")

    def before_listing[T](self, name: str, get_value: Callable[[], T]):
        """Snapshot ``get_value()`` before the named query lists the files for each micro-batch.

        Call this before starting the query, and wrap each micro-batch in the returned context
        manager. It yields the snapshot, or None for a micro-batch listed before the last restart.
        """
        offset_files = Folder(self.store.spark, f"{self.progress}/{name}").glob(
            "offsets/*"
        )
        prior_batch_ids, snapshot = {path.name for path in offset_files}, get_value()

        @contextmanager
        def snapshot_context() -> Iterator[T | None]:
            nonlocal snapshot
            batch_id = self.store.spark.sparkContext.getLocalProperty(
                "streaming.sql.batchId"
            )
            yield None if batch_id in prior_batch_ids else snapshot
            # An availableNow query lists its files only once, at startup.
            if self.every is not None:
                snapshot = get_value()

        return snapshot_context


def multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams, one struct column each, so one handler receives a micro-batch of all of them."""
    struct_dfs = [df.select(struct("*").alias(name)) for name, df in streams.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def demultiplex_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
    """Split a micro-batch from ``multiplex_streams`` into one DataFrame per stream."""
    return {
        name: batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
        for name in batch_df.columns
    }


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state defaults temporarily, since a query copies the session config at startup."""
    with _START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
