"""A directory of plain Parquet tables with atomic multi-table commits::

    payments.parquet                                            initial snapshot (read-only)
    runs/000000007-intake-5f0c/payments/part=new-VALIDATED/     rows appended by a run
    runs/000000008-ledger-91be/payments/part=whole-VALIDATED/   an overwritten partition
    runs/000000008-ledger-91be/payments/part=moved-CAPTURED/    rows moved to another partition

A job's writes are staged in one hidden directory and published as a run with a single rename. Runs
are immutable, so an interrupted job needs no recovery and readers never interfere with other jobs.

Mutable tables are partitioned, for example payments by state. A partition is rewritten only when
one of its rows changes, so finalized rows are never rewritten. A partition consists of its latest
``whole`` directory plus any later ones. There is no merge-on-read, and filters are pushed down.

A store supports one writing application at a time and requires a file system with atomic rename.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, nvl2, struct, when

from tallyrail.plans.hot_keys import get_shuffle_partitions
from tallyrail.plans.layout import (
    with_increasing_ids,
    get_lookup_write_options,
    filter_by_keys,
)
from tallyrail.sources.buckets import read_bucketed, write_bucketed
from tallyrail.sources.feeds import read_feed, stream_feed
from tallyrail.sources.folders import Folder, TemporaryFolder
from tallyrail.sources.scratch import COMPACT_CODEC, ScratchSpace, held
from tallyrail.sources.tables import ONLY_PART, Table

_NEW, _MOVED, _WHOLE = "new", "moved", "whole"

# Oversized to avoid deadlock, because a background task may block on writes that it submits.
_MAX_THREADS = 256

# Maps (table name, join keys) to a function that returns the stored rows matching a DataFrame.
Lookups = Mapping[tuple[str, tuple[str, ...]], Callable[[DataFrame], DataFrame]]


class _WriteResult(NamedTuple):
    run: int
    table: str
    kind: str
    part: str
    path: str


class Store:
    """The tables under ``root``. A table with no initial snapshot there falls back to ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: Store | None = None):
        self.spark = spark
        self.root = Folder(spark, str(root))
        self._base = base
        self._publishing = threading.Lock()
        self._listed: dict[str, list[_WriteResult]] = {}
        self._ceilings: dict[tuple[str, str], tuple[int, int]] = {}

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Store:
        """Open an existing store or raise, so that a mistyped path is not read as empty tables."""
        store = cls(spark, root)
        if not store.root.exists():
            raise FileNotFoundError(root)
        return store

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this store or its base."""
        in_this_store = self._given(table).exists() or bool(self._written(table))
        return in_this_store or (self._base is not None and self._base.has(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current state of the table, pruned to ``partitions`` if given."""
        writes = self._current(table)
        paths = [
            write.path
            for write in writes
            if partitions is None or write.part in partitions
        ]
        rewritten = [write.part for write in writes if write.kind == _WHOLE]
        initial_df = (
            None if ONLY_PART in rewritten else self._opening(table, partitions)
        )
        if initial_df is None:
            return read_feed(self.spark, table, *paths)
        if rewritten:
            initial_df = initial_df.filter(~table.part.isin(rewritten))
        return (
            initial_df.union(read_feed(self.spark, table, *paths))
            if paths
            else initial_df
        )

    def added(self, table: Table, after_run: int = 0) -> DataFrame:
        """Return the rows appended to this store after ``after_run``, ignoring later updates."""
        return read_feed(self.spark, table, *self._added_paths(table, after_run))

    def has_grown(self, table: Table, after_run: int) -> bool:
        """Return whether any run after ``after_run`` appended to the table."""
        return bool(self._added_paths(table, after_run))

    def matching(
        self, table: Table, rows: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return the stored rows that match ``rows`` on the table key, or on the ``on`` columns.

        Integer ids increase with arrival, so a range filter enables data skipping, and ids above
        the high-water mark need no scan at all. For string keys, see ``filter_by_keys``.
        """
        on = list(on or table.key)
        if table.columns[on[-1]] != "bigint":
            return filter_by_keys(self.read(table), rows, on)
        min_id, max_id = rows.agg(F.min(on[-1]), F.max(on[-1])).first()
        if (
            min_id is None
            or self.ceiling(table, on[-1], max(min_id - 1, -(2**63))) < min_id
        ):
            return read_feed(self.spark, table)
        in_range_df = self.read(table).filter(col(on[-1]).between(min_id, max_id))
        return in_range_df.join(rows.select(*on).distinct(), on, "left_semi")

    def ceiling(self, table: Table, col_name: str, min_value: int = 0) -> int:
        """Return an upper bound for an integer column, cached so that each file is scanned once."""
        last_run = self.last_run()
        cached = self._ceilings.get((table.name, col_name))
        cached_run, upper_bound = cached or (0, min_value)
        if self.has_grown(table, cached_run) if cached else self.has(table):
            rows = self.added(table, cached_run) if cached else self.read(table)
            (new_max,) = (
                rows.filter(col(col_name) > upper_bound).agg(F.max(col_name)).first()
            )
            upper_bound = upper_bound if new_max is None else new_max
        self._ceilings[table.name, col_name] = last_run, upper_bound
        return max(upper_bound, min_value)

    def bucketed(self, table: Table) -> AbstractContextManager[DataFrame]:
        """Open a bucketed table for shuffle-free joins on its key inside the ``with`` block."""
        paths = [write.path for write in self._bucket_folders(table)]
        return read_bucketed(self.spark, table, paths, self._bucket_count(table))

    def stream(
        self, table: Table, step_bytes: int | None = None, with_rewrites: bool = False
    ) -> DataFrame:
        """Stream the initial snapshot and appended rows, optionally including rewritten rows."""
        kind = "*" if with_rewrites else _NEW
        pattern = (
            self.root / f"{{{table.name}.parquet,runs/*/{table.name}/part={kind}-*}}"
        )
        stream_df = stream_feed(self.spark, table, pattern.path, step_bytes)
        if self._base is None or self._given(table).exists():
            return stream_df
        return self._base.stream(table, step_bytes, with_rewrites).unionByName(
            stream_df
        )

    def fresh_stream(self, table: Table, since: Column) -> DataFrame:
        """Stream rows appended to this store (not its base), skipping files older than ``since``."""
        pattern = self.root / f"runs/*/{table.name}/part={_NEW}-*"
        appended_df = stream_feed(self.spark, table, pattern.path)
        return appended_df.filter(col("_metadata.file_modification_time") >= since)

    def last_run(self) -> int:
        """Return the latest run number, or 0 if there are no runs."""
        return max(map(_parse_run_number, self._runs()), default=0)

    def has_run(self, name: str) -> bool:
        """Return whether a run with this name has been committed."""
        return any(run.partition("-")[2] == name for run in self._runs())

    @contextmanager
    def commit(
        self,
        job: str,
        run: str | None = None,
        small_input: bool = False,
        lookups: Lookups | None = None,
    ) -> Iterator[Commit]:
        """Stage writes and publish them atomically if the block exits without an error.

        ``small_input`` hints that the job's input is small relative to the stored tables. Streaming
        jobs pass ``lookups`` backed by their state. See ``Commit.related``.
        """
        run = run or f"{job}-{uuid.uuid4().hex}"
        with TemporaryFolder(self.root, "_pending") as staging:
            with ScratchSpace(self.spark, COMPACT_CODEC), ThreadPoolExecutor(
                _MAX_THREADS
            ) as pool:
                commit = Commit(
                    self, staging.folder / run, pool, small_input, lookups or {}
                )
                yield commit
                commit.finish()
            if (staging.folder / run).exists():
                self._publish(staging.folder / run)
        for marker in commit.sending:
            marker.move_to(self.root / "_sent" / f"{run}-{marker.name}")

    def _publish(self, staging_dir: Folder) -> None:
        with self._publishing:
            staging_dir.move_to(
                self.root / "runs" / f"{self.last_run() + 1:09d}-{staging_dir.name}"
            )

    def _runs(self) -> list[str]:
        return [run.name for run in self.root.glob("runs/[0-9]*")]

    def _written(self, table: Table) -> list[_WriteResult]:
        runs = self._runs()
        for run in set(runs) - set(self._listed):
            self._listed[run] = [
                _WriteResult(
                    _parse_run_number(run),
                    folder.parts[-2],
                    *folder.name[5:].split("-", 1),
                    folder.path,
                )
                for folder in self.root.glob(f"runs/{run}/*/part=*")
            ]
        return [
            write
            for run in runs
            for write in self._listed[run]
            if write.table == table.name
        ]

    def _current(self, table: Table) -> list[_WriteResult]:
        writes = self._written(table)
        last_overwrite_run = {
            write.part: write.run for write in writes if write.kind == _WHOLE
        }
        return [
            write
            for write in writes
            if write.run >= last_overwrite_run.get(write.part, 0)
        ]

    def _added_paths(self, table: Table, after_run: int) -> list[str]:
        later_writes = [
            write for write in self._written(table) if write.run > after_run
        ]
        return [write.path for write in later_writes if write.kind == _NEW]

    def _given(self, table: Table) -> Folder:
        return self.root / f"{table.name}.parquet"

    def _opening(
        self, table: Table, partitions: Collection[str] | None
    ) -> DataFrame | None:
        if self._given(table).exists():
            rows = read_feed(self.spark, table, self._given(table).path)
            return (
                rows
                if partitions is None
                else rows.filter(table.part.isin(list(partitions)))
            )
        return (
            self._base.read(table, partitions)
            if self._base and self._base.has(table)
            else None
        )

    def _bucket_folders(self, table: Table) -> list[_WriteResult]:
        writes = self._current(table)
        if self._base is None or any(write.kind == _WHOLE for write in writes):
            return writes
        return self._base._bucket_folders(table) + writes

    def _bucket_count(self, table: Table) -> int:
        """Return the shuffle partition count at table creation, stored as the partition name."""
        folders = self._bucket_folders(table)
        return int(folders[0].part) if folders else get_shuffle_partitions(self.spark)


class Commit:
    """The writes of one run, at most one per table, executed concurrently in background threads.

    DataFrames materialized with ``held`` during a commit are cleaned up when it ends.
    """

    def __init__(
        self,
        store: Store,
        folder: Folder,
        pool: Executor,
        small_input: bool,
        lookups: Lookups,
    ):
        self.store = store
        self.sending: list[Folder] = []
        self._folder = folder
        self._small_input = small_input
        self._lookups = lookups
        self._writers = pool
        self._writes: dict[str, Future] = {}
        self._work: list[Future] = []

    def related(
        self, table: Table, rows: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return the stored rows needed for a join with ``rows``.

        Uses a streaming state lookup if there is one, or ``Store.matching`` for a small input. A
        bulk input shuffles the table either way, so in that case the full table is read.
        """
        if not self.store.has(table):
            return read_feed(self.store.spark, table)
        if lookup := self._lookups.get((table.name, tuple(on or table.key))):
            return lookup(rows)
        return (
            self.store.matching(table, rows, on)
            if self._small_input
            else self.store.read(table)
        )

    def absent(
        self, table: Table, rows: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Anti-join ``rows`` against the stored table on its key, or on the ``on`` columns."""
        if not self.store.has(table):
            return rows
        on = list(on or table.key)
        return rows.join(
            self.related(table, rows, on).select(*on).distinct(), on, "left_anti"
        )

    def append(self, table: Table, rows: DataFrame, order: str | None = None) -> None:
        """Append rows. Serial ids follow the unique integer column ``order``, or else input order.

        Existing ids never change. The commit fails if the new ids would overflow.
        """
        self._start(table, self._write_new, rows, order)

    def append_new(self, table: Table, rows: DataFrame) -> None:
        """Append the rows whose key is not already stored. Keys in ``rows`` must be unique."""
        self._start(
            table, lambda _: self._write_new(table, self.absent(table, rows), None)
        )

    def update(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Update the table's mutable columns by key. Keys in ``rows`` must be unique.

        Aggregate tables (``is_figures``) are upserted. If ``partitions`` is given, only rows in
        those partitions are updated; otherwise the affected partitions are looked up by key.
        """
        self._start(
            table,
            self._rewrite,
            table.conform(rows, table.key + table.mutable),
            partitions,
        )

    def rewrite(
        self, table: Table, rows: DataFrame, partitions: Collection[str]
    ) -> None:
        """Rewrite partitions from their full, updated ``rows``, avoiding the join in ``update``."""
        self._start(table, self._write, rows, _MOVED, partitions)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in ``rows``."""
        self._start(table, self._write, rows, _WHOLE)

    def staged(self, table: Table) -> DataFrame:
        """Wait for this commit's write to the table and return the rows submitted to it."""
        return self._writes[table.name].result()

    def begin_sending(self, *senders: str) -> bool:
        """Write markers for a pre-commit publish. Return True if an interrupted run left any."""
        markers = [self.store.root / "_sending" / sender for sender in senders]
        was_interrupted = any(marker.exists() for marker in markers)
        for marker in markers:
            marker.make()
        self.sending += markers
        return was_interrupted

    def alongside(self, func: Callable[..., object], *args: object) -> Future:
        """Run ``func`` in a background thread. The commit waits for it and fails if it raises."""
        thread_target = inheritable_thread_target(self.store.spark)(func)
        future = self._writers.submit(copy_context().run, thread_target, *args)
        self._work.append(future)
        return future

    def finish(self) -> None:
        """Wait for all background tasks, including any that they submit."""
        for future in self._work:
            future.result()

    def _start(
        self, table: Table, write_func: Callable[..., DataFrame], *args: object
    ) -> None:
        if table.name in self._writes:
            raise ValueError(f"{table.name} is written twice in one commit")
        self._writes[table.name] = self.alongside(write_func, table, *args)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        kind: str,
        overwrite_partitions: Collection[str] = (),
    ) -> DataFrame:
        """Write a ``kind`` directory per partition, or ``whole`` for ``overwrite_partitions``."""
        folder = self._folder / table.name
        rows = table.conform(rows)
        string_cols = [
            name for name in table.searched_by if table.columns[name] == "string"
        ]
        sort_cols = table.searched_by[:1]
        options = get_lookup_write_options(string_cols)
        options["compression"] = COMPACT_CODEC
        if table.is_bucketed:
            buckets = self.store._bucket_count(table)
            write_bucketed(
                table, rows, (folder / f"part={kind}-{buckets}").qualified, buckets
            )
        elif table.parted_by is None:
            target = (
                folder / f"part={_WHOLE if overwrite_partitions else kind}-{ONLY_PART}"
            )
            sorted_df = rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
            sorted_df.write.options(**options).parquet(target.path)
        else:
            kind_col = when(
                table.part.isin(list(overwrite_partitions)), _WHOLE
            ).otherwise(kind)
            output_df = rows.withColumn("part", concat_ws("-", kind_col, table.part))
            writer = output_df.sortWithinPartitions("part", *sort_cols).write.options(
                **options
            )
            writer.partitionBy("part").parquet(folder.path)
            for partition in overwrite_partitions:
                (folder / f"part={_WHOLE}-{partition}").make()
        return read_feed(self.store.spark, table, folder.path)

    def _write_new(self, table: Table, rows: DataFrame, order: str | None) -> DataFrame:
        if table.serial is not None:
            rows = with_increasing_ids(
                rows, table.serial, self.store.ceiling(table, table.serial), order
            )
        return self._write(table, rows, _NEW)

    def _rewrite(
        self, table: Table, updates_df: DataFrame, partitions: Collection[str] | None
    ) -> DataFrame:
        store, key_cols = self.store, list(table.key)
        if table.is_figures and not store.has(table):
            return self._write(table, updates_df, _NEW)
        if partitions is None:
            updates_df = held(updates_df)
            partitions = table.parts_of(
                updates_df if table.is_figures else store.matching(table, updates_df)
            )
        if not partitions:
            return updates_df
        target_df = store.read(table, partitions)
        if table.is_figures:
            merged_df = target_df.join(updates_df, key_cols, "left_anti").unionByName(
                updates_df
            )
        else:
            source_df = updates_df.select(
                *key_cols, struct(*table.mutable).alias("_new")
            )
            updated_cols = {
                name: nvl2("_new", f"_new.{name}", name) for name in table.mutable
            }
            merged_df = target_df.join(source_df, key_cols, "left").withColumns(
                updated_cols
            )
        self._write(table, merged_df, _MOVED, partitions)
        return updates_df


def _parse_run_number(run: str) -> int:
    return int(run.partition("-")[0])
