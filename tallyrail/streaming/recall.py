"""Exact key lookups for deduplication, using bounded streaming state.

A redelivery can arrive at any time with any content, so no retention horizon can prove that a key
is new. Each key is therefore checked against three tiers in order:

1. *Recent rows.* Recently stored rows stay in state until the watermark passes their window. This
   catches nearly all retries and redeliveries.
2. *A Bloom filter.* Every stored key sets a few bits in one of a fixed number of bitmaps. This
   identifies nearly all new keys, using two bytes per expected key.
3. *The table.* The few remaining keys, which are old or false positives, are looked up there.

Both kinds of state are plain streaming aggregations, so hot keys are partially aggregated in each
task. The input stream only updates the groups for its own keys, and in update mode Spark emits just
those. Missing state output causes a fallback to the table and never changes the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    collect_set,
    conv,
    current_timestamp,
    explode,
    getbit,
    inline,
    json_tuple,
    least,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    substring,
    window,
    xxhash64,
)

from tallyrail.functions.columns import is_true
from tallyrail.functions.times import to_micros, add_duration
from tallyrail.plans.layout import filter_by_keys
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Lookups, Store
from tallyrail.sources.tables import Table
from tallyrail.streaming.runner import StreamRunner

# Spark's bitmaps have 2**15 bits. With 16 bits and 4 hashes per key, the Bloom filter has a false
# positive rate of about 1 in 400 at capacity.
_ADDRESS_BITS = 15
_KEYS_PER_BITMAP = 2**_ADDRESS_BITS // 16
_HASHES_PER_KEY = 4

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


@dataclass(frozen=True)
class Recall:
    """A ``StateCache`` for append-only tables whose keys start with the same string column.

    The tables must have a ``created_at`` column. ``asks`` maps the input stream to rows of that key
    and creation time, and may be a cheap approximation. A lookup returns the key and ``values``
    columns of each matching stored row.
    """

    tables: Sequence[Table]
    asks: Callable[[DataFrame], DataFrame]
    horizon: timedelta
    bitmaps: int
    values: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        runner: StreamRunner,
        tables: Sequence[Table],
        key_extractor: Callable[[DataFrame], DataFrame],
        value_columns: tuple[str, ...] = (),
    ) -> "Recall":
        """Create a cache sized from the runner's ``expected_keys`` and ``horizon``."""
        num_bitmaps = runner.expected_keys // _KEYS_PER_BITMAP + 1
        return cls(tables, key_extractor, runner.horizon, num_bitmaps, value_columns)

    @property
    def shape(self) -> str:
        """Identify the state by its Bloom filter size, since the filter cannot be resized."""
        return f"{self.bitmaps}-bitmaps"

    def replies(self, stream_df: DataFrame, store: Store) -> Mapping[str, DataFrame]:
        """Return streams of recent rows and Bloom filter bitmaps for each micro-batch's keys."""
        lookup_keys = self.asks(stream_df).toDF("key", "at")
        return {
            "recent": self._recent(lookup_keys, store),
            "sketch": self._sketch(lookup_keys, store),
        }

    def lookups(
        self, state_outputs: Mapping[str, DataFrame], store: Store, last_run: int
    ) -> Lookups:
        """Return a key lookup function for each table."""
        return {
            (table.name, table.key): partial(
                self._look_up, table, state_outputs, store, last_run
            )
            for table in self.tables
        }

    def _recent(self, lookup_keys: DataFrame, store: Store) -> DataFrame:
        interval = f"{to_micros(self.horizon)} microseconds"
        table_streams = [
            store.fresh_stream(
                table, add_duration(current_timestamp(), -self.horizon)
            ).select(
                col(table.key[0]).alias("key"),
                col("created_at").alias("at"),
                struct(*table.key, *self.values).alias(table.name),
            )
            for table in self.tables
        ]
        # Spark uses the minimum of the two watermarks, so one bad timestamp cannot push it far ahead.
        combined = _union_by_name(
            [
                df.withWatermark("at", interval)
                for df in (lookup_keys, _union_by_name(table_streams))
            ]
        )
        aggregates = [
            collect_set(table.name).alias(table.name) for table in self.tables
        ]
        by_key = (
            combined.groupBy("key", window("at", interval))
            .agg(*aggregates)
            .drop("key", "window")
        )
        return by_key.filter(sum(map(size, by_key.columns)) > 0)

    def _sketch(self, lookup_keys: DataFrame, store: Store) -> DataFrame:
        stored_keys = _union_by_name(
            store.stream(table, with_rewrites=True).select(
                col(table.key[0]).alias("key")
            )
            for table in self.tables
        )
        bitmap_no = self._bitmap_no("key")
        bit_position = explode(array(*_bit_positions("key"))).alias("mark")
        combined = _union_by_name(
            [stored_keys.select(bitmap_no, bit_position), lookup_keys.select(bitmap_no)]
        )
        return combined.groupBy("bitmap_no").agg(
            bitmap_construct_agg("mark").alias("bitmap")
        )

    def _look_up(
        self,
        table: Table,
        state_outputs: Mapping[str, DataFrame],
        store: Store,
        last_run: int,
        df: DataFrame,
    ) -> DataFrame:
        key_columns = list(table.key)
        columns = [*table.key, *self.values]
        lookup_keys = df.select(*key_columns).distinct()
        matches = state_outputs["recent"].select(inline(table.name))
        if store.has_grown(table, last_run):
            uncached = filter_by_keys(
                store.added(table, last_run), lookup_keys, key_columns
            )
            matches = matches.union(uncached.select(*columns))
        misses = lookup_keys.join(matches, key_columns, "left_anti").select(
            *key_columns, self._bitmap_no(key_columns[0])
        )
        is_new = reduce(
            Column.__or__,
            [
                ~_is_bit_set("bitmap", position)
                for position in _bit_positions(key_columns[0])
            ],
        )
        with_bitmaps = misses.join(state_outputs["sketch"], "bitmap_no", "left")
        candidates = held(with_bitmaps.filter(~is_true(is_new)).select(*key_columns))
        if not candidates.isEmpty():
            matches = matches.union(store.matching(table, candidates).select(*columns))
        return matches.distinct()

    def _bitmap_no(self, key_column: str) -> Column:
        return pmod(xxhash64(key_column), lit(self.bitmaps)).alias("bitmap_no")


def payload_key_extractor(
    key_field: str, time_field: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that extracts a best-effort key from each payload without strict decoding."""

    def extract_keys(records: DataFrame) -> DataFrame:
        json_fields = json_tuple("payload", key_field, time_field or key_field).alias(
            "key", "time"
        )
        payload_time = col("time").try_cast("timestamp") if time_field else lit(None)
        return records.select(json_fields, "appended_at").select(
            "key", least("appended_at", payload_time)
        )

    return extract_keys


def _bit_positions(key_column: str) -> list[Column]:
    """Return the bit positions that a key sets in its bitmap."""
    key_hash = xxhash64(key_column, lit("marks"))
    return [
        shiftright(key_hash, _ADDRESS_BITS * i).bitwiseAND(2**_ADDRESS_BITS - 1)
        for i in range(_HASHES_PER_KEY)
    ]


def _is_bit_set(bitmap_column: str, position: Column) -> Column:
    byte = substring(bitmap_column, (shiftright(position, 3) + 1).cast("int"), 1)
    return (
        getbit(
            conv(F.hex(byte), 16, 10).cast("int"), position.bitwiseAND(7).cast("int")
        )
        == 1
    )
