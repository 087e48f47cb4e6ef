"""Detect hot keys: skewed keys with too many rows for a single task.

Sampling only selects the execution path for each key. Both paths give the same, complete result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, xxhash64

HOT_ROWS_SETTING = "spark.tallyrail.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000

# Bounds the size of every hot-key broadcast. If more keys qualify, only the largest are kept,
# so any omitted key accounts for less than 0.01% of the rows.
MOST_HOT_KEYS = 10_000

_SAMPLED_ROWS_OF_A_HOT_KEY = 20
_HARMLESS_SHARE_OF_A_PARTITION = 0.25
_FEW_BYTES_PER_ROW = 10


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a group is never split and may be held in memory."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the key columns as 64-bit hashes, with their estimated total row count.

    Falsy if there are no hot keys.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    rows: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_complete(self) -> bool:
        """Whether every key above the threshold is listed."""
        return len(self.hashes) < MOST_HOT_KEYS

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return expr(f"xxhash64({', '.join(self.keys)}) IN ({hash_literals})")


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    derive_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
    for_memory: bool = False,
) -> HotKeys:
    """Sample ``rows`` to find keys whose estimated row count exceeds ``get_hot_key_threshold``.

    In a large table, keys that fill only a small fraction of a partition do not cause stragglers.
    They are excluded unless the threshold was set explicitly or ``for_memory`` indicates that each
    non-hot group must fit in memory.
    ``derive_keys`` computes the key columns row by row and is applied only to the sample.
    """
    spark = rows.sparkSession
    if (
        not for_memory
        and estimate_size_bytes(rows)
        < get_hot_key_threshold(spark) * _FEW_BYTES_PER_ROW
    ):
        return HotKeys(tuple(keys), (), 0)
    fraction = min(1.0, _SAMPLED_ROWS_OF_A_HOT_KEY / get_hot_key_threshold(spark))
    sample = derive_keys(rows.sample(fraction, seed=0)).select(
        xxhash64(*keys).alias("key_hash")
    )
    counts = (
        sample.rollup("key_hash")
        .count()
        .filter(col("count") > get_hot_key_threshold(spark) * fraction)
    )
    counts_by_hash = dict(
        counts.orderBy(desc("count")).limit(MOST_HOT_KEYS + 1).collect()
    )
    sample_size = counts_by_hash.pop(None, 0)
    if not for_memory and spark.conf.get(HOT_ROWS_SETTING, None) is None:
        skew_threshold = (
            sample_size / get_shuffle_partitions(spark) * _HARMLESS_SHARE_OF_A_PARTITION
        )
        counts_by_hash = {
            key_hash: count
            for key_hash, count in counts_by_hash.items()
            if count > skew_threshold
        }
    return HotKeys(
        tuple(keys), tuple(counts_by_hash), int(sum(counts_by_hash.values()) / fraction)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes.

    This avoids running a job for small inputs such as micro-batches.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
