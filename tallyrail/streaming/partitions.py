"""Write records to account-partitioned topics and assign their offsets.

Each topic partition is a partition of the ``partitioned_records`` table with its own directories,
so reading one never scans another. A chunk's records and the new partition end offsets are
committed atomically, which keeps offsets contiguous and immutable.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyrail.functions.partitions import partition_no
from tallyrail.jobs.topics import report_out_of_order
from tallyrail.model import TOPIC_PARTITIONS
from tallyrail.plans.groups import Groups, first_per_key, join_lookup, with_row_number
from tallyrail.plans.layout import range_partition_and_sort
from tallyrail.plans.scans import row_number
from tallyrail.sources.scratch import held
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import PARTITION_ENDS, PARTITIONED_RECORDS
from tallyrail.streaming.runner import StreamRunner

STEP_ROWS = 10_000_000

_QUERY_NAME = "partition-topics"
_PARTITION_COLUMNS = ["topic", "partition_no"]


def stream_partition_topics(
    runner: StreamRunner,
    records: DataFrame,
    partition_counts: Mapping[str, int] = TOPIC_PARTITIONS,
    step_rows: int = STEP_ROWS,
) -> StreamingQuery:
    """Deduplicate records and append each to its key's partition in record id order.

    Each micro-batch is processed in separately committed chunks of ``step_rows`` ids, so a restart
    reprocesses only one chunk regardless of file size. A record that arrives after a higher id in
    its topic is still appended, and is reported in ``disordered_records``.
    """
    if step_rows < 1:
        raise ValueError("a step needs at least one row")

    def process_batch(batch_commit: Commit, batch_df: DataFrame) -> None:
        unseen = batch_commit.absent(PARTITIONED_RECORDS, batch_df)
        new_records = first_per_key(unseen, PARTITIONED_RECORDS.key, "appended_at")
        partitioned = held(
            new_records.withColumn("partition_no", partition_no(partition_counts))
        )
        for chunk in _split_by_id_range(partitioned, step_rows):
            with runner.store.commit(f"{_QUERY_NAME}-step") as commit:
                _append_to_partitions(commit, chunk)

    return runner.start(_QUERY_NAME, records, process_batch)


def read_partition(
    store: Store, topic: str, partition_id: int, from_offset: int = 0
) -> DataFrame:
    """Read one partition starting at ``from_offset``, skipping pages of earlier records."""
    target_partition = PARTITION_ENDS.of_rows(
        store.spark, [(topic, partition_id, from_offset, 0)]
    )
    records = store.read(
        PARTITIONED_RECORDS, PARTITIONED_RECORDS.parts_of(target_partition)
    )
    return records.filter(
        (col("topic") == topic) & (col("record_offset") >= from_offset)
    )


def _split_by_id_range(records: DataFrame, step_rows: int) -> Iterator[DataFrame]:
    """Split materialized records into ascending id ranges, collecting only one id per chunk."""
    count = records.count()
    if count <= step_rows:
        yield from [records] if count else []
        return
    numbered = with_row_number(records.select("record_id"), "place", "record_id")
    start_ids = (
        numbered.filter((col("place") - 1) % step_rows == 0)
        .select("record_id")
        .distinct()
    )
    sorted_records = held(range_partition_and_sort(records, "record_id"))
    record_id = col("record_id")
    for (start_id,), next_start in pairwise([*sorted(start_ids.collect()), None]):
        chunk = sorted_records.filter(record_id >= start_id)
        yield chunk.filter(record_id < next_start[0]) if next_start else chunk


def _append_to_partitions(commit: Commit, records: DataFrame) -> None:
    end_offsets = commit.store.read(PARTITION_ENDS)
    # Compute offsets from the ids only. A skewed partition is numbered across multiple tasks.
    grouped_ids = Groups.of(
        records.select(*_PARTITION_COLUMNS, "record_id", "addressee"),
        _PARTITION_COLUMNS,
    )
    numbered = (
        grouped_ids.join(end_offsets)
        .ordered_by("record_id")
        .with_scans(place=row_number())
        .rows()
    )
    offset = coalesce("end_offset", lit(0)) + col("place") - 1
    offsets = held(numbered.withColumn("record_offset", offset))

    join_keys = list(PARTITIONED_RECORDS.key)
    with_offsets = held(
        records.join(offsets.select(*join_keys, "record_offset"), join_keys)
    )
    commit.append(
        PARTITIONED_RECORDS,
        range_partition_and_sort(with_offsets, *_PARTITION_COLUMNS, "record_offset"),
    )

    # Replayed records are numbered separately, so exclude them when tracking record order.
    non_replay_id = when(col("addressee").isNull(), col("record_id"))
    new_end_offsets = offsets.groupBy(*_PARTITION_COLUMNS).agg(
        (F.max("record_offset") + 1).alias("end_offset"),
        F.max(greatest(non_replay_id, "last_record_id")).alias("last_record_id"),
    )
    commit.update(PARTITION_ENDS, new_end_offsets)
    if commit.store.has(PARTITION_ENDS):
        max_ids = end_offsets.groupBy("topic").agg(
            F.max("last_record_id").alias("after_record_id")
        )
        out_of_order = join_lookup(offsets, held(max_ids), ["topic"]).filter(
            "record_id < after_record_id"
        )
        report_out_of_order(commit, out_of_order.withColumn("reader", lit(_QUERY_NAME)))
