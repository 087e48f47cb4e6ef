"""Message topics as folders of Parquet records: ``topic=payments.received/run=1739178000-5f0c/``.

Each publish adds one folder per topic, whose files are sorted ranges of account and ``record_id``.
An account's records therefore lie together and in order, and a busy account spans several files.
Files are read in the order of their names, or by a stream in that of their times; the two agree.
"""

import threading
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyrail.functions.partitions import partition_no
from tallyrail.model import TOPIC_PARTITIONS
from tallyrail.plans.hot_keys import get_shuffle_partitions
from tallyrail.plans.layout import range_partition_and_sort, with_increasing_ids
from tallyrail.sources.feeds import read_feed, stream_feed
from tallyrail.sources.folders import Folder, TemporaryFolder
from tallyrail.sources.scratch import COMPACT_CODEC, ScratchSpace
from tallyrail.sources.tables import TOPIC_RECORDS

# Bytes of backlog read per micro-batch, for each of the session's shuffle partitions.
STEP_BYTES_PER_PARTITION = 64 << 20

# Generated ids for messages without an outbox row start here, far above the outbox-based ids.
_FIRST_GENERATED_ID = 3 << 61


class Topics:
    """Reads and writes the topics under a root path. Can also read a flat export of records."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partitions: Mapping[str, int] = TOPIC_PARTITIONS,
    ):
        self.spark = spark
        self.root = Folder(spark, str(root))
        self._partitions = partitions
        self._numbering = threading.Lock()
        self._moving = threading.Lock()
        self._last_own_id = _FIRST_GENERATED_ID
        self._last_numbered = None
        self._next_millis = 0

    def read(self, topic: str | None = None) -> DataFrame:
        """Read the records of one topic, or of all topics by default."""
        folders = (
            [self.root] if topic is None else [self.root / f"topic={topic}", self.root]
        )
        paths = [folder.path for folder in folders if folder.exists()][:1]
        records = read_feed(self.spark, TOPIC_RECORDS, *paths)
        return records if topic is None else records.filter(col("topic") == topic)

    def read_as_stored(self) -> DataFrame:
        """Read all records with ``file`` and ``row`` columns that give their storage order."""
        position_cols = {
            "file": col("_metadata.file_path"),
            "row": col("_metadata.row_index"),
        }
        placeholder_cols = {"file": lit(""), "row": lit(0).cast("bigint")}
        return self.read().withColumns(
            position_cols if self.root.exists() else placeholder_cols
        )

    def stream(self, topic: str, step_bytes: int | None = None) -> DataFrame:
        """Stream a topic from the beginning, in micro-batches of about ``step_bytes``.

        An export's files may be in any order, so by default they are read in one micro-batch.
        """
        folder = self.root
        if not (self.root.path.endswith(".parquet") or self.root.glob("*.parquet")):
            folder = self.root / f"topic={topic}" / "*"
            step_bytes = (
                step_bytes
                or STEP_BYTES_PER_PARTITION * get_shuffle_partitions(self.spark)
            )
        records = stream_feed(self.spark, TOPIC_RECORDS, folder.path, step_bytes)
        return records.filter(col("topic") == topic)

    def publish(
        self, messages: DataFrame, appended_at: Column, skip_sent: bool = False
    ) -> None:
        """Publish messages to their topics with the timestamp ``appended_at``.

        Messages have ``topic``, ``record_key``, ``payload``, ``origin_id`` and optionally an
        ``addressee``. They also need either a ``record_id`` or a unique ``message_key``, in which
        case ids are generated in ``origin_id`` order. After a restart, use ``skip_sent`` to skip
        messages that were already published.
        """
        missing_cols = {
            name: lit(None) for name in TOPIC_RECORDS.columns.keys() - messages.columns
        }
        publish_cols = {
            "partition_no": partition_no(self._partitions),
            "appended_at": appended_at,
        }
        records = TOPIC_RECORDS.conform(
            messages.withColumns(missing_cols | publish_cols)
        )
        if "record_id" in messages.columns:
            self.add(records, skip_sent)
            return
        with ScratchSpace(self.spark) as scratch, self._numbering:
            unsent = scratch.hold(
                self._unsent(records, "message_key") if skip_sent else records
            )
            previous_records, self._last_numbered = (
                self._last_numbered or self.read(),
                None,
            )
            self._last_own_id = _max_generated_id(previous_records, self._last_own_id)
            sorted_records = range_partition_and_sort(
                unsent, "origin_id", "message_key"
            )
            records = with_increasing_ids(
                sorted_records, "record_id", self._last_own_id
            )
            self._last_numbered = self.add(records, skip_sent=False)

    def add(self, records: DataFrame, skip_sent: bool = True) -> DataFrame:
        """Append complete records unchanged and return them. The write is atomic per topic."""
        rows = TOPIC_RECORDS.conform(
            self._unsent(records, "record_id") if skip_sent else records
        )
        sorted_records = range_partition_and_sort(
            rows.withColumn("of", col("topic")), "of", "record_key", "record_id"
        )
        with TemporaryFolder(self.root, "_pending") as staging:
            output_folder = staging.folder / "records"
            run_folders = []
            sorted_records.write.partitionBy("of").parquet(
                output_folder.path, compression=COMPACT_CODEC
            )
            with self._moving:
                for folder in output_folder.glob("of=*"):
                    millis = max(time.time_ns() // 10**6, self._next_millis)
                    self._next_millis = folder.date_files_in_order(millis)
                    topic_folder = (
                        self.root / f"topic={folder.name.removeprefix('of=')}"
                    )
                    run_folders.append(
                        topic_folder / f"run={millis}-{uuid.uuid4().hex}"
                    )
                    folder.move_to(run_folders[-1])
        return read_feed(
            self.spark, TOPIC_RECORDS, *[run_folder.path for run_folder in run_folders]
        )

    def _unsent(self, records: DataFrame, id_col: str) -> DataFrame:
        sent = self.read().select("topic", id_col).dropna().distinct()
        return records.join(sent, sent.columns, "left_anti")


def _max_generated_id(records: DataFrame, lower_bound: int) -> int:
    generated = records.filter(
        col("message_key").isNotNull() & (col("record_id") > lower_bound)
    )
    return generated.agg(F.max("record_id")).first()[0] or lower_bound
