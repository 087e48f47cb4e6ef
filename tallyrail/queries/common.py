"""Shared query helpers: store access, job sandboxing and default dates and times."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.times import utc
from tallyrail.sources.scratch import ScratchSpace
from tallyrail.sources.store import Store
from tallyrail.sources.tables import Table
from tallyrail.sources.topics import Topics
from tallyrail.streaming.runner import StreamRunner

FIRST_DAY = date(2025, 2, 1)
LAST_DAY = date(2025, 2, 28)
MONTH_END = utc("2025-03-01")
SETTLEMENT_TIME = utc("2025-02-25 12:03")


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the store in ``data_dir``."""
    return Store.existing(spark, data_dir).read(table)


@dataclass(frozen=True)
class SandboxStore:
    """A fork of a source store, with its tables, topics and stream checkpoints in scratch space."""

    source: Store
    store: Store
    topics: Topics
    runner: StreamRunner
    scratch: ScratchSpace

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, as_of: datetime = MONTH_END
    ) -> Self:
        """Fork the store in ``data_dir``. Streams timestamp their output with ``as_of``."""
        source = Store.existing(spark, data_dir)
        scratch = ScratchSpace(spark)
        store = Store(spark, scratch.new_path(), base=source)
        runner = StreamRunner(store, scratch.new_path(), as_of=as_of)
        return cls(source, store, Topics(spark, scratch.new_path()), runner, scratch)
